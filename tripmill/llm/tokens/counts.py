"""Per-document token counts for unindexed flat token files.

Tasks scan file blocks for the end-of-document id. A document can span many blocks, so a prefix
scan over one summary row per block then gives each block the number of documents that ended
before it and the offset at which the last of those ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    zeroifnull,
)

from tripmill.errors import SchemaError
from tripmill.llm import task_io
from tripmill.llm.arrays import list_array
from tripmill.llm.binary_files import list_file_blocks
from tripmill.session import checkpointed

BLOCK_TOKENS = 1 << 22


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the files at ``path``.

    Each row has the ``file``, the document's zero-based ``ordinal`` and ``offset`` in that file,
    and ``n_tokens`` excluding the end id. Two consecutive end ids delimit an empty document. Ids
    after a file's last end id form a document with ``terminated`` set to false. An empty file has
    no documents, and a file truncated partway through an id raises an error.
    """
    itemsize = np.dtype(id_type).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                file = block["file"]
                file_size = block["file_bytes"]
                start = block["block_start"]
                if file_size % itemsize:
                    raise SchemaError(
                        f"{file} does not hold whole ids of {itemsize} bytes."
                    )
                content = task_io.read_range(file, start, block_tokens * itemsize)
                is_end = np.frombuffer(content, id_type) == end_id
                if start + len(content) == file_size and not is_end[-1]:
                    is_end = np.append(is_end, True)
                ends = start // itemsize + np.flatnonzero(is_end)
                ends = list_array(ends, np.array([0, len(ends)]))
                yield batch.slice(row_index, 1).append_column("ends", ends)

    blocks = list_file_blocks(spark, path, block_tokens * itemsize)
    schema = "file string, file_bytes long, block_start long, ends array<long>"
    blocks = checkpointed(blocks.mapInArrow(find_document_ends, schema))

    block_keys = ["file", "block_start"]
    summaries = blocks.select(
        *block_keys, size("ends").alias("n"), array_max("ends").alias("last")
    )
    preceding_window = Window.partitionBy("file").orderBy("block_start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_stats = summaries.select(
        *block_keys,
        zeroifnull(F.sum("n").over(preceding_window)).alias("n_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )

    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    bounds = arrays_zip(previous_ends.alias("previous"), "ends")
    document_bounds = blocks.join(prefix_stats, block_keys).select(
        "file", "file_bytes", "n_before", posexplode(bounds).alias("place", "bounds")
    )
    start = col("bounds.previous") + 1
    end = col("bounds.ends")
    return document_bounds.select(
        "file",
        (col("n_before") + col("place")).alias("ordinal"),
        start.alias("offset"),
        (end - start).alias("n_tokens"),
        (end * itemsize < col("file_bytes")).alias("terminated"),
    )


def summarise_counts(counts: DataFrame) -> DataFrame:
    """Roll up document count, token count and maximum document length by ``file``.

    The row with a null ``file`` is the grand total.
    """
    return counts.rollup("file").agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
