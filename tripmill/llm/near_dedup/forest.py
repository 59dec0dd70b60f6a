"""An LSH forest (Bawa, Condie and Ganesan, 2005) represented as sorted rows.

Each tree reads the signature's labels (16-bit MinHash values) from a different offset. Sorting by
those labels puts the tree's leaves in order, so documents with a long common prefix are adjacent.
Rows are range-partitioned on the full key, which spreads a skewed branch across many tasks.

A *region* is an LSH bucket: all documents in one tree with the same first four labels. Two
documents with Jaccard similarity ``s`` share no region in ``t`` trees with probability
``(1 - s**4) ** t``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, get, lit, row_number

from tripmill.llm.arrays import run_offsets
from tripmill.llm.near_dedup.minhash import LABEL_BITS, LABELS_PER_LONG

# A node is split until it holds at most this many documents.
LEAF_SIZE = 16

_PREFIX_KEY_COLUMNS = ("region", "branch", "twig")
_MAX_DEPTH = len(_PREFIX_KEY_COLUMNS) * LABELS_PER_LONG


def assign_leaves(signatures_df: DataFrame, num_trees: int) -> DataFrame:
    """Return ``tree``, ``region`` and ``doc_id`` for at least every document that shares a region.

    ``neighbour`` is the smallest id in the document's leaf and ``depth`` is the length of their
    common prefix. A document alone in its leaf is assigned to the deepest node that it shares.
    """
    tree = col("tree")
    keys = [
        get("signature", (tree + offset) % num_trees).alias(key)
        for offset, key in enumerate(_PREFIX_KEY_COLUMNS)
    ]
    entries_df = signatures_df.withColumn("tree", explode(lit(list(range(num_trees)))))
    entries_df = entries_df.select("tree", *keys, "doc_id")
    return (
        entries_df.repartitionByRange(*entries_df.columns)
        .sortWithinPartitions(*entries_df.columns)
        .mapInArrow(
            _place, "tree int, region long, doc_id long, neighbour long, depth long"
        )
    )


def find_nearest_neighbours(
    assignments_df: DataFrame, max_neighbours: int
) -> DataFrame:
    """Return each document's top candidate pairs (``low`` < ``high``) by total prefix length."""
    scored_pairs_df = (
        assignments_df.filter(col("neighbour") < col("doc_id"))
        .select(col("neighbour").alias("low"), col("doc_id").alias("high"), "depth")
        .repartition("high")
        .groupBy("low", "high")
        .agg(F.sum("depth").alias("labels"))
    )
    rank = row_number().over(Window.partitionBy("high").orderBy(desc("labels"), "low"))
    nearest_df = scored_pairs_df.withColumn("rank", rank).filter(
        col("rank") <= max_neighbours
    )
    return nearest_df.select("low", "high")


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        prefix_lengths = _common_prefix_lengths(batch)
        neighbours = doc_ids.copy()
        depths = np.zeros(len(doc_ids), np.int64)
        active_rows = np.arange(len(doc_ids))
        for depth in range(LABELS_PER_LONG, _MAX_DEPTH + 1):
            node_offsets = run_offsets(np.cumsum(prefix_lengths[active_rows] < depth))
            node_sizes = np.diff(node_offsets)
            min_ids = np.repeat(
                np.minimum.reduceat(doc_ids[active_rows], node_offsets[:-1]), node_sizes
            )
            row_node_sizes = np.repeat(node_sizes, node_sizes)
            neighbours[active_rows[row_node_sizes > 1]] = min_ids[row_node_sizes > 1]
            depths[active_rows[row_node_sizes > 1]] = depth
            active_rows = active_rows[row_node_sizes > LEAF_SIZE]
        # Always keep the first and last rows, as their regions may continue in another batch.
        shares_region = depths > 0
        shares_region[[0, -1]] = True
        assignments = batch.select(["tree", "region", "doc_id"])
        assignments = assignments.append_column("neighbour", neighbours).append_column(
            "depth", depths
        )
        yield assignments.filter(shares_region)


def _common_prefix_lengths(batch: pa.RecordBatch) -> np.ndarray:
    """Return the number of leading labels that each row shares with the previous row."""
    lengths = np.zeros(len(batch), np.int64)
    prefix_matches = np.diff(batch["tree"].to_numpy()) == 0
    for key in _PREFIX_KEY_COLUMNS:
        packed_labels = batch[key].to_numpy()
        differing_bits = packed_labels[1:] ^ packed_labels[:-1]
        for remaining_labels in reversed(range(LABELS_PER_LONG)):
            prefix_matches &= differing_bits >> (remaining_labels * LABEL_BITS) == 0
            lengths[1:] += prefix_matches
    return lengths
