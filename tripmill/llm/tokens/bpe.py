"""Byte-level BPE encoding via a distinct-word table, and decoding via a vocabulary table.

Spark splits the texts into words. Each distinct word in the corpus is encoded once, and its token
ids are joined back to its occurrences. One row per occurrence would shuffle many times the corpus
size, heavily skewed towards a few keys. Instead, each task first dictionary-encodes the words in
its *block* of documents. Only the dictionary entries (*slots*) go through the join; the documents
are stored as sequences of slot indices and are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from tripmill.errors import ArgumentError
from tripmill.llm import task_io
from tripmill.llm.arrays import (
    bounded_slices,
    list_array,
    sizes_to_offsets,
    release_memory,
    run_offsets,
)
from tripmill.llm.runtime import shuffle_cleanup, ship_library, stored, sanitised_text
from tripmill.llm.tokens.tokenizer import (
    EMPTY_IDS,
    EMPTY_WORDS,
    encode_words,
    load_tokenizer,
    dictionary_encode_words,
    read_tokenizer,
    gather_token_ids,
)
from tripmill.llm.words import to_binary_array, get_text_buffers
from tripmill.operators.combine import MAX_BROADCAST_ROWS
from tripmill.session import new_scratch_path, session_settings

# A task starts a new block once the current block's word dictionary exceeds this many bytes.
BLOCK_WORD_BYTES = 32 << 20

# A word includes its leading whitespace and ends at the next whitespace, or at a period or comma
# after a letter. The tokenizer's own finer-grained pattern never merges across these boundaries.
_WORD_PATTERN = r"\s*+[^\s.,]++(?<=\p{L})|(?U:\s*+\S++|\s++)"
# Larger blocks need fewer slots per input byte, so smaller input partitions are coalesced.
_TASK_INPUT_BYTES = 128 << 20
# Join one hash bucket of words per pass, so only that bucket's shuffle files are on disk at a time.
_JOIN_PASSES = 2
_BLOCK_ROW_SCHEMA = (
    "block long, doc_id long, slots binary, first_slot int, words array<string>"
)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, block_word_bytes: int = BLOCK_WORD_BYTES
) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and ``ids`` for every input row.

    No special tokens are added, but one that appears literally in a text is encoded as its id. Null
    or empty text produces no ids. ``doc_id`` is passed through, so it may be duplicated or null.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        _validate_byte_level(read_tokenizer(tokenizer_file))
    )
    ship_library(spark)

    words = regexp_extract_all(sanitised_text(), lit(_WORD_PATTERN), 0)
    words_df = documents.select(col("doc_id").cast("long"), words.alias("words"))
    assign_slots = partial(_assign_word_slots, block_word_bytes=block_word_bytes)
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}):
        blocks = stored(
            words_df.coalesce(_estimate_task_count(documents)).mapInArrow(
                assign_slots, _BLOCK_ROW_SCHEMA
            )
        )

    @arrow_udf("array<int>")
    def encode(words: pa.Array) -> pa.Array:
        return encode_words(load_tokenizer(definition.value), words)

    slots = blocks.select(
        "block", "first_slot", posexplode("words").alias("place", "word")
    )
    slots = slots.select(
        "block", (col("first_slot") + col("place")).alias("slot"), "word"
    )
    folder = new_scratch_path(spark)
    with shuffle_cleanup(spark):
        for bucket in range(_JOIN_PASSES):
            bucket_slots = slots.filter(pmod(xxhash64("word"), _JOIN_PASSES) == bucket)
            word_table = (
                bucket_slots.select("word").distinct().withColumn("ids", encode("word"))
            )
            slot_ids = (
                bucket_slots.join(word_table, "word").drop("word").repartition("block")
            )
            slot_ids.write.parquet(
                folder, "append", partitionBy="block", compression="zstd"
            )

    sequences = blocks.filter(col("slots").isNotNull()).select(
        "block", "doc_id", "slots"
    )
    resolve_slots = partial(
        _resolve_word_slots, folder=task_io.qualify_path(spark, folder)
    )
    return sequences.mapInArrow(resolve_slots, "doc_id long, ids array<int>")


def decode_documents(
    encoded: DataFrame,
    tokenizer_file: str,
    keep_ids: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Decode each input row, returning ``doc_id``, ``ids`` (if ``keep_ids``) and ``text``.

    Special tokens are decoded literally, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. A null list is treated as empty. With ``packed``, ``ids`` is returned as
    binary: little-endian unsigned 32-bit integers, with all bits set for a null id.

    Each document is exploded to one row per distinct id, with the full id list on the first row,
    and joined to the vocabulary. The broadcast join preserves partitioning and row order.
    """
    spark = encoded.sparkSession
    ship_library(spark)
    ids = coalesce("ids", array()).cast("array<int>")
    exploded = inline(arrays_zip(array_distinct(ids), array(ids)))
    exploded = encoded.select(col("doc_id").cast("long"), exploded).toDF(
        "doc_id", "id", "ids"
    )
    pieces = exploded.join(
        broadcast(load_vocabulary(spark, tokenizer_file)), "id", "left"
    )
    ids_field = f"ids {'binary' if packed else 'array<int>'}, " if keep_ids else ""
    concatenate = partial(_concatenate_pieces, keep_ids=keep_ids, packed=packed)
    return pieces.mapInArrow(concatenate, f"doc_id long, {ids_field}text string")


def load_vocabulary(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """Load the vocabulary as a DataFrame mapping each token ``id`` to its ``piece`` bytes."""
    vocabulary = load_tokenizer(
        _validate_byte_level(read_tokenizer(tokenizer_file))
    ).get_vocab()
    if len(vocabulary) > MAX_BROADCAST_ROWS:
        raise ArgumentError(
            f"A vocabulary may have {MAX_BROADCAST_ROWS} pieces at most."
        )
    # Visible Latin-1 characters map to themselves; the remaining bytes map to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    ids = pa.array(vocabulary.values(), pa.int32())
    return stored(
        spark.createDataFrame(pa.table({"id": ids, "piece": pieces})).coalesce(1)
    )


def _validate_byte_level(definition: str) -> str:
    """Check that the tokenizer splits at every ``_WORD_PATTERN`` boundary; return it unchanged."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_boundary = any(
        token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \t\r\n.,")
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or crosses_boundary
        or not (is_plain and pre_tokenizer.get("use_regex", True))
    ):
        raise ArgumentError(
            "Only a plain byte-level tokenizer can be applied word by word."
        )
    return definition


def _estimate_task_count(documents: DataFrame) -> int:
    estimated_bytes = int(
        documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    n_tasks = min(math.ceil(estimated_bytes / _TASK_INPUT_BYTES), 1 << 20)
    return max(n_tasks, documents.sparkSession.sparkContext.defaultParallelism)


def _assign_word_slots(
    batches: Iterator[pa.RecordBatch], block_word_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one ``slots`` row per document and a final row of newly seen ``words``."""
    block = TaskContext.get().partitionId() << 32
    dictionary = EMPTY_WORDS
    for batch in batches:
        n_words = pc.list_value_length(batch["words"]).to_numpy()
        for chunk in bounded_slices(n_words, 1 << 20):
            if dictionary.nbytes > block_word_bytes:
                block, dictionary = block + 1, EMPTY_WORDS
            indices, new_words = dictionary_encode_words(
                batch["words"][chunk].flatten(), dictionary
            )
            slots = _encode_varints(indices, sizes_to_offsets(n_words[chunk]))
            n_rows = len(slots) + 1
            yield pa.record_batch(
                {
                    "block": pa.repeat(block, n_rows),
                    "doc_id": pa.concat_arrays(
                        [batch["doc_id"][chunk], pa.nulls(1, pa.int64())]
                    ),
                    "slots": pa.concat_arrays([slots, pa.nulls(1, pa.binary())]),
                    "first_slot": np.full(n_rows, len(dictionary), np.int32),
                    "words": list_array(
                        new_words.cast(pa.string()),
                        np.array([0] * n_rows + [len(new_words)]),
                    ),
                }
            )
            dictionary = pa.concat_arrays([dictionary, new_words])
    release_memory()


def _resolve_word_slots(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1)
    def load_slot_ids(block: int) -> pa.ListArray:
        ids = task_io.read_parquet(f"{folder}/block={block}").sort_by("slot")["ids"]
        ids = ids.combine_chunks().cast(EMPTY_IDS.type)
        release_memory()
        return ids

    for batch in batches:
        blocks = batch["block"].to_numpy()
        for start, end in pairwise(run_offsets(blocks).tolist()):
            rows = batch[start:end]
            for chunk in bounded_slices(
                pc.binary_length(rows["slots"]).to_numpy(), 1 << 18
            ):
                indices, offsets = _decode_varints(rows["slots"][chunk])
                word_ids = load_slot_ids(blocks[start]) if len(indices) else EMPTY_IDS
                ids = gather_token_ids(word_ids, indices, offsets)
                yield pa.record_batch({"doc_id": rows["doc_id"][chunk], "ids": ids})
    load_slot_ids.cache_clear()
    release_memory()


def _encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each slice as LEB128 varints: 7 bits per byte, low first, plus a continuation bit."""
    starts = sizes_to_offsets(
        sum((numbers >> bits > 0 for bits in (7, 14, 21, 28)), np.int8(1))
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(numbers):
        data[positions] = numbers | 128
        continued = np.flatnonzero(numbers > 127)
        numbers, positions = numbers[continued] >> 7, positions[continued] + 1
    data[starts[1:] - 1] &= 127
    return to_binary_array(data, starts[offsets]).cast(pa.binary())


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = get_text_buffers(packed)
    positions = ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.int32)
    pending = np.arange(len(ends))
    # Decode each varint backwards. Index -1 wraps to the final byte, which has no continuation bit.
    while len(continued := np.flatnonzero(data[positions - 1] > 127)):
        positions = positions[continued] - 1
        pending = pending[continued]
        numbers[pending] = numbers[pending] << 7 | data[positions] & 127
    return numbers, np.searchsorted(ends, byte_offsets)


def _concatenate_pieces(
    batches: Iterator[pa.RecordBatch], keep_ids: bool, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_document(batches):
        documents = batch.select(["doc_id", "ids"]).filter(batch["ids"].is_valid())
        pieces = batch["piece"].take(
            pc.index_in(documents["ids"].flatten(), batch["id"])
        )
        data, offsets = get_text_buffers(pieces)
        offsets = offsets[sizes_to_offsets(documents["ids"].value_lengths().to_numpy())]
        texts = [
            raw.decode(errors="replace")
            for raw in to_binary_array(data, offsets).to_pylist()
        ]
        documents = documents.append_column("text", pa.array(texts))
        if packed:
            documents = documents.set_column(1, "ids", _ids_to_bytes(documents["ids"]))
        yield documents if keep_ids else documents.drop_columns("ids")


def _ids_to_bytes(ids: pa.ListArray) -> pa.BinaryArray:
    data = ids.flatten().fill_null(-1).to_numpy().astype("<u4").view(np.uint8)
    return to_binary_array(
        data, 4 * sizes_to_offsets(ids.value_lengths().to_numpy())
    ).cast(pa.binary())


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no document is split across batches."""
    buffered = []
    for batch in batches:
        if buffered and len(starts := np.flatnonzero(batch["ids"].is_valid())):
            yield pa.concat_batches([*buffered, batch[: starts[-1]]])
            buffered, batch = [], batch[starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)
