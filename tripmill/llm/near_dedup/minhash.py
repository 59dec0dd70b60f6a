"""Shingle sets and MinHash signatures for texts.

Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text's shingle set holds a 64-bit
hash of each window of ``width`` words, or a single hash of all its words if it has fewer.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_per_segment,
    list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from tripmill.llm.runtime import map_texts
from tripmill.llm.words import TokenizedTexts, window_hashes

# Each MinHash value is truncated to a 16-bit label, and each long in a signature packs four labels.
LABEL_BITS = 16
LABELS_PER_LONG = 4

_WORD_BYTE_PATTERN = rb"[^\x20\x09-\x0D]"
_SKETCH_TYPE = (
    "struct<n_shingles: long, digest: struct<a: long, b: long>, signature: array<long>>"
)


def build_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its full set of ``shingles``."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = _hash_shingles(texts, width)
        return list_array(shingles.view(np.int64), offsets)

    shingles = map_texts(documents.sparkSession, compute_shingle_sets, "array<long>")
    return documents.select("doc_id", shingles.alias("shingles"))


def sketches(documents: DataFrame, width: int, numbers: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit shingle set ``digest`` and a ``signature``."""
    sketch_fn = partial(_compute_sketches, width=width, numbers=numbers)
    sketch = map_texts(
        documents.sparkSession, sketch_fn, _SKETCH_TYPE, portion_bytes=1 << 19
    )
    return documents.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.split(texts, _WORD_BYTE_PATTERN)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than ``width`` words still fills a window.
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], n_windows)]
    return distinct_per_segment(shingles, sizes_to_offsets(n_windows))


def _compute_sketches(texts: pa.Array, width: int, numbers: int) -> pa.StructArray:
    shingles, offsets = _hash_shingles(texts, width)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]

    digests = np.zeros((2, len(texts)), np.uint64)
    digests[:, non_empty] = np.add.reduceat(shingles, starts), np.add.reduceat(
        mix64(shingles), starts
    )

    seeds = np.arange(1, numbers * LABELS_PER_LONG + 1, dtype=np.uint64)
    hashes = shingles.astype(np.uint32)
    permuted = np.empty_like(hashes)
    min_hashes = np.zeros((len(texts), len(seeds)), ">u2")
    for hash_index, multiplier in enumerate(
        mix64(seeds * GOLDEN_RATIO_64).astype(np.uint32) | 1
    ):
        np.multiply(hashes, multiplier, out=permuted)
        min_hashes[non_empty, hash_index] = np.minimum.reduceat(permuted, starts)

    signatures = min_hashes.view(">i8").astype(np.int64).ravel()
    return struct_array(
        n_shingles=np.diff(offsets),
        digest=struct_array(a=digests[0].view(np.int64), b=digests[1].view(np.int64)),
        signature=list_array(signatures, np.arange(len(texts) + 1) * numbers),
    )
