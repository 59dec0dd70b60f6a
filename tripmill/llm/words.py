"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# Process texts in batches of about this size, so that temporary arrays fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, of about ``batch_bytes`` bytes each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[batch_slice] for batch_slice in bounded_slices(sizes, batch_bytes))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, ASCII-lowercased and stored as byte ranges into ``data``.

    ``offsets`` delimits each text's words, and ``text_offsets`` delimits each text's bytes.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, character_class: bytes) -> TokenizedTexts:
        """Split texts into words, defined as maximal runs of bytes matching ``character_class``."""
        raw, text_offsets = get_text_buffers(texts)
        data = raw.tobytes().lower()
        is_word_byte = np.frombuffer(
            b"\0" + data.translate(_build_char_class_table(character_class)) + b"\0",
            bool,
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        ends = np.flatnonzero(prev_in_word & is_boundary)
        return cls(
            data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """Each word's length in bytes."""
        return self.ends - self.starts

    @cached_property
    def heads(self) -> np.ndarray:
        """Each word's first eight bytes as a little-endian uint64."""
        return self._load(self.starts, self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads + self.sizes.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.sizes > 8)
        tail_counts = (self.sizes[long_words] - 1) // 8
        tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        word_indices = np.repeat(long_words, tail_counts)
        tails = self._load(
            self.starts[word_indices] + tail_offsets,
            self.sizes[word_indices] - tail_offsets,
        )
        tails = mix64(tails - tail_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(tails, sizes_to_offsets(tail_counts)[:-1])
        return hashes

    def spellings(self, numbers: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of the words at the indices in ``numbers``."""
        return self._words_and_gaps.take(2 * numbers)

    @cached_property
    def _words_and_gaps(self) -> pa.LargeBinaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries)

    def _load(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return strided_view[positions] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each full sliding window (n-gram) of ``width`` consecutive words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)


@cache
def _build_char_class_table(character_class: bytes) -> bytes:
    return bytes(
        bool(re.fullmatch(character_class, bytes([byte]))) for byte in range(256)
    )
