"""Flat token files: raw little-endian token ids, with an end id after each document."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.errors import ArgumentError
from tripmill.llm.arrays import bounded_slices, sizes_to_offsets, release_memory
from tripmill.llm.binary_files import write_partition_files
from tripmill.llm.runtime import sanitised_text
from tripmill.llm.tokens.tokenizer import (
    EMPTY_IDS,
    EMPTY_WORDS,
    encode_texts,
    encode_words,
    load_tokenizer,
    dictionary_encode_words,
    read_tokenizer,
    gather_token_ids,
)
from tripmill.llm.words import to_binary_array, get_text_buffers

SUFFIX = ".bin"
# Memory limit for each Python worker's cache of token ids by word.
CACHE_BYTES = 64 << 20

# Bytes that cannot start whitespace or a special token: ASCII letters and digits, and UTF-8 lead
# bytes other than the four that can start a whitespace character.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_WORD_START_BYTE[0xC3:0xE1] = _IS_WORD_START_BYTE[0xE4:] = True
_PROBE_TEXT = (
    "It's one,  two.\nA.\n\n 3rd \u00a0 E\u0301té, b... \t we'll x.y,z ΣΑΣ 語 ! a  "
)


def id_type(tokenizer_file: str, end_id: int) -> str:
    """Return the NumPy dtype for stored token ids: uint16 if all ids fit, otherwise uint32."""
    if not 0 <= end_id < 1 << 31:
        raise ArgumentError(f"{end_id} is no token id.")
    vocabulary = load_tokenizer(read_tokenizer(tokenizer_file)).get_vocab()
    return "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each partition, in row order, into one file under ``folder``, which must be empty.

    Returns one row per input row: ``doc_id``, ``part``, ``file``, ``offset`` in tokens from the
    start of the file, and ``n_tokens`` including the end id. Null or empty text is written as just
    the end id. With ``special_as_text``, special tokens in a text are encoded as ordinary text.
    """
    dtype = id_type(tokenizer_file, end_id)
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def write(
        batches: Iterator[pa.RecordBatch], file: pa.NativeFile
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_shared_encoder(definition.value, special_as_text)
        tokens_written = 0
        for batch in batches:
            for chunk in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), 6 << 20
            ):
                ids = encoder.encode(batch["text"][chunk])
                sizes = ids.value_lengths().to_numpy().astype(np.int64)
                flat_ids = ids.flatten().to_numpy().astype(dtype)
                file.write(np.insert(flat_ids, np.cumsum(sizes), end_id).tobytes())
                offsets = tokens_written + sizes_to_offsets(sizes + 1)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "offset": offsets[:-1],
                        "n_tokens": sizes + 1,
                    }
                )
            release_memory()

    texts = documents.select(col("doc_id").cast("long"), sanitised_text().alias("text"))
    return write_partition_files(
        texts, folder, SUFFIX, write, "doc_id long, offset long, n_tokens long"
    )


class CachingEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    Falls back to encoding whole texts if splitting into words would change the tokenizer's output.
    """

    def __init__(
        self, definition: str, special_as_text: bool, cache_bytes: int = CACHE_BYTES
    ):
        self._tokenizer = load_tokenizer(definition, special_as_text)
        self._cache_bytes = cache_bytes
        self._words, self._ids = EMPTY_WORDS, EMPTY_IDS
        config = json.loads(definition)
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = (
            config["pre_tokenizer"] is not None
            and all(map(_stays_inside_word, config["added_tokens"]))
            and self._by_word(probe) == encode_texts(self._tokenizer, probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return (
            self._by_word(texts)
            if self.works_by_word
            else encode_texts(self._tokenizer, texts)
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            # Evict the newer half of the cache: words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        words, offsets = _split_words(texts)
        indices, new_words = dictionary_encode_words(words, self._words)
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, encode_words(self._tokenizer, new_words)]),
        )
        return gather_token_ids(self._ids, indices, offsets)


@lru_cache(maxsize=1)
def _get_shared_encoder(definition: str, special_as_text: bool) -> CachingEncoder:
    """Return the encoder shared by all tasks in this Python worker."""
    return CachingEncoder(definition, special_as_text)


def _stays_inside_word(token: dict) -> bool:
    content = token["content"].encode()
    has_boundary = _IS_WORD_START_BYTE[content[0]] or not set(content).isdisjoint(
        b" .,"
    )
    return not (has_boundary or token["rstrip"] or token["single_word"])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a word's leading space or trailing period or comma, and between sentences."""
    data, offsets = get_text_buffers(texts)
    left, right = data[:-1], data[1:]
    is_word_byte = np.frombuffer(
        data.tobytes().translate(_IS_WORD_START_BYTE.tobytes()), bool
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (left == ord(" ")) & is_word_byte[1:]
    is_boundary[1:-1] |= is_word_byte[:-1] & ((right == ord(".")) | (right == ord(",")))
    is_boundary[2:-1] |= (
        (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & is_word_byte[2:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )
