"""Tokenizer loading on executors and dictionary encoding to tokenize each distinct word once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmill.errors import ArgumentError, MissingInputError
from tripmill.llm.arrays import list_array, sizes_to_offsets
from tripmill.llm.words import iter_text_batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

EMPTY_WORDS = pa.array([], pa.large_string())
EMPTY_IDS = pa.array([], pa.list_(pa.int32()))

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)


def read_tokenizer(file: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths resolve from ``$TOKENIZER_DIR`` if set."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if not path.is_file():
        raise MissingInputError(
            f"There is no tokenizer at {path}. Is {TOKENIZER_DIR_ENV_VAR} set?"
        )
    definition = path.read_text(encoding="utf-8")
    if json.loads(definition)["model"].get("dropout"):
        raise ArgumentError(
            f"{path} uses dropout, so equal words would not get equal ids."
        )
    return definition


@lru_cache(maxsize=1)
def load_tokenizer(definition: str, special_as_text: bool = False) -> Tokenizer:
    """Load the tokenizer with truncation and padding disabled. Cached per Python worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode each text independently and return its token ids."""
    chunks = [EMPTY_IDS]
    for batch in iter_text_batches(texts, 1 << 15):
        encodings = tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        chunks.append(
            list_array(np.fromiter(chain.from_iterable(ids), np.int32), offsets)
        )
    return pa.concat_arrays(chunks)


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Like ``encode_texts``, but call the model directly for Latin words, which is much faster."""
    if not (char_mapping := _build_char_mapping(tokenizer)):
        return encode_texts(tokenizer, words)
    is_latin = np.asarray(pc.match_substring_regex(words, f"^ ?[{_LATIN_LETTERS}]+$"))
    chunks = [encode_texts(tokenizer, words.filter(~is_latin))]
    tokenize = tokenizer.model.tokenize
    for batch in iter_text_batches(words.filter(is_latin), 1 << 15):
        normalized = (
            word.translate(char_mapping)
            for word in batch.to_numpy(zero_copy_only=False)
        )
        ids = [[token.id for token in tokenize(word)] for word in normalized]
        chunks.append(pa.array(ids, EMPTY_IDS.type))
    return pa.concat_arrays(chunks).take(
        np.argsort(np.argsort(is_latin, kind="stable"))
    )


def dictionary_encode_words(
    words: pa.Array, vocab: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's index in ``vocab`` after appending the unseen words, and those words.

    Unseen words are ordered by descending frequency, so the most common indices are small.
    """
    encoded = words.cast(vocab.type).dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocab_codes = pc.index_in(vocab, encoded.dictionary).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(encoded.dictionary), -1, np.int32)
    vocab_indices[vocab_codes[vocab_codes >= 0]] = np.flatnonzero(vocab_codes >= 0)
    new_codes = np.flatnonzero(vocab_indices < 0)
    new_codes = new_codes[np.argsort(-np.bincount(codes)[new_codes], kind="stable")]
    vocab_indices[new_codes] = len(vocab) + np.arange(len(new_codes))
    return vocab_indices[codes], encoded.dictionary.take(new_codes)


def gather_token_ids(
    word_token_ids: pa.ListArray, numbers: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return token ids for texts given as word indices (``numbers``) delimited by ``offsets``."""
    ids_per_word = word_token_ids.take(numbers)
    return list_array(ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets])


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters and a leading space to their pre-tokenized form; empty if context-dependent."""
    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        text.isalpha() or not text for text in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
    mapping[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(mapping[ord("a")])
    test_words = (_LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}")
    return (
        mapping
        if all(pre_tokenize(word) == [word.translate(mapping)] for word in test_words)
        else {}
    )
