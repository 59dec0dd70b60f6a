import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower
from tripmill.llm.arrays import (
    HashSet,
    bounded_slices,
    distinct_per_segment,
    sizes_to_offsets,
)
from tripmill.llm.words import TokenizedTexts, window_hashes

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé \n\x00", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_and_hashes_do_not_collide(texts):
    tokenized = TokenizedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], rb"[^ \n]"
    )
    expected = [re.findall(rb"[^ \n]+", ascii_lower(text).encode()) for text in texts]
    words = tokenized.spellings(np.arange(len(tokenized.starts))).to_pylist()
    assert words == [word for text_words in expected for word in text_words]
    assert np.diff(tokenized.offsets).tolist() == list(map(len, expected))
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_words_with_swapped_chunks_hash_differently():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    tokenized = TokenizedTexts.split(
        pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c}"]), rb"\S"
    )
    assert len(set(tokenized.hashes())) == 3


def test_window_hashes_depend_on_word_order():
    hashes = window_hashes(
        TokenizedTexts.split(pa.array(["a b a b b a"]), rb"\S").hashes(), 2
    ).tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 0, 3, 1]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=5), max_size=5))
def test_deduplicates_values_within_each_segment(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    distinct, offsets = distinct_per_segment(
        values, sizes_to_offsets(np.fromiter(map(len, segments), int))
    )
    actual = [distinct[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [sorted(set(segment)) for segment in segments]


def test_oversized_segment_ends_its_slice():
    assert bounded_slices(np.array([4, 4, 50, 1, 1]), 10) == [slice(0, 3), slice(3, 5)]
    assert bounded_slices(np.array([], int), 10) == []


def test_hash_set_finds_only_members():
    probe_keys = np.array([5, 2**63 + 5, 9, 2**64 - 1], np.uint64)
    probe_indices, member_indices = HashSet(np.array([5, 2**64 - 1], np.uint64)).find(
        probe_keys
    )
    assert (probe_indices.tolist(), member_indices.tolist()) == ([0, 3], [0, 1])
    assert not len(HashSet(np.empty(0, np.uint64)).find(probe_keys)[0])
