"""Tests for toxicity scoring. The toxic terms used here are made-up words."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tripmill.llm.arrays import sizes_to_offsets
from tripmill.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tripmill.llm.toxicity.block_max import BlockMaxIndex
from tripmill.llm.toxicity.terms import SparseVectors

LABEL_SCHEMA = "doc_id long, toxic int"
NEUTRAL_WORDS = random_words(200, 1)
TOXIC_WORDS = ["grobnik", "grobniks", "zarfhead", "plütz"]


def make_text(seed, toxic):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(NEUTRAL_WORDS, k=60) + rng.choices(TOXIC_WORDS, k=2 * toxic)
    )


TEXTS = [make_text(doc_id, doc_id % 5 == 0) for doc_id in range(300)]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*LABELS, LABELS[0], (None, 1), (1, None), (999, 1)]
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, TEXTS)), labels_df
    )


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], sizes_to_offsets(np.count_nonzero(matrix, axis=1))
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([1, 3, 32]))
def test_index_matches_brute_force_search_including_ties(seed, top_k, block_size):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 3, (200, 9)) * (rng.random((200, 9)) < 0.2)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    query, matrix = matrix[0], matrix[1:]
    index = BlockMaxIndex(to_sparse_vectors(matrix), 9, block_size)
    neighbor_ids, cosines = index.nearest(
        np.flatnonzero(query), query[query > 0], top_k
    )
    exact_cosines = (matrix @ query).round(9)
    expected = [
        i for i in np.argsort(-exact_cosines, kind="stable")[:top_k] if exact_cosines[i]
    ]
    assert neighbor_ids.tolist() == expected
    assert cosines.tolist() == pytest.approx(exact_cosines[expected])


def test_index_prunes_blocks_that_cannot_reach_top_k():
    angles = np.linspace(0.1, 1.4, 32_000)
    index = BlockMaxIndex(
        to_sparse_vectors(np.column_stack([np.cos(angles), np.sin(angles)])), 2
    )
    with patch.object(index, "_scores", wraps=index._scores) as scores_spy:
        assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [0, 1, 2]
    assert sum(len(call.args[0]) for call in scores_spy.call_args_list) < 10


def test_weights_are_tf_idf_over_all_documents(model):
    def idf(word):
        return 1 + np.log((1 + len(TEXTS)) / (1 + sum(word in text for text in TEXTS)))

    weights = model.vocabulary.vectors(pa.array(["Zarfhead, zarfhead “PLÜTZ”"])).weights
    assert np.linalg.norm(weights) == pytest.approx(1)
    expected = np.array([np.sqrt(3), idf("plütz"), np.sqrt(2) * idf("zarfhead")])
    assert np.unique(weights) / weights[0] == pytest.approx(expected / np.sqrt(3))


def test_unseen_texts_are_scored_by_nearest_neighbors(spark, model):
    texts = [make_text(1000 + doc_id, doc_id % 2) for doc_id in range(40)]
    rows_by_id = index_by_id(score_toxicity(documents(spark, texts), model))
    for doc_id, row in rows_by_id.items():
        assert row["score"] > 0.9 if doc_id % 2 else row["score"] < 0.05
    evidence = rows_by_id[1]["evidence"]
    assert len(evidence) == 10
    assert all(
        neighbor["toxic"] == 1 and neighbor["example_id"] % 5 == 0
        for neighbor in evidence
    )
    assert evidence == sorted(evidence, key=lambda neighbor: -neighbor["cosine"])


def test_detects_unseen_inflection_at_end_of_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " Grobnikish" * 2000]
    rows_by_id = index_by_id(score_toxicity(documents(spark, texts), model))
    assert rows_by_id.pop(len(EDGE_CASE_TEXTS))["score"] > 0.5
    assert all(
        row["score"] < 0.05 and row["evidence"] == [] for row in rows_by_id.values()
    )


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(3)
    texts = [make_text(i, i % 4 == 0) for i in range(2000)]
    labels = [
        (i, int(rng.random() < (0.6 if i % 4 == 0 else 0.1))) for i in range(2000)
    ]
    noisy_model = fit_toxicity_model(
        documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
    )
    holdout_texts = pa.array([make_text(5000 + i, i % 2) for i in range(400)])
    scores = noisy_model.judge(holdout_texts).field("score").to_numpy()
    assert (scores[::2].mean(), scores[1::2].mean()) == pytest.approx(
        (0.1, 0.6), abs=0.06
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*clean_rows, (3, "you zarfhead")])
    )
    assert_rows_equal(
        drop_toxic(docs_df, model),
        [(*CONFLICTING_COLUMN_NAMES, *row) for row in clean_rows],
    )


def test_model_respects_size_limits(spark):
    docs_df = documents(spark, TEXTS)
    labels_df = create_df(spark, LABEL_SCHEMA, LABELS)
    small_model = fit_toxicity_model(
        docs_df, labels_df, max_examples=200, max_postings=70
    )
    assert 0 < len(small_model.index._weights) - len(small_model.labels) <= 70


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 0)], 0.5)]
)
def test_too_few_labels_yield_constant_score(spark, labels, score):
    docs_df = documents(spark, TEXTS[:2])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert [row["score"] for row in index_by_id(scored_df).values()] == pytest.approx(
        [score] * 2
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert_rows_equal(
        score_toxicity(
            empty_df, fit_toxicity_model(empty_df, create_df(spark, LABEL_SCHEMA, []))
        ),
        [],
    )
