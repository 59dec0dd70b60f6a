import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tripmill.errors import ArgumentError
from tripmill.llm.language_id import identify_languages, train_language_model

EXAMPLES = [
    ("en", "the weather is fine and the children are in the garden"),
    ("en", "there is nothing that they would rather do"),
    ("en", "there is nothing that they would rather do"),
    ("de", "das Wetter ist schön und die Kinder sind im Garten"),
    ("de", "es gibt nichts, was sie lieber täten"),
    ("fr", None),
    ("fr", ""),
    (None, "zzz qqq"),
]


def train_model(spark, examples=EXAMPLES, **options):
    return train_language_model(
        create_df(spark, "lang string, text string", examples), **options
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits with a naive byte-by-byte PPM (method C with exclusions)."""
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for context_len in range(min(pos, order) + 1):
                counts_by_context[data[pos - context_len : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for context_len in range(min(pos, order), -1, -1):
            if counts := counts_by_context.get(data[pos - context_len : pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                if counts[byte]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    model = train_model(spark, order=order)
    texts = ["the garden is there", "schöne Kinder", "t", *EDGE_CASE_TEXTS[:7]]
    assert list(model.trees) == ["de", "en"]
    for language, bits in zip(model.trees, model.code_lengths(pa.array(texts)).T):
        training_texts = [text for lang, text in EXAMPLES if lang == language]
        expected = [
            reference_code_length(training_texts, text or "", order) for text in texts
        ]
        assert bits.tolist() == pytest.approx(expected)


def test_predicts_language_or_undetermined_for_text_without_letters(spark, model):
    texts = [
        "they are in the garden",
        "die Kinder sind schön",
        "12 + 3!",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = index_by_id(
        identify_languages(with_conflicting_columns(documents(spark, texts)), model)
    )
    assert [rows_by_id[doc_id]["lang_pred"] for doc_id in range(6)] == [
        "en",
        "de",
        *["und"] * 4,
    ]
    assert [rows_by_id[doc_id]["score"] for doc_id in range(2, 6)] == [0] * 4
    assert all(
        0.5 <= rows_by_id[doc_id]["score"] <= 1
        for doc_id in (0, 1, *range(6, len(texts)))
    )


def test_preserves_duplicate_rows_and_null_ids(spark, model):
    df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "the garden"), (1, "the garden"), (None, "schön")]
    )
    predictions_df = identify_languages(df, model).select("doc_id", "lang_pred")
    assert_rows_equal(predictions_df, [(1, "en"), (1, "en"), (None, "de")])


def test_breaks_ties_alphabetically(spark):
    tied_model = train_model(spark, [("b", "same text"), ("a", "same text")])
    predictions_df = identify_languages(documents(spark, ["same"]), tied_model)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("a", 0.5)])


def test_max_grams_prunes_rare_contexts_and_still_distinguishes_languages(spark, model):
    def count_ngrams(model):
        return sum(len(tree.grams) for tree in model.trees.values())

    pruned_model = train_model(spark, max_grams=120)
    assert count_ngrams(pruned_model) <= 120 < count_ngrams(model)
    assert pruned_model.code_lengths(pa.array(["they rather", "sie sind"])).argmin(
        1
    ).tolist() == [1, 0]


def test_empty_inputs(spark, model):
    assert_rows_equal(identify_languages(documents(spark, []), model), [])
    untrained_predictions_df = identify_languages(
        documents(spark, ["text"]), train_model(spark, [])
    )
    assert_rows_equal(untrained_predictions_df, [(0, "und", 0.0, None)])


def test_rejects_order_above_ngram_limit(spark):
    with pytest.raises(ArgumentError):
        train_model(spark, order=7)
