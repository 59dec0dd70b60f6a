"""Integration tests for the built-in corpus queries on a full dataset."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.llm.test_pii import reference_spans
from tests.support import assert_matches_sql, assert_rows_equal, dataset, create_df
from tripmill.catalog import get_reference_sql
from tripmill.llm import queries
from tripmill.llm.__main__ import main
from tripmill.llm.tokens.tokenizer import read_tokenizer
from tripmill.sources.frames import read_dataset

QUERIES_WITH_SQL = [
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.warc_round_trip,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = (
        read_dataset(spark, dataset("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    return {doc_id: text or "" for doc_id, text in sorted(rows)}


def reference_token_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_str(read_tokenizer(tokenizer_file)).encode_batch(
        list(texts.values())
    )
    return [np.array(encoding.ids, "<u4") for encoding in encodings]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql(spark, query):
    assert_matches_sql(
        query(spark, dataset("sf0.01")), get_reference_sql(query), dataset("sf0.01")
    )


def test_bpe_round_trip(spark, texts):
    expected = [
        (doc_id, len(ids), sha256(ids), sha256(text.encode()))
        for (doc_id, text), ids in zip(
            texts.items(), reference_token_ids(queries.BYTE_TOKENIZER, texts)
        )
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, dataset("sf0.01")), expected)


def test_bpe_round_trip_preserves_rows_with_duplicate_and_null_ids(spark, tmp_path):
    rows = [(1, "one"), (1, "one"), (1, "another"), (None, "no id"), (2, None)]
    create_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    texts_by_index = {i: text or "" for i, (_, text) in enumerate(rows)}
    expected = [
        (doc_id, len(ids), sha256(ids), sha256((text or "").encode()))
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(queries.BYTE_TOKENIZER, texts_by_index)
        )
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, str(tmp_path)), expected)


def test_token_store_round_trip(spark, texts):
    id_arrays = [
        np.append(ids, 2).astype("<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER, texts)
    ]
    lengths = list(map(len, id_arrays))
    expected = zip(
        texts, accumulate(lengths, initial=0), lengths, map(zlib.crc32, id_arrays)
    )
    assert_rows_equal(
        queries.token_store_round_trip(spark, dataset("sf0.01")), expected
    )


def test_personal_data_query_via_cli(spark, texts, tmp_path):
    expected = []
    for doc_id, text in texts.items():
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        counts = [
            serialised_spans.count(f"{kind}:")
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, sha256(serialised_spans.encode()), serialised_spans)
        )
    main(["personal_data", dataset("sf0.01"), f"{tmp_path}/found"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/found").drop("top_score"), expected
    )


def test_language_id_accuracy_on_held_out_documents(spark):
    ground_truth_df = read_dataset(spark, dataset("sf0.01"), "documents")
    held_out_df = queries.document_languages(spark, dataset("sf0.01")).filter(
        "held_out"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert (
        held_out_df.join(ground_truth_df, "doc_id").agg(avg(is_correct)).first()[0]
        > 0.97
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    labels_df = read_dataset(spark, dataset("sf0.1"), "labels")
    held_out_df = queries.toxicity_scores(spark, dataset("sf0.1")).filter("held_out")
    table = held_out_df.join(labels_df, "doc_id").select("toxic", "predicted").toArrow()
    toxic, predicted = (column.to_numpy() == 1 for column in table.columns)
    assert predicted[toxic].mean() > 0.9
    assert toxic[predicted].mean() > 0.9
