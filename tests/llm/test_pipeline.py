"""End-to-end pipeline tests on a synthetic dataset seeded with rows for each filter to drop."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, LABELS, TEXTS, make_text
from tests.support import assert_rows_equal, create_df
from tripmill.llm.runtime import stored

STORY_TEXT = " ".join(random_words(80, 7))
BENCHMARK_QUESTION = " ".join(random_words(15, 8))
CLEAN_DOCUMENTS = [
    (1, make_text(901, toxic=False)),
    (None, "no id"),
    (3, EDGE_CASE_TEXTS[-1]),
    (5, ""),
    (7, STORY_TEXT),
]
DROPPED_BY_STAGE = {
    "toxicity": [(10, make_text(900, toxic=True))],
    "exact_dedup": [(4, None), (6, STORY_TEXT.upper()), CLEAN_DOCUMENTS[0]],
    "near_dedup": [(8, f"{STORY_TEXT} the end")],
    "decontamination": [(9, f"As they asked: {BENCHMARK_QUESTION}?")],
}


def write_dataset(spark, folder, documents, labels, benchmark_items):
    create_df(spark, DOCUMENT_SCHEMA, documents).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{folder}/labels.parquet")
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = write_dataset(
        spark, tmp_path, enumerate(TEXTS), LABELS, [(1, BENCHMARK_QUESTION)]
    )
    remaining_rows = CLEAN_DOCUMENTS + [
        row for rows in DROPPED_BY_STAGE.values() for row in rows
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, remaining_rows))
    *filter_stages, (_, tokenise) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_columns = docs.columns
        docs = stored(stage(spark, docs, data_dir))
        for row in DROPPED_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs.columns == input_columns
        assert_rows_equal(docs.select("doc_id", "text"), remaining_rows)
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in CLEAN_DOCUMENTS
    ]
    assert_rows_equal(
        tokenise(spark, docs, data_dir).select("doc_id", "decoded_sha256"), digests
    )


def test_empty_dataset_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [], []))
    assert result_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert result_df.isEmpty()
