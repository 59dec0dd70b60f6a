import re

from pyspark.sql.functions import col, length, lit, when

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, physical_plan
from tripmill.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def make_deduplicator(spark, folder, **options):
    return ExactDeduplicator(
        spark, str(folder / "inbox"), str(folder / "kept"), **options
    )


def land(spark, folder, rows):
    create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(1).write.parquet(
        str(folder / "inbox"), mode="append"
    )


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark, tmp_path):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        "Ab é",
        "aB é",
        "ab É",
        None,
        "",
        "AB",
        "ab",
        "ab ",
        long_text,
        long_text.upper(),
        long_text + "!",
    ]
    land(spark, tmp_path, enumerate(texts))
    groups_df = make_deduplicator(spark, tmp_path).catch_up().groups()
    keep_ids = [1, 1, 2, 4, 4, 6, 6, 7, 9, 9, 10]
    expected = [
        (i, keep_id, keep_ids.count(keep_id), i == keep_id)
        for i, keep_id in enumerate(keep_ids)
    ]
    assert_rows_equal(groups_df.select(*RESULT_COLUMNS), expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(groups_df))


def test_state_persists_across_restarts_and_first_id_is_stable(spark, tmp_path):
    land(spark, tmp_path, [(5, "old"), (6, "other")])
    make_deduplicator(spark, tmp_path).catch_up()
    land(spark, tmp_path, [(1, "OLD"), (9, "Old"), (2, "new")])
    groups_df = make_deduplicator(spark, tmp_path).catch_up().catch_up().groups()
    assert_rows_equal(
        groups_df.select("doc_id", "first_id", "keep_id", "group_size"),
        [(5, 5, 9, 3), (1, 5, 9, 3), (9, 5, 9, 3), (6, 6, 6, 1), (2, 2, 2, 1)],
    )
    assert "RocksDB" in (tmp_path / "kept/state/offsets/0").read_text()


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    land(spark, tmp_path, [(1, "cat"), (2, "dog")])
    land(spark, tmp_path, [(3, "DOG"), (4, "Cat"), (5, "owl")])
    weak_hash_deduplicator = make_deduplicator(
        spark, tmp_path, digest=lambda text: length(text).cast("string")
    )
    assert_rows_equal(
        weak_hash_deduplicator.catch_up(files_per_batch=1)
        .groups()
        .select(*RESULT_COLUMNS),
        [
            (1, 4, 2, False),
            (4, 4, 2, True),
            (2, 3, 2, False),
            (3, 3, 2, True),
            (5, 5, 1, True),
        ],
    )


def test_handles_skewed_text_distribution(spark):
    text_col = when(col("id") % 3 == 0, "Hot").otherwise(col("id").cast("string"))
    deduped_df = drop_exact_duplicates(
        spark.range(90_000).select("id", text_col).toDF("doc_id", "text")
    )
    assert deduped_df.count() == 60_001
    assert_rows_equal(deduped_df.where("text = 'Hot'"), [(89_997, "Hot")])


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (2, "B"),
        (None, "c"),
        (None, "c"),
        (3, None),
    ]
    df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "_metadata", lit(0)
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    expected = [(1, "a"), (2, "B"), (None, "c"), (3, None)]
    assert_rows_equal(
        deduped_df, [(*CONFLICTING_COLUMN_NAMES, *row, 0) for row in expected]
    )


def test_empty_input(spark, tmp_path):
    assert_rows_equal(drop_exact_duplicates(documents(spark, [])), [])
    (tmp_path / "inbox").mkdir()
    assert_rows_equal(make_deduplicator(spark, tmp_path).catch_up().groups(), [])
