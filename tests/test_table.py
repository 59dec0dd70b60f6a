import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_rows_equal, create_df
from tripmill.errors import ConcurrentModificationError, MissingInputError
from tripmill.sources.compaction import compact
from tripmill.sources.table import Table

SCHEMA = "n int, month string"
ROWS = [(1, "2023-01"), (2, "2023-02"), (3, None)]


@pytest.fixture
def table(spark, tmp_path):
    return Table.open(spark, f"{tmp_path}/table/").commit(
        create_df(spark, SCHEMA, ROWS)
    )


def test_reading_missing_table_or_version_raises(spark, tmp_path):
    missing_table = Table.open(spark, str(tmp_path))
    assert not missing_table.exists
    with pytest.raises(MissingInputError, match="no table"):
        missing_table.read()
    with pytest.raises(MissingInputError, match="no version 3"):
        missing_table.at(3)


def test_time_travel_reads_every_version(spark, table):
    appended = table.commit(create_df(spark, SCHEMA, [(4, "2023-01")]))
    appended.commit(replacing=appended.folders_of({"2023-01", "2023-02"}))

    latest = Table.open(spark, table.location)
    assert_rows_equal(latest.read(), [(3, None)])
    assert_rows_equal(latest.at(2).read(), [*ROWS, (4, "2023-01")])
    assert_rows_equal(latest.at(1).read(), ROWS)


def test_empty_table_preserves_schema(table):
    empty_df = table.commit(replacing=table.folders).read()
    assert empty_df.dtypes == [("n", "int"), ("month", "string")] and empty_df.isEmpty()


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "n", when(col("n") < 3, 0).otherwise(raise_error("no"))
    )
    with pytest.raises(SparkRuntimeException):
        table.marking("done", 1).commit(failing_df, replacing=table.folders)

    latest = Table.open(spark, table.location)
    assert latest == table
    assert_rows_equal(latest.read(), ROWS)


def test_concurrent_commit_is_rejected(spark, table):
    table.commit(create_df(spark, SCHEMA, [(4, None)]))
    with pytest.raises(ConcurrentModificationError):
        table.commit(create_df(spark, SCHEMA, [(5, None)]))
    assert_rows_equal(Table.open(spark, table.location).read(), [*ROWS, (4, None)])


def test_annotations_are_scoped_to_their_commit(spark, table):
    for n in (4, 5):
        annotated_df = create_df(spark, f"{SCHEMA}, note string", [(n, None, "new")])
        table = table.commit(annotated_df, annotations=["note"])
    assert table.read().columns == ["n", "month"]
    assert_rows_equal(
        table.read_annotated().filter("note IS NOT NULL"), [(5, None, "new")]
    )


def test_open_finds_latest_version_for_any_history_length(spark, table):
    for version in range(2, 19):
        table = table.commit()
        assert Table.open(spark, table.location).version == version


def test_only_folders_unreferenced_by_retained_versions_are_obsolete(spark, table):
    (january_folder,) = table.folders_of({"2023-01"})
    latest = table.commit().commit(
        create_df(spark, SCHEMA, [(4, "2023-01")]), replacing=[january_folder]
    )
    assert latest.obsolete_paths(oldest_kept=2) == []
    assert latest.obsolete_paths(oldest_kept=3) == [table.path_of(january_folder)]


def test_unpartitioned_table_can_be_compacted(spark, tmp_path):
    table = compact(
        Table.open(spark, str(tmp_path)).commit(spark.range(8)).commit(spark.range(2))
    )
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(table.read(), zip([*range(8), *range(2)]))


def test_folders_where_returns_folders_with_matching_rows(table):
    assert table.folders_where(col("n") > 1) == table.folders_of({"2023-02", None})
