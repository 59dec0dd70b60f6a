from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    dataset,
    collect_sorted_rows,
    task_metrics,
    trip,
    create_trips_df,
)
from tripmill.errors import MissingInputError, SchemaError
from tripmill.plans.table import queries, trip_table
from tripmill.plans.table.schedule import (
    DEFAULT_SCHEDULE,
    Schedule,
    apply_change,
    as_of_run,
)
from tripmill.sources import compaction, storage
from tripmill.sources.frames import read_dataset
from tripmill.sources.raw_files import (
    FILE_NAME_TEMPLATE,
    export_monthly_files,
    raw_file_reader,
)
from tripmill.sources.table import Table

# Each trip has a unique vendorid, which serves as its row ID in these tests.
TRIPS = [
    trip("2023-01-31 23:59:59.999999", vendorid=1),
    trip("2023-02-01 00:00", vendorid=2),
    trip(None, vendorid=3),
    trip("2023-01-15", vendorid=4, file_month="2023-02"),
    trip("2004-05-01", vendorid=5, file_month="2023-02"),
    trip("2023-03-01", vendorid=6, file_month="2023-03"),
]


def ids(table: Table) -> list[int]:
    return sorted(row.vendorid for row in table.read().collect())


@pytest.fixture
def raw_folder(tmp_path):
    return f"{tmp_path}/raw/"


@pytest.fixture
def files(spark, raw_folder):
    return export_monthly_files(
        create_trips_df(spark, TRIPS), raw_folder, DEFAULT_SCHEDULE.files
    )


@pytest.fixture
def raw(spark, raw_folder, files):
    return raw_file_reader(spark, raw_folder)


@pytest.fixture
def january(spark, tmp_path, files):
    return trip_table.create_from_file(
        spark, f"{tmp_path}/trips", files["2023-01"], "2023-01"
    )


@pytest.fixture
def everything(spark, tmp_path):
    return trip_table.create_from_trips(
        spark, f"{tmp_path}/all", create_trips_df(spark, TRIPS)
    )


def test_recreating_table_resets_rows_and_load_history(spark, january, files, raw):
    trip_table.append_files(january, raw, "2023-02")
    recreated = trip_table.create_from_file(
        spark, january.location, files["2023-03"], "2023-03"
    )
    assert ids(recreated) == [6]
    assert ids(trip_table.append_files(recreated, raw, "2023-02")) == [4, 5, 6]


def test_file_is_not_reloaded_after_its_month_is_deleted(spark, january, raw):
    trip_table.delete_months(january, {"2023-01"})
    table = trip_table.append_files(Table.open(spark, january.location), raw, "2023-01")
    assert ids(table) == [2, 3]


def test_delete_drops_pickup_month_partition_without_rewriting_other_files(everything):
    remaining = trip_table.delete_months(everything, {"2023-01"})
    assert ids(remaining) == [2, 3, 5, 6]
    assert set(remaining.read().inputFiles()) < set(everything.read().inputFiles())
    assert trip_table.delete_months(remaining, {"2023-01", "1999-01"}) == remaining


def test_month_reads_prune_partitions_and_cover_whole_table(everything):
    dfs_by_month = {
        month: trip_table.read_month(everything, month) for month in everything.months
    }
    assert all("month=2023-02" in path for path in dfs_by_month["2023-02"].inputFiles())
    assert_rows_equal(
        everything.read(),
        [row for df in dfs_by_month.values() for row in collect_sorted_rows(df)],
    )


@pytest.mark.parametrize(
    "drift, complaint",
    [
        (lambda df: df.drop("tip_amount"), "lacks the column tip_amount"),
        (lambda df: df.withColumn("channel", lit("app")), "the table lacks: channel"),
        (lambda df: df.withColumn("extra", lit("1.5")), "has extra as string"),
    ],
)
def test_append_rejects_incompatible_schema(spark, january, drift, complaint):
    with pytest.raises(SchemaError, match=complaint):
        trip_table.append_trips(january, drift(create_trips_df(spark, TRIPS)))
    assert Table.open(spark, january.location) == january


def test_append_rejects_lossy_numeric_cast(spark, january):
    fractional_df = create_trips_df(spark, TRIPS).withColumn("vendorid", lit(1.5))
    with pytest.raises(SparkRuntimeException, match="vendorid does not fit bigint"):
        trip_table.append_trips(january, fractional_df)
    assert Table.open(spark, january.location) == january


def test_append_matches_columns_regardless_of_order_case_and_numeric_type(
    spark, january
):
    march_df = create_trips_df(spark, TRIPS[5:])
    drifted_df = march_df.withColumn("vendorid", col("vendorid").cast("double"))
    drifted_df = drifted_df.select(
        [col(name).alias(name.upper()) for name in sorted(march_df.columns)]
    )
    table = trip_table.append_trips(january, drifted_df)
    assert table.read().dtypes == january.read().dtypes
    assert_rows_equal(
        trip_table.read_month(table, "2023-03").drop("month"),
        collect_sorted_rows(march_df),
    )


def test_append_populates_missing_file_month_column(spark, january, tmp_path):
    path = tmp_path / FILE_NAME_TEMPLATE.format(month="2023-04")
    create_trips_df(spark, TRIPS[5:]).drop("file_month").write.parquet(str(path))
    table = trip_table.append_files(
        january, raw_file_reader(spark, str(tmp_path)), "2023-04"
    )
    assert trip_table.read_month(table, "2023-03").first().file_month == "2023-04"


def test_replacing_file_removes_all_its_old_rows_and_is_idempotent(spark, everything):
    reissued_df = create_trips_df(
        spark, [trip("2023-02-02", vendorid=7, file_month="2023-02")] * 2
    )
    replaced = trip_table.replace_files(everything, reissued_df)
    assert (
        ids(replaced)
        == ids(trip_table.replace_files(replaced, reissued_df))
        == [1, 2, 3, 6, 7, 7]
    )
    assert "2004-05" not in replaced.months
    assert replaced.folders_of({"2023-03", None}) == everything.folders_of(
        {"2023-03", None}
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, everything):
    corrected_rows = [{**TRIPS[2], "tip_amount": 9.0}] * 2
    corrections_df = create_trips_df(
        spark, [*corrected_rows, trip("2023-03-09", vendorid=7)]
    )
    merged = trip_table.merge_trips(everything, corrections_df)

    changed_df = trip_table.read_merge_result(merged).filter("merge_action <> 'kept'")
    assert_rows_equal(
        changed_df.select("vendorid", "tip_amount", "merge_action"),
        [(3, 9.0, "replaced"), (3, 9.0, "replaced"), (7, 2.0, "inserted")],
    )
    assert everything.folders - merged.folders == everything.folders_of({None})
    assert_rows_equal(
        trip_table.merge_trips(merged, corrections_df).read(),
        collect_sorted_rows(merged.read()),
    )


@pytest.mark.parametrize(
    "months, left", [(1, [3, 6]), (3, [1, 2, 3, 6]), (15, [1, 2, 3, 6])]
)
def test_retention_window_keeps_recent_and_undated_trips(january, raw, months, left):
    assert ids(trip_table.slide_window(january, raw, "2023-03", months)) == left


@pytest.mark.usefixtures("files")
def test_schedule_predicate_matches_table_snapshot_for_each_run(
    spark, tmp_path, raw_folder
):
    schedule = Schedule(
        "2023-01", appends={3: "2023-02"}, deletes={2: "2023-01", 4: "2023-02"}
    )
    expected = {1: [1, 2, 3], 2: [2, 3], 3: [2, 3, 4, 5], 4: [3, 4, 5]}
    for run_number in [*expected, 2]:
        table = apply_change(
            spark, f"{tmp_path}/t", raw_folder, f"2023010{run_number}", schedule
        )
        assert ids(table) == expected[run_number]

    table = Table.open(spark, f"{tmp_path}/t")
    trips = trip_table.with_month(create_trips_df(spark, TRIPS))
    assert ids(table) == expected[4]
    for run_number, vendor_ids in expected.items():
        assert ids(as_of_run(table, f"2023010{run_number}")) == vendor_ids
        assert_rows_equal(
            trips.filter(schedule.holds(run_number)).select("vendorid"), zip(vendor_ids)
        )


def test_run_can_be_retried_after_late_file_arrives(
    spark, january, raw_folder, tmp_path
):
    with pytest.raises(MissingInputError, match="2023-02 has not arrived"):
        apply_change(spark, january.location, f"{tmp_path}/elsewhere", "20230102")
    assert ids(apply_change(spark, january.location, raw_folder, "20230102")) == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.fixture
def fragmented(spark, tmp_path):
    trips = read_dataset(spark, dataset("sf0.001"), "trips").repartition(12)
    return trip_table.create_from_trips(spark, f"{tmp_path}/fragmented", trips)


def test_compaction_meets_target_file_size_and_preserves_rows(fragmented):
    february_files = Path(fragmented.location).glob("data/*/month=2023-02/*.parquet")
    target_bytes = sum(file.stat().st_size for file in february_files) // 3 + 1
    compacted = compaction.compact(fragmented, target_bytes)
    assert dict(compaction.count_files_per_month(compacted).collect())["2023-02"] == 3
    assert_rows_equal(compacted.read(), collect_sorted_rows(fragmented.read()))

    fully_compacted = compaction.compact(compacted)
    assert {
        row.file_count
        for row in compaction.count_files_per_month(fully_compacted).collect()
    } == {1}
    assert compaction.compact(fully_compacted) == fully_compacted


def test_compaction_does_not_buffer_rows_before_writing(spark, fragmented):
    with task_metrics(spark) as tasks:
        compaction.compact(fragmented)
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}


def test_compaction_respects_session_config_without_modifying_it(
    spark, fragmented, configure
):
    configure("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    compacted = compaction.compact(fragmented)
    (february_file,) = trip_table.read_month(compacted, "2023-02").inputFiles()
    assert february_file.endswith(".gz.parquet")
    assert compacted.spark is spark and spark.conf.getAll == original_conf


def test_compaction_interrupted_before_commit_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "publish", raise_interrupt)
        compaction.compact(fragmented)
    assert Table.open(spark, fragmented.location) == fragmented
    assert_rows_equal(
        compaction.compact(fragmented).read(), collect_sorted_rows(fragmented.read())
    )


def test_compaction_query_preserves_monthly_totals(spark):
    result_df = queries.compact_trip_table(spark, dataset("sf0.001"))
    totals_sql = """
        SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trip_count,
            sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
        FROM trips GROUP BY ALL
    """
    assert_matches_sql(
        result_df.drop("files_before", "files_after"), totals_sql, dataset("sf0.001")
    )
    file_counts = collect_sorted_rows(result_df.select("files_before", "files_after"))
    assert {after for _, after in file_counts} == {1} and max(file_counts)[0] > 3
