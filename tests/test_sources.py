"""Tests for the CSV readers and writers. The edge-case strings are synthetic."""

from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, create_df
from tripmill.errors import MissingInputError, SchemaError, TripmillError
from tripmill.plans.ledger.trends import file_duration_series
from tripmill.session import CHECKPOINT_DIR_SETTING, get_shared_folder
from tripmill.sources.ledger_csv import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    CsvLedger,
    read_ledger_file,
)
from tripmill.sources.zone_csv import ZONE_COLUMNS, read_zone_lookup, write_zone_lookup

EDGE_CASE_TEXTS = [
    " padded ",
    " ",
    'a "b", c',
    '"',
    "back\\",
    "two\nlines",
    "cr\rlf\r\n",
]
EDGE_CASE_TEXTS += ["#1", "Zé", "N/A"]
LOOKUP_SCHEMA = ", ".join(f"{name} string" for name in ZONE_COLUMNS)


def test_lookup_csv_round_trip_preserves_text(spark, tmp_path):
    rows = [(text, None, text, text) for text in [*EDGE_CASE_TEXTS, "x" * 50_000, None]]
    path = write_zone_lookup(
        create_df(spark, LOOKUP_SCHEMA, rows), f"{tmp_path}/lookup"
    )
    assert_rows_equal(read_zone_lookup(spark, path), rows)


def test_lookup_columns_are_resolved_by_name(spark, tmp_path):
    csv_text = "Zone,note,LocationID,service_zone,Borough\r\nz,n,007,,b\r\n"
    (tmp_path / "zones.csv").write_text(csv_text)
    assert_rows_equal(
        read_zone_lookup(spark, f"{tmp_path}/zones.csv"), [("007", "b", "z", None)]
    )


def test_read_lookup_raises_on_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_zone_lookup(spark, f"{tmp_path}/zones.csv")
    (tmp_path / "zones.csv").write_text("locationid,zone,service_zone\n1,z,s\n")
    with pytest.raises(SchemaError, match="lacks the column borough"):
        read_zone_lookup(spark, f"{tmp_path}/zones.csv")


def test_ledger_append_deduplicates_entries_and_preserves_values(spark, tmp_path):
    entries = [
        (1, run_id, "job", "b", 0.001, 4e-05) for run_id in [*EDGE_CASE_TEXTS, ""]
    ]
    ledger = CsvLedger(spark, str(tmp_path))
    for batch in (entries[6:7], entries[3:], entries, entries):
        ledger.append(create_df(spark, LEDGER_SCHEMA, batch))
    assert_rows_equal(ledger.read(), entries)


def test_ledger_files_concatenate_into_csv_with_single_header(spark, tmp_path):
    ledger = CsvLedger(spark, str(tmp_path))
    for run_id in ("run_1", "run_2"):
        ledger.append(
            create_df(spark, LEDGER_SCHEMA, [(1, run_id, "job", "b", 1.5, None)])
        )
    paths = [tmp_path / "header.csv", *sorted(tmp_path.glob("entries-*/*/*.csv"))]
    assert "".join(path.read_text() for path in paths).splitlines() == [
        ",".join(LEDGER_COLUMNS),
        "1,run_1,job,b,1.5,",
        "1,run_2,job,b,1.5,",
    ]


def test_single_ledger_file_is_reported_in_run_order(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no ledger"):
        read_ledger_file(spark, f"{tmp_path}/log.csv")
    csv_text = "run_10,job_c_skew,b,1,0\nrun_9,job_c_skew,b,None,0\ntorn,job"
    (tmp_path / "log.csv").write_text(csv_text)
    assert_rows_equal(
        file_duration_series(read_ledger_file(spark, f"{tmp_path}/log.csv", 5)),
        [
            (5, "job_c_skew", 1, "run_9", 9, None),
            (5, "job_c_skew", 2, "run_10", 10, 1.0),
        ],
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///s/"}))
        == "hdfs:///s"
    )
    with pytest.raises(TripmillError, match=CHECKPOINT_DIR_SETTING):
        get_shared_folder(make_cluster_session({}))
