"""Parse and import raw ledger files, given as rows of ``deployment_id`` and ``csv_text``.

These files were written by string concatenation, without quoting, and fully rewritten on each
append. They are therefore split on every comma, and may contain truncated, concatenated or
duplicate lines and extra header rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    split,
    when,
)

from tripmill.functions.parsing import finite_number
from tripmill.plans.ledger.entries import append_ledger_lines
from tripmill.session import checkpointed
from tripmill.sources.ledger_csv import LEDGER_FILE_COLUMNS
from tripmill.sources.table import Table

log = logging.getLogger(__name__)

_LINE_KEY = ("deployment_id", "line_no")
_STRING_COLUMNS = [
    name for name, dtype in LEDGER_FILE_COLUMNS.items() if dtype == "string"
]
_NUMERIC_COLUMNS = [
    name for name, dtype in LEDGER_FILE_COLUMNS.items() if dtype == "double"
]


def report_missing_files(files: DataFrame) -> DataFrame:
    """Log a warning for deployments whose ledger file is missing, and return their ids."""
    missing_df = files.filter(isnull("csv_text")).select("deployment_id")
    missing_count, example_id = missing_df.agg(
        count("*"), F.min("deployment_id")
    ).first()
    if missing_count:
        log.warning(
            "%d deployments have no ledger file, such as %d. Their daily run may never have "
            "finished.",
            missing_count,
            example_id,
        )
    return missing_df


def parse_ledger_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line into ``line_no``, ``text`` and the five typed ledger columns.

    All five columns are null unless the line has exactly five fields; unparseable numbers are also
    null. Files are repartitioned before they are split into lines. This shuffles fewer bytes than
    the parsed lines would, and windows within a deployment then need no additional shuffle.
    """
    fields = when(size("fields") == len(LEDGER_FILE_COLUMNS), col("fields"))
    columns = [
        (
            finite_number(fields[index]) if name in _NUMERIC_COLUMNS else fields[index]
        ).alias(name)
        for index, name in enumerate(LEDGER_FILE_COLUMNS)
    ]
    lines = posexplode(split("csv_text", r"\r?\n")).alias("place", "text")
    return (
        files.repartition("deployment_id")
        .select("deployment_id", lines)
        .filter(col("text") != "")
        .withColumn("line_no", col("place").cast("bigint") + 1)
        .withColumn("fields", split("text", ","))
        .select(*_LINE_KEY, "text", *columns)
    )


def judged_lines(files: DataFrame) -> DataFrame:
    """Classify non-empty lines as ``header``, ``bad_shape``, ``bad_number``, ``repeated`` or ``ok``.

    Only ``repeated`` and ``ok`` lines keep their parsed fields. Each window partition holds the
    duplicates of one line in one file, so it is never larger than the input row it came from.
    """
    first_line_no = F.min("line_no").over(Window.partitionBy("deployment_id", "text"))
    blank_checks = [coalesce(name, lit("")) == "" for name in _STRING_COLUMNS]
    verdict = (
        when(col("text") == ",".join(LEDGER_FILE_COLUMNS), "header")
        .when(greatest(*blank_checks), "bad_shape")
        .when(greatest(*map(isnull, _NUMERIC_COLUMNS)), "bad_number")
        .when(col("line_no") > first_line_no, "repeated")
        .otherwise("ok")
    )
    is_well_formed = col("verdict").isin("ok", "repeated")
    fields = [
        when(is_well_formed, col(name)).alias(name) for name in LEDGER_FILE_COLUMNS
    ]
    lines = parse_ledger_lines(files).withColumn("verdict", verdict)
    return lines.select(*_LINE_KEY, "verdict", *fields, "text")


def import_ledger_files(
    files: DataFrame, ledger_location: str, quarantine_location: str
) -> DataFrame:
    """Load valid lines into a typed ledger table, and quarantine malformed and duplicate lines.

    Each table is overwritten in a single commit. Returns every line with its ``verdict``.
    """
    spark = files.sparkSession
    report_missing_files(files)
    lines = checkpointed(judged_lines(files))
    verdict = col("verdict")
    rejected_lines = lines.filter(~verdict.isin("ok", "header")).select(
        *_LINE_KEY, "verdict", "text"
    )
    Table.open(spark, quarantine_location).cleared().commit(rejected_lines)
    valid_lines = lines.filter(verdict == "ok").select(*_LINE_KEY, *LEDGER_FILE_COLUMNS)
    append_ledger_lines(Table.open(spark, ledger_location).cleared(), valid_lines)
    return lines.drop("text")
