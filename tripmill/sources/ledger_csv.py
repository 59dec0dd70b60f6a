"""CSV-backed performance ledger with one resource usage record per job run."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, crc32, lit, regexp_substr

from tripmill.errors import MissingInputError
from tripmill.schemas import JOB_RUN_KEY
from tripmill.sources import csv_format, storage
from tripmill.sources.frames import create_literal_df

# Column names and types of a single-deployment ledger file, in file order.
LEDGER_FILE_COLUMNS = {
    "run_id": "string",
    "job_type": "string",
    "batch_id": "string",
    "duration_seconds": "double",
    "total_dcu_hours": "double",
}
LEDGER_COLUMNS = {"deployment_id": "bigint", **LEDGER_FILE_COLUMNS}
LEDGER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LEDGER_COLUMNS.items()
)

# Without an explicit lineSep, the reader treats a quoted carriage return as the line separator.
_LINE_END = "\n"
_UNDATED_RUN_BUCKETS = 32


class LedgerEntry(NamedTuple):
    """A ledger record. ``total_dcu_hours`` is only available from a compute service."""

    deployment_id: int
    run_id: str
    job_type: str
    batch_id: str
    duration_seconds: float
    total_dcu_hours: float | None = None


@dataclass(frozen=True)
class CsvLedger:
    """A multi-deployment ledger, stored in a folder that Spark appends to in parallel.

    The header is written once, to ``header.csv``. Each append adds a folder of headerless
    files, so existing entries are never rewritten and an interrupted append is never visible.
    Appends are partitioned by run bucket, so retries are detected without a full scan.
    """

    spark: SparkSession
    folder: str

    @property
    def exists(self) -> bool:
        """Whether the ledger has been created."""
        return storage.exists(self.spark, f"{self.folder}/header.csv")

    def append(self, entries_df: DataFrame) -> None:
        """Append ``entries_df`` (one row per job run), skipping job runs already in the ledger."""
        if not self.exists:
            header = ",".join(LEDGER_COLUMNS) + "\n"
            storage.write_text_atomically(
                self.spark, f"{self.folder}/header.csv", header
            )
        new_df = entries_df.select(*LEDGER_COLUMNS, _run_bucket().alias("runs"))
        if append_paths := self._appends():
            partitions = {
                f"runs={row.runs}" for row in new_df.select("runs").distinct().collect()
            }
            candidate_paths = [
                f"{append_path}/{name}"
                for append_path in append_paths
                for name in storage.list_folder(self.spark, append_path)
                if name in partitions or not name.startswith("runs=")
            ]
            new_df = new_df.join(self._read(candidate_paths), JOB_RUN_KEY, "left_anti")
        path = f"{self.folder}/entries-{len(append_paths) + 1:08d}"
        staging_path = storage.new_staging_path(path)
        writer = new_df.write.partitionBy("runs").options(**csv_format.WRITE_OPTIONS)
        writer.csv(staging_path, lineSep=_LINE_END)
        if storage.list_folder(self.spark, staging_path):
            storage.publish(self.spark, staging_path, path)
        else:
            storage.remove_if_owned(self.spark, staging_path)

    def read(self) -> DataFrame:
        """Read all ledger entries."""
        if not self.exists:
            raise _missing_ledger_error(self.folder)
        return self._read(self._appends())

    def _appends(self) -> list[str]:
        names = storage.list_folder(self.spark, self.folder)
        return [
            f"{self.folder}/{name}" for name in names if name.startswith("entries-")
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], LEDGER_SCHEMA)
        reader = self.spark.read.options(
            **csv_format.READ_OPTIONS, recursiveFileLookup=True
        )
        # The string columns are never null, but the CSV reader parses empty strings as null.
        return reader.csv(
            paths, LEDGER_SCHEMA, mode="FAILFAST", lineSep=_LINE_END
        ).fillna("")


def read_ledger_file(
    spark: SparkSession, path: str, deployment_id: int = 0
) -> DataFrame:
    """Read a deployment's single-file ledger, unparsed, as ``deployment_id`` and ``csv_text``."""
    if not storage.exists(spark, path):
        raise _missing_ledger_error(path)
    return spark.read.text(path, wholetext=True).select(
        lit(deployment_id).cast("bigint").alias("deployment_id"),
        col("value").alias("csv_text"),
    )


def _run_bucket() -> Column:
    """Return the date in ``run_id``, falling back to one of a fixed number of hash buckets."""
    run_date = regexp_substr("run_id", lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    return coalesce(
        run_date, concat(lit("id-"), crc32("run_id") % _UNDATED_RUN_BUCKETS)
    )


def _missing_ledger_error(path: str) -> MissingInputError:
    return MissingInputError(
        f"There is no ledger at {path}. The first daily run creates it."
    )
