"""Job outputs: one Parquet folder per output and run date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.dates import validate_run_date
from tripmill.errors import ArgumentError, MissingInputError
from tripmill.operators.combine import with_label_columns, union_all
from tripmill.sources import storage

# Some clusters disable the _SUCCESS marker, but it is needed to detect complete outputs.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class OutputStore:
    """Reads and writes job outputs at ``<folder>/<output name>/<run date>``."""

    spark: SparkSession
    folder: str

    def path(self, name: str, run_date: str) -> str:
        """Return an output's path, validating both parts so it cannot be a parent folder."""
        if not name.isidentifier():
            raise ArgumentError(f"An output name is a single word, not {name!r}.")
        return f"{self.folder.rstrip('/')}/{name}/{validate_run_date(run_date)}"

    def is_complete(self, name: str, run_date: str) -> bool:
        """Return whether the output has a ``_SUCCESS`` marker."""
        return storage.exists(self.spark, f"{self.path(name, run_date)}/_SUCCESS")

    def write(self, name: str, run_date: str, df: DataFrame) -> DataFrame:
        """Overwrite only this run date's output with ``df`` and return the stored result."""
        path = self.path(name, run_date)
        df.write.mode("overwrite").option(_SUCCESS_MARKER_SETTING, True).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, run_date: str) -> DataFrame:
        """Read one run date's output, raising ``MissingInputError`` if it is incomplete."""
        return self.spark.read.parquet(self._finished_path(name, run_date))

    def read_runs(self, name: str, run_dates: Sequence[str]) -> DataFrame:
        """Union the given dates' outputs using the latest one's schema, adding ``run_date``."""
        reader = self.spark.read.schema(self.read(name, max(run_dates)).schema)
        return union_all(
            with_label_columns(
                reader.parquet(self._finished_path(name, run_date)), run_date=run_date
            )
            for run_date in run_dates
        )

    def _finished_path(self, name: str, run_date: str) -> str:
        if not self.is_complete(name, run_date):
            raise MissingInputError(
                f"There is no finished output at {self.path(name, run_date)}."
            )
        return self.path(name, run_date)
