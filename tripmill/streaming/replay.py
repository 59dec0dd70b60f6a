"""Replay an archived dataset through a streaming job for backfills or testing."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripmill.plans.workspace import Workspace
from tripmill.schemas import TRIP_SCHEMA
from tripmill.sources import storage
from tripmill.streaming.runner import StreamJob, read_parquet_stream


class MonthlyFileSource:
    """A streaming source that replays a dataset table into a landing folder, month by month.

    The files hold all rows, projected to ``schema``. ``month`` assigns each row to a file.
    """

    def __init__(
        self, workspace: Workspace, name: str, schema: StructType | str, month: Column
    ) -> None:
        self._spark = workspace.spark
        self._folder = workspace.path(f"inbox/{name}")
        storage.make_folder(self._spark, self._folder)
        self.stream = read_parquet_stream(self._spark, self._folder, schema)

        staging_path = workspace.path(f"staging/{name}")
        df = workspace.read(name).select(*self.stream.columns, month.alias("arrival"))
        df.write.partitionBy("arrival").parquet(staging_path)
        if not storage.list_folder(self._spark, staging_path):
            # Jobs create their tables when the first file arrives, so at least one is required.
            df.drop("arrival").write.parquet(f"{staging_path}/empty")
        self.pending = [
            f"{staging_path}/{file}"
            for file in storage.list_folder(self._spark, staging_path)
        ]

    def land_next(self) -> None:
        """Move the next pending file into the landing folder."""
        path = self.pending.pop(0)
        storage.publish(self._spark, path, f"{self._folder}/{posixpath.basename(path)}")

    def land_rest(self) -> None:
        """Move all pending files into the landing folder."""
        while self.pending:
            self.land_next()


def replay_trips(
    workspace: Workspace, build_job: Callable[[DataFrame], StreamJob]
) -> None:
    """Replay monthly trip files one at a time, restarting the job from its checkpoint for each."""
    source = MonthlyFileSource(workspace, "trips", TRIP_SCHEMA, col("file_month"))
    job = build_job(source.stream)
    while source.pending:
        source.land_next()
        job.catch_up(workspace.path("checkpoint"))
