"""Daily run orchestration: update the trip table, run the jobs on that version, then log them."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.daily.jobs import DAILY_JOBS, Job, compute_shared_aggregates
from tripmill.plans.table.schedule import DEFAULT_SCHEDULE, Schedule, apply_change
from tripmill.session import run_concurrently
from tripmill.sources import storage
from tripmill.sources.frames import create_literal_df
from tripmill.sources.ledger_csv import LEDGER_SCHEMA, CsvLedger, LedgerEntry
from tripmill.sources.outputs import OutputStore
from tripmill.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deployment:
    """Configuration for one deployment of the daily run: input and output paths, and schedule."""

    raw_location: str
    lookup_path: str
    table_location: str
    output_folder: str
    ledger_folder: str
    progress_folder: str
    deployment_id: int = 0
    schedule: Schedule = DEFAULT_SCHEDULE


def format_run_id(run_date: str) -> str:
    """Return the ledger run id for a date. Runs are ordered by the id's numeric suffix."""
    return f"run_{run_date}"


def run_day(
    spark: SparkSession,
    deployment: Deployment,
    run_date: str,
    jobs: Sequence[Job] = DAILY_JOBS,
    concurrent: bool = True,
) -> list[Job]:
    """Run the pending steps for ``run_date`` and return the jobs executed by this call.

    Every step is recorded durably: the table change in the table history, each completed job in
    the progress folder, and job durations in the ledger. A run interrupted at any point can be
    resumed by calling this again. The remaining jobs read the same table version as the completed
    ones, and ledger lines are appended only after all jobs have succeeded.

    With ``concurrent``, jobs share one table scan for their aggregates and finish sooner overall,
    but each logged duration then includes time spent waiting for other jobs' tasks.
    """
    table = apply_change(
        spark,
        deployment.table_location,
        deployment.raw_location,
        run_date,
        deployment.schedule,
    )
    attempt = _RunAttempt(spark, deployment, run_date, table)
    pending_jobs = [job for job in jobs if not attempt.has_finished(job)]
    if concurrent:
        attempt.run_together(pending_jobs)
    else:
        for job in pending_jobs:
            attempt.run(job)
    entries = create_literal_df(
        spark, [attempt.ledger_entry(job) for job in jobs], LEDGER_SCHEMA
    )
    CsvLedger(spark, deployment.ledger_folder).append(entries)
    return pending_jobs


@dataclass(frozen=True)
class _RunAttempt:
    """Runs jobs for one date and records each completed job's application id and duration."""

    spark: SparkSession
    deployment: Deployment
    run_date: str
    table: Table

    def has_finished(self, job: Job) -> bool:
        return self._has_record(job) and self._outputs.is_complete(
            job.output_name, self.run_date
        )

    def run_together(self, jobs: Sequence[Job]) -> None:
        start_time = time.monotonic()
        shared_aggregates = self._sums_for(jobs)
        run_fn = partial(
            self.run, sums=shared_aggregates, sums_seconds=time.monotonic() - start_time
        )
        run_concurrently(self.spark, run_fn, jobs)

    def run(
        self, job: Job, sums: DataFrame | None = None, sums_seconds: float = 0.0
    ) -> None:
        # Include the shared aggregation time in the duration of every job that uses it.
        start_time = time.monotonic() - (sums_seconds if job.takes_sums else 0.0)
        result = job.result(self.table, self.deployment.lookup_path, sums)
        self._outputs.write(job.output_name, self.run_date, result)
        duration_seconds = round(time.monotonic() - start_time, 3)
        log.info(
            "Wrote %s for %s in %.1f s.",
            job.output_name,
            self.run_date,
            duration_seconds,
        )
        if not self._has_record(job):
            record = {
                "application": self.spark.sparkContext.applicationId,
                "seconds": duration_seconds,
            }
            storage.write_text_atomically(
                self.spark, self._record_path(job), json.dumps(record)
            )

    def ledger_entry(self, job: Job) -> LedgerEntry:
        record = json.loads(storage.read_text(self.spark, self._record_path(job)))
        return LedgerEntry(
            deployment_id=self.deployment.deployment_id,
            run_id=format_run_id(self.run_date),
            job_type=job.job_type,
            batch_id=f"{record['application']}-{job.output_name}-{self.run_date}",
            duration_seconds=record["seconds"],
        )

    @property
    def _outputs(self) -> OutputStore:
        return OutputStore(self.spark, self.deployment.output_folder)

    def _sums_for(self, jobs: Sequence[Job]) -> DataFrame | None:
        if sum(job.takes_sums for job in jobs) < 2:
            return None
        try:
            return compute_shared_aggregates(self.table.read())
        except (AnalysisException, ArithmeticException) as error:
            # A missing column or an out-of-range amount must fail only the job that depends on it.
            log.warning(
                "The jobs cannot share their sums and each read the table: %s", error
            )
            return None

    def _has_record(self, job: Job) -> bool:
        return storage.exists(self.spark, self._record_path(job))

    def _record_path(self, job: Job) -> str:
        return f"{self.deployment.progress_folder}/{self.run_date}/{job.job_type}.json"
