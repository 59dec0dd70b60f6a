"""Scheduled daily changes to the trip table, and time travel by run date."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from tripmill.dates import validate_month, validate_run_date
from tripmill.errors import ArgumentError, MissingInputError
from tripmill.plans.table import trip_table
from tripmill.sources import storage
from tripmill.sources.raw_files import FileReader, raw_file_reader
from tripmill.sources.table import Table


@dataclass(frozen=True)
class Schedule:
    """The initial file to load, plus the file to append or month to delete for each run number."""

    first_file: str
    appends: Mapping[int, str] = field(default_factory=dict)
    deletes: Mapping[int, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.appends.keys() & self.deletes.keys():
            raise ArgumentError(
                "A run either appends a file or deletes a month, not both."
            )
        if len(set(self.files)) < len(self.files):
            raise ArgumentError("A file can be loaded only once.")

    @property
    def files(self) -> list[str]:
        """All files that the schedule loads."""
        return [self.first_file, *self.appends.values()]

    def holds(self, run_number: int) -> Column:
        """Build a predicate on ``file_month`` and ``month`` matching rows present after a run."""
        predicate = col("file_month") == self.first_file
        for number in range(1, run_number + 1):
            if number in self.appends:
                predicate |= col("file_month") == self.appends[number]
            if number in self.deletes:
                predicate &= ~col("month").eqNullSafe(self.deletes[number])
        return predicate


# Load a baseline month, append two more, then delete the oldest month.
DEFAULT_SCHEDULE = Schedule(
    "2023-01", appends={2: "2023-02", 3: "2023-03"}, deletes={4: "2023-01"}
)


def read_schedule(spark: SparkSession, path: str | None) -> Schedule:
    """Load a ``Schedule`` from a JSON file of its fields, or the default if ``path`` is None."""
    if path is None:
        return DEFAULT_SCHEDULE
    if not storage.exists(spark, path):
        raise MissingInputError(f"There is no schedule at {path}.")
    try:
        config = json.loads(storage.read_text(spark, path))
        first_file = validate_month(config.pop("first_file"))
        changes = {
            operation: {
                int(number): validate_month(month)
                for number, month in months_by_run.items()
            }
            for operation, months_by_run in config.items()
        }
        return Schedule(first_file, **changes)
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise ArgumentError(f"The schedule at {path} is not valid: {error}") from error


def parse_run_number(run_date: str) -> int:
    """Return the run number, which is the day of the month in ``run_date`` (``YYYYMMDD``)."""
    return int(validate_run_date(run_date)[6:])


def apply_change(
    spark: SparkSession,
    location: str,
    raw_location: str,
    run_date: str,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> Table:
    """Run ``apply_scheduled_change`` on the table at ``location``, reading from ``raw_location``."""
    read_file = raw_file_reader(spark, raw_location)
    return apply_scheduled_change(
        Table.open(spark, location), read_file, run_date, schedule
    )


def apply_scheduled_change(
    table: Table,
    read_file: FileReader,
    run_date: str,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> Table:
    """Apply the change scheduled for ``run_date`` and return that run's table snapshot.

    If the table does not exist, it is created from the schedule's first file. The run date is
    committed atomically with its change, so a retry is a no-op that returns the same version.
    """
    if _run_marker(run_date) in table.marks:
        return as_of_run(table, run_date)
    run_number = parse_run_number(run_date)
    if not table.exists:
        table = trip_table.append_files(table, read_file, schedule.first_file)
    updated = table.marking(_run_marker(run_date))
    if run_number in schedule.appends:
        updated = trip_table.append_files(
            updated, read_file, schedule.appends[run_number]
        )
    if run_number in schedule.deletes:
        updated = trip_table.delete_months(updated, {schedule.deletes[run_number]})
    return updated if updated.version > table.version else updated.commit()


def as_of_run(table: Table, run_date: str) -> Table:
    """Return the table snapshot read by the jobs of ``run_date``, regardless of later changes."""
    if _run_marker(run_date) not in table.marks:
        raise MissingInputError(
            f"The table at {table.location} has seen no run of {run_date}."
        )
    return table.at(table.marks[_run_marker(run_date)])


def get_run_versions(table: Table) -> list[int]:
    """Return the version committed by each run, in execution order."""
    return sorted(
        version
        for marker, version in table.marks.items()
        if marker.startswith(_run_marker(""))
    )


def _run_marker(run_date: str) -> str:
    return f"run {run_date}"
