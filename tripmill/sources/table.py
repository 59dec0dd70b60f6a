"""A versioned Parquet table with atomic commits and time travel.

Spark's native Parquet tables support neither row deletes nor atomic overwrites. Each change
therefore writes a new folder, followed by a small manifest that lists the active folders::

    <location>/data/write=<id>/month=2023-01/part-....parquet
    <location>/versions/00000003.json

Readers see the previous version until the manifest is published. A table with a ``month`` column
is partitioned by it. All rows are read and written by Spark's Parquet source, and data files
are immutable.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.errors import MissingInputError
from tripmill.session import run_concurrently
from tripmill.sources import storage, views
from tripmill.sources.frames import create_literal_df

# Spark's folder name for a null partition value.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Schema returned by Spark's binaryFile source, which only opens files if ``content`` is selected.
_FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, write string"


class PartitionFolder(NamedTuple):
    """Identifies the folder holding one write's rows for one month."""

    write: str
    month: str | None = None


class StagedWrite(NamedTuple):
    """Data that has been written but is not visible to readers until committed."""

    id: str
    schema: StructType
    folders: frozenset[PartitionFolder]


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of a table at one version. Each commit returns the next version.

    Attributes:
        folders: The partition folders that hold this version's rows.
        marks: Idempotency markers, committed atomically with the data. Jobs use them to record
            what they have applied (a file, a run, a micro-batch), which makes retries safe.
        annotations: Change metadata columns for the rows written by this version.
        last_write: The ID of the write that produced this version, empty if it added no rows.
        oldest_version: Versions before this one have expired, and their files may be deleted.
        name: The catalog view that is refreshed on every commit, empty if there is none.
    """

    spark: SparkSession
    location: str
    version: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: frozenset[PartitionFolder] = frozenset()
    marks: Mapping[str, int] = field(default_factory=dict)
    annotations: StructType = field(default_factory=StructType)
    last_write: str = ""
    oldest_version: int = 1
    name: str = ""

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Table:
        """Load the latest version at ``location``, or version 0 if there are no commits yet."""
        table = cls(spark, location.rstrip("/"))

        def is_missing(version: int) -> bool:
            return not storage.exists(spark, table._version_path(version))

        # Versions are contiguous, so use exponential search to avoid listing a long history.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return table.at(latest) if latest else table

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, warehouse: str | None = None
    ) -> Table:
        """Load the latest version of a table by its catalog name, ``namespace.table``.

        If ``warehouse`` is given, the table is (or will be) stored there, registered as ``name``.
        """
        if warehouse is None:
            location = views.get_table_location(spark, name)
        else:
            location = "/".join([warehouse.rstrip("/"), *views.split_table_name(name)])
        table = replace(cls.open(spark, location), name=name)
        table._update_view()
        return table

    def at(self, version: int) -> Table:
        """Load the snapshot of this table at ``version``."""
        if 0 < version < self.oldest_version:
            raise MissingInputError(
                f"Version {version} of the table at {self.location} has expired."
                f" The oldest that can still be read is {self.oldest_version}."
            )
        path = self._version_path(version)
        if not storage.exists(self.spark, path):
            raise MissingInputError(
                f"The table at {self.location} has no version {version}."
            )
        manifest = json.loads(storage.read_text(self.spark, path))
        return replace(
            self,
            version=version,
            schema=StructType.fromJson(manifest["schema"]),
            folders=frozenset(
                PartitionFolder(*folder) for folder in manifest["folders"]
            ),
            marks=manifest["marks"],
            annotations=StructType.fromJson(manifest["annotations"]),
            last_write=manifest["last_write"],
            oldest_version=max(self.oldest_version, manifest.get("oldest_version", 1)),
            name=self.name or manifest.get("name", ""),
        )

    @property
    def exists(self) -> bool:
        """Whether the table has been created. It may still be empty."""
        return len(self.schema) > 0

    @property
    def months(self) -> set[str | None]:
        """The months that have rows."""
        return {folder.month for folder in self.folders}

    def required(self) -> Table:
        """Return this snapshot, or raise ``MissingInputError`` if the table does not exist."""
        if not self.exists:
            raise MissingInputError(f"There is no table at {self.location}.")
        return self

    def folders_of(self, months: Collection[str | None]) -> frozenset[PartitionFolder]:
        """Return the folders for the given months. None selects the null partition."""
        return frozenset(folder for folder in self.folders if folder.month in months)

    def folders_sharing_months(self, df: DataFrame) -> dict[PartitionFolder, int]:
        """Map each folder whose ``month`` occurs in ``df`` to that month's row count in ``df``."""
        counts = dict(df.groupBy("month").count().collect())
        return {folder: counts[folder.month] for folder in self.folders_of(counts)}

    def folders_where(self, condition: Column) -> frozenset[PartitionFolder]:
        """Return the folders with a row matching ``condition``, scanning only its columns."""
        return self.folders_holding(lambda df: df.filter(condition))

    def folders_holding(
        self, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> frozenset[PartitionFolder]:
        """Return the folders with a row that passes ``filter_fn``, such as a semi-join."""
        partition_columns = ["write", *_partition_columns(self.schema)]
        partitions_df = (
            filter_fn(self._scan(self.folders)).select(partition_columns).distinct()
        )
        return frozenset(PartitionFolder(*row) for row in partitions_df.collect())

    def path_of(self, folder: PartitionFolder) -> str:
        """Return the storage path of a partition folder."""
        path = self._write_path(folder.write)
        if _partition_columns(self.schema):
            return f"{path}/month={folder.month or _NULL_MONTH_PARTITION}"
        return path

    def bytes_of(self, month: str | None) -> int:
        """Return the total size in bytes of a month's files without opening them."""
        paths = map(self.path_of, self.folders_of({month}))
        return sum(storage.get_folder_size(self.spark, path) for path in paths)

    def read(self, folders: Collection[PartitionFolder] | None = None) -> DataFrame:
        """Read the whole table, or only ``folders``, in which case no others are listed."""
        return self._scan(self.folders if folders is None else folders).select(
            self.schema.names
        )

    def read_annotated(self) -> DataFrame:
        """Read all rows with this version's annotation columns, null for rows it did not write."""
        in_last_write = col("write") == self.last_write
        annotation_columns = [
            when(in_last_write, col(name)).alias(name)
            for name in self.annotations.names
        ]
        return self._scan(self.folders).select(*self.schema.names, *annotation_columns)

    def files(self) -> DataFrame:
        """Return the ``path``, ``length`` in bytes, ``write`` and ``month`` of each data file."""
        if _partition_columns(self.required().schema):
            files_df = self._load(
                "binaryFile", f"{_FILE_LISTING_SCHEMA}, month string", self.folders
            )
        else:
            files_df = self._load("binaryFile", _FILE_LISTING_SCHEMA, self.folders)
            files_df = files_df.withColumn("month", lit(None).cast("string"))
        return files_df.select("path", "length", "write", "month")

    def obsolete_paths(self, oldest_kept: int) -> list[str]:
        """List expired and orphaned paths that no version from ``oldest_kept`` onward references.

        An in-progress write looks like an aborted one, so call this only when no writer is active.
        """
        snapshots = map(
            self.at, range(max(oldest_kept, self.oldest_version), self.version + 1)
        )
        live_paths = {
            snapshot.path_of(folder)
            for snapshot in snapshots
            for folder in snapshot.folders
        }
        data_dir = f"{self.location}/data"
        versions_dir = f"{self.location}/versions"
        staged_manifests = storage.list_folder(self.spark, versions_dir, drafts=True)
        obsolete = [f"{versions_dir}/{name}" for name in staged_manifests]
        names = storage.list_folder(self.spark, data_dir)
        for write_dir in {
            f"{data_dir}/{name}" for name in names if name.startswith("write=")
        } - live_paths:
            entries = {
                f"{write_dir}/{name}"
                for name in storage.list_folder(self.spark, write_dir)
            }
            obsolete += entries - live_paths if entries & live_paths else [write_dir]
        return sorted(obsolete)

    def marking(self, name: str, value: int | None = None) -> Table:
        """Return a copy with a marker for the next commit, defaulting to that commit's version."""
        value = self.version + 1 if value is None else value
        return replace(self, marks={**self.marks, name: value})

    def cleared(self) -> Table:
        """Return a copy with no schema, rows or markers, so the next commit replaces the table."""
        preserved_fields = {"oldest_version": self.oldest_version, "name": self.name}
        return Table(self.spark, self.location, self.version, **preserved_fields)

    def restore(self, version: int) -> Table:
        """Restore the rows, schema and markers of an earlier version as a new commit.

        No data is copied, and the intermediate versions remain readable.
        """
        return replace(self.at(version), version=self.version).commit()

    def expire(self, oldest_kept: int) -> Table:
        """Expire the versions before ``oldest_kept`` so they can no longer be read."""
        if oldest_kept <= self.oldest_version:
            return self
        return replace(self, oldest_version=self.at(oldest_kept).version).commit()

    def write(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` for a later commit. Multiple writes may run concurrently."""
        path = storage.new_unique_path(f"{self.location}/data", "write=")
        write_id = path.rpartition("=")[2]
        partition_columns = _partition_columns(df.schema)
        df.write.partitionBy(partition_columns).parquet(path)
        months: list[str | None] = [None]
        if partition_columns:
            names = [
                name.removeprefix("month=")
                for name in storage.list_folder(self.spark, path)
            ]
            months = [None if name == _NULL_MONTH_PARTITION else name for name in names]
        return StagedWrite(
            write_id,
            df.schema,
            frozenset(PartitionFolder(write_id, month) for month in months),
        )

    def commit(
        self,
        data: DataFrame | StagedWrite | None = None,
        replacing: Collection[PartitionFolder] = (),
        annotations: Sequence[str] = (),
    ) -> Table:
        """Atomically add ``data`` and remove the folders in ``replacing``, as one new version.

        The columns of ``data``, excluding ``annotations``, become the table's schema. Raises
        ``ConcurrentModificationError`` if this is no longer the latest version.
        """
        if isinstance(data, DataFrame):
            data = self.write(data)
        staged = data or StagedWrite("", self.schema, frozenset())
        table_schema = StructType(
            [column for column in staged.schema if column.name not in annotations]
        )
        annotation_schema = StructType(
            [column for column in staged.schema if column.name in annotations]
        )
        manifest = {
            "schema": table_schema.jsonValue(),
            "folders": sorted(
                self.folders.difference(replacing) | staged.folders, key=str
            ),
            "marks": self.marks,
            "annotations": annotation_schema.jsonValue(),
            "last_write": staged.id,
            "oldest_version": self.oldest_version,
            "name": self.name,
        }
        storage.write_text_atomically(
            self.spark, self._version_path(self.version + 1), json.dumps(manifest)
        )
        committed = self.at(self.version + 1)
        committed._update_view()
        return committed

    def append_once(self, batches: Mapping[str, DataFrame]) -> Table:
        """Append each named batch in its own commit, skipping names that were already committed.

        Batches are written concurrently, then committed in the order given.
        """
        pending = {name: df for name, df in batches.items() if name not in self.marks}
        staged_writes = run_concurrently(self.spark, self.write, pending.values())
        table = self
        for name, staged in zip(pending, staged_writes, strict=True):
            table = table.marking(name).commit(staged)
        return table

    def _update_view(self) -> None:
        if self.name and self.exists:
            partition_columns = ["write", *_partition_columns(self.schema)]
            partitions = {
                self.path_of(folder): folder[: len(partition_columns)]
                for folder in self.folders
            }
            views.publish(
                self.spark,
                self.name,
                self.location,
                self.schema,
                partition_columns,
                partitions,
            )

    def _scan(self, folders: Collection[PartitionFolder]) -> DataFrame:
        fields = [
            *self.required().schema,
            *self.annotations,
            StructField("write", StringType()),
        ]
        return self._load("parquet", StructType(fields), folders)

    def _load(
        self,
        file_format: str,
        schema: StructType | str,
        folders: Collection[PartitionFolder],
    ) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = sorted(map(self.path_of, folders))
        return self.spark.read.load(
            paths, file_format, schema, basePath=f"{self.location}/data"
        )

    def _write_path(self, write_id: str) -> str:
        return f"{self.location}/data/write={write_id}"

    def _version_path(self, version: int) -> str:
        return f"{self.location}/versions/{version:08d}.json"


def _partition_columns(schema: StructType) -> list[str]:
    return ["month"] if "month" in schema.names else []
