"""A warehouse of plain Parquet tables with atomic multi-table commits.

Each write goes to a new directory, and a small release manifest lists the active directories::

    <location>/fact_flight_leg/version=7-3fa9c2d1/flight_date=2026-01-15/part-....parquet
    <location>/_releases/0000000007.json

Readers use the latest release, so they never see writes from a job that fails or is killed before
it publishes. A job that touches three dates writes only those three partitions. Files are never
overwritten or deleted. Only one writer is supported at a time; a second one fails on publish.
"""

import json
from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from offblock.schemas import Table
from offblock.scratch import new_folder
from offblock.session import (
    tune_partition_discovery,
    use_default_settings,
    get_shuffle_partitions,
)
from offblock.sources.filesystem import Folder

# Placeholder partition value for unpartitioned tables.
_UNPARTITIONED = ""

# Each date needs its own file regardless of size, so avoid coalescing small dates into one task.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Compaction threshold: the number of directories a date partition may accumulate from appends.
MAX_FOLDERS = 100

# Each date of a sorted table is split into one bucket per this many shuffle partitions.
_PARTITIONS_PER_BUCKET = 32


class MissingTableError(LookupError):
    """A required table does not exist, which usually means the warehouse location is wrong."""


class Release:
    """A point-in-time snapshot of all tables, isolated from later changes."""

    def __init__(self, warehouse: "Warehouse", number: int):
        self.warehouse = warehouse
        self.number = number
        manifest = (
            json.loads(warehouse.releases.read_text(_file_name(number)))
            if number
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this release."""
        return table.name in self._tables

    def require(self, *tables: Table) -> "Release":
        """Return this release if all ``tables`` exist, otherwise raise ``MissingTableError``."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise MissingTableError(
                f"{self.warehouse.location} has no table {' or '.join(missing)}"
            )
        return self

    def read(self, table: Table, dates: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ISO ``dates``. A missing table reads as empty."""
        return self.scan(table, self.folders(table, dates))

    def scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read the given data directories of a table."""
        spark = self.warehouse.spark
        base_path = f"{self.warehouse.location}/{table.name}"
        if not paths:
            return table.empty(spark)
        reader = spark.read.schema(f"{table.ddl}, version string").option(
            "basePath", base_path
        )
        with tune_partition_discovery(spark):
            return table.conform(reader.parquet(*paths))

    def folders(self, table: Table, dates: Collection[str] | None = None) -> list[str]:
        """List the table's data directories, which any Parquet reader can open."""
        versions = self._versions(table)
        selected_dates = (
            versions.keys() if dates is None else versions.keys() & set(dates)
        )
        return [
            self.warehouse.folder(table, version, date)
            for date in sorted(selected_dates)
            for version in versions[date]
        ]

    def last_changed(self, table: Table) -> dict[str, int]:
        """Map each date partition to the number of the release that last wrote to it."""
        return {
            date: _parse_release_number(versions[-1])
            for date, versions in self._versions(table).items()
        }

    def _versions(self, table: Table) -> dict[str, list[str]]:
        metadata = self._tables.get(table.name)
        if metadata and metadata["schema"] != table.ddl:
            raise ValueError(
                f"{table.name} is stored with other columns: {metadata['schema']}"
            )
        return metadata["versions"] if metadata else {}


class Draft(Release):
    """An uncommitted release. It reads its own writes, which others see only after ``publish``."""

    def __init__(self, warehouse: "Warehouse", base_number: int):
        super().__init__(warehouse, base_number)
        self.number = base_number + 1

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table.name, {"schema": table.ddl, "versions": {}})

    def replace(
        self, table: Table, df: DataFrame, dates: Collection[str] | None = None
    ) -> int:
        """Overwrite the table, or only its ``dates``, and return the number of rows written."""
        versions = self._versions(table)
        for date in list(versions if dates is None else dates):
            versions.pop(date, None)
        return self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to a table and return the number of rows written."""
        version = f"{self.number}-{uuid4().hex[:8]}"
        count = _write(
            table,
            _repartition_for_write(table, df),
            self.warehouse.folder(table, version),
        )
        self.create(table)
        for date in self.warehouse.dates_written(table, version):
            self._versions(table).setdefault(date, []).append(version)
        return count

    def compact(
        self,
        table: Table,
        max_folders: int | None = None,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact partitions with too many directories, optionally filtering rows with ``keep``."""
        limit = max_folders or MAX_FOLDERS
        if dates := [
            date
            for date, versions in self._versions(table).items()
            if len(versions) > limit
        ]:
            df = self.read(table, dates)
            self.replace(table, keep(df) if keep else df, dates)

    def publish(self) -> None:
        """Commit atomically. Raises ``FileExistsError`` if another job published first."""
        manifest = {"tables": self._tables, "stream_batches": self.stream_batches}
        self.warehouse.releases.write_text(
            _file_name(self.number), json.dumps(manifest)
        )


class Warehouse:
    """A collection of versioned tables stored under one root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.releases = Folder(spark, f"{self.location}/_releases")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest published release."""
        return Release(self, max(self._numbers(), default=0))

    def draft(self) -> Draft:
        """Start a draft based on the latest published release."""
        return Draft(self, max(self._numbers(), default=0))

    def read(self, table: Table, dates: Collection[str] | None = None) -> DataFrame:
        """Read a table from the latest published release, optionally pruned to ISO ``dates``."""
        return self.current().read(table, dates)

    def store(self, table: Table, df: DataFrame) -> None:
        """Overwrite one table and publish the change."""
        draft = self.draft()
        draft.replace(table, df)
        draft.publish()

    def compact(self, table: Table) -> None:
        """Compact every date partition that spans more than one directory."""
        draft = self.draft()
        draft.compact(table, max_folders=1)
        draft.publish()

    def unused_folders(self, table: Table, keep_releases: int = 10) -> list[str]:
        """List table directories that no recent release references, for a retention job to delete.

        This covers superseded partitions and orphans from failed runs, but never an active draft.
        """
        numbers = self._numbers()[-max(keep_releases, 1) :]
        referenced = {
            path for number in numbers for path in Release(self, number).folders(table)
        }
        versions = _list_partition_values(
            "version", Folder(self.spark, f"{self.location}/{table.name}")
        )
        stored = {
            self.folder(table, version, date)
            for version in versions
            if _parse_release_number(version) <= max(numbers, default=0)
            for date in self.dates_written(table, version)
        }
        return sorted(stored - referenced)

    def folder(self, table: Table, version: str, date: str = _UNPARTITIONED) -> str:
        """Return the path of a table version, or of one date partition within it."""
        version_dir = f"{self.location}/{table.name}/version={version}"
        return (
            version_dir
            if date == _UNPARTITIONED
            else f"{version_dir}/{table.partition_by}={date}"
        )

    def dates_written(self, table: Table, version: str) -> list[str]:
        """List the date partitions written in a table version."""
        if not table.partition_by:
            return [_UNPARTITIONED]
        return _list_partition_values(
            table.partition_by, Folder(self.spark, self.folder(table, version))
        )

    def _numbers(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self.releases.names())
        return [int(stem) for stem in stems if stem.isdigit()]


def round_trip_table(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a new scratch warehouse and read it back."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.store(table, df)
    return warehouse.read(table)


def _file_name(release_number: int) -> str:
    return f"{release_number:010d}.json"


def _parse_release_number(version: str) -> int:
    return int(version.partition("-")[0])


def _list_partition_values(column: str, folder: Folder) -> list[str]:
    """List the partition values from a directory's ``<column>=<value>`` entries."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance so that one task writes a small date and several write a large date or route.

    Within a date, each route hashes to one bucket, which keeps it in few files. Adaptive query
    execution then coalesces small buckets and splits large ones by size, with no sampling pass.
    """
    df = table.conform(df)
    if table.partition_by is None:
        return df
    num_buckets = get_shuffle_partitions(df.sparkSession) // _PARTITIONS_PER_BUCKET + 1
    bucket = pmod(xxhash64(table.partition_by, *table.sort_by), lit(num_buckets))
    bucketed_df = df.withColumn("_bucket", bucket)
    return bucketed_df.hint("rebalance", table.partition_by, "_bucket").drop("_bucket")


def _write(table: Table, df: DataFrame, location: str) -> int:
    """Write an already repartitioned DataFrame and return the row count observed while writing."""
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    if table.partition_by is None:
        df.write.parquet(location)
    else:
        sorted_df = df.sortWithinPartitions(table.partition_by, *table.sort_by)
        with use_default_settings(df.sparkSession, _WRITE_SETTINGS):
            sorted_df.write.partitionBy(table.partition_by).parquet(location)
    return observation.get["rows"]
