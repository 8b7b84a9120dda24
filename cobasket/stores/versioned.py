"""Append-only, versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new directory named after its version, and is committed once Spark adds the
``_SUCCESS`` marker. Writing an existing version is a no-op, so streaming batches can be replayed
safely. A table supports only one writer at a time. Nothing is ever deleted.
"""

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobasket.execution.constants import create_literal_df
from cobasket.execution.joins import distinct_keys, lookup, filter_by_keys
from cobasket.execution.lineage import save
from cobasket.sources import files


class VersionPart(NamedTuple):
    """A partition directory within one version."""

    version: int
    name: str
    folder: str


class VersionedTable:
    """A directory of numbered versions, read either as snapshots or as incremental appends."""

    def __init__(self, spark: SparkSession, base_dir: str, schema: str) -> None:
        self.spark = spark
        self.folder = base_dir.rstrip("/")
        self.schema = StructType.fromDDL(schema)

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to their paths, oldest first, optionally only below ``before``."""
        committed_paths = self._complete("*")
        return {
            v: committed_paths[v]
            for v in committed_paths
            if before is None or v < before
        }

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        part: Column | None = None,
        **options: str | bool,
    ) -> None:
        """Write ``rows`` as ``version`` (the next by default), optionally partitioned by ``part``.

        ``options`` are passed to the ``DataFrameWriter``.
        """
        if version is None:
            version = self.next_version()
        elif self._complete(f"{version:010d}"):
            return
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        if part is None:
            writer = rows.select(*columns).write
        else:
            writer = rows.select(*columns, part.alias("part")).write.partitionBy("part")
        writer.format("parquet").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(f"{self.folder}/v{version:010d}-{uuid.uuid4().hex}", **options)

    def version(self, version: int) -> DataFrame:
        """Read a single committed version."""
        return self.read([self._complete(f"{version:010d}")[version]])

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version of a table whose versions are full snapshots."""
        return self.read(list(self.versions(before).values())[-1:])

    def accumulated(self, before: int | None = None) -> DataFrame:
        """Read all versions of a table whose versions are incremental appends."""
        return self.read(self.versions(before).values())

    def parts(self, before: int | None = None) -> list[VersionPart]:
        """List the partitions of the committed versions, oldest first."""
        version_by_dir = {
            version_dir: version
            for version, version_dir in self.versions(before).items()
        }
        partitions = []
        for path in files.glob(self.spark, self.folder, "v*-*/part=*"):
            parent_dir, name = path.rsplit("/part=", 1)
            if parent_dir in version_by_dir:
                partitions.append(VersionPart(version_by_dir[parent_dir], name, path))
        return partitions

    def newest_parts(
        self, numbers: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest version of each numbered partition, optionally limited to ``numbers``."""
        latest_paths = {
            int(partition.name): partition.folder for partition in self.parts(before)
        }
        return self.read(
            [latest_paths[n] for n in latest_paths if numbers is None or n in numbers]
        )

    def read(self, paths: Collection[str]) -> DataFrame:
        """Read the given table directories, or return an empty DataFrame if there are none."""
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(files.literal, paths))

    def _complete(self, version_pattern: str) -> dict[int, str]:
        """Map the committed versions that match a glob pattern to their paths."""
        committed_paths = {}
        for marker in files.glob(
            self.spark, self.folder, f"v{version_pattern}-*/_SUCCESS"
        ):
            version_dir = marker.removesuffix("/_SUCCESS")
            committed_paths.setdefault(
                int(version_dir.rsplit("/v", 1)[1].split("-")[0]), version_dir
            )
        return committed_paths


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    An upsert writes only its own rows, regardless of table size. Changes are merged at read time
    until :meth:`compact` writes them into a new snapshot. All files are sorted by key, so key range
    lookups can skip most of them.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: str, key: str
    ) -> None:
        self.key = key
        self._snapshots = VersionedTable(spark, f"{base_dir}/snapshots", schema)
        self._changes = VersionedTable(
            spark, f"{base_dir}/changes", f"{schema}, _version long"
        )

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if not self._next_version():
            self._write_snapshot(rows, version=0)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(*self._stored())

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, using versions below ``before``."""
        snapshot, changes = self._stored(before)
        combined_df = changes.unionByName(snapshot.withColumn("_version", F.lit(-1)))
        return self._newest(
            filter_by_keys(combined_df, distinct_keys(keys_df, self.key))
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert the rows, replacing any existing rows with the same key."""
        updates = save(rows)
        if updates.n_rows:
            version = self._next_version() if version is None else version
            sorted_df = updates.frame.orderBy(self.key).withColumn(
                "_version", F.lit(version)
            )
            self._changes.write(sorted_df, version)

    def compact(self) -> None:
        """Merge the changes into a new snapshot, preserving table contents and older versions."""
        if self._changes.next_version() > self._snapshots.next_version():
            self._write_snapshot(self.current(), self._next_version() - 1)

    def _next_version(self) -> int:
        return max(self._snapshots.next_version(), self._changes.next_version())

    def _write_snapshot(self, rows: DataFrame, version: int) -> None:
        self._snapshots.write(rows.orderBy(self.key), version)

    def _stored(self, before: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and the changes written after it."""
        snapshot_version = max(self._snapshots.versions(before), default=-1)
        change_paths = [
            path
            for v, path in self._changes.versions(before).items()
            if v > snapshot_version
        ]
        return self._snapshots.latest(before), self._changes.read(change_paths)

    def _merged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = lookup(snapshot, changes.select(self.key), self.key, "anti")
        return self._newest(changes).unionByName(unchanged_df)

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_struct = F.struct(*self._snapshots.schema.names)
        return (
            rows.groupBy(self.key)
            .agg(F.max_by(row_struct, "_version").alias("row"))
            .select("row.*")
        )
