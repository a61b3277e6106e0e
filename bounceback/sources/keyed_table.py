"""Merge-on-read upserts and deletes on plain Parquet.

Keys are random IDs, so with copy-on-write even a small batch of changes would rewrite every file.
Each batch is instead written as a versioned change set, which readers merge with the latest
snapshot::

    <table>/snapshots/version=0/     full snapshot
    <table>/changes/version=1/       upserted rows and tombstones

A version becomes visible only once Spark commits it, so an interrupted write is safe to retry.
Concurrent writers are not supported. Versions older than the latest snapshot are no longer read;
cleanup is left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bounceback.sources import folders, schemas
from bounceback.sources.tables import create_small_df

# Number of pending change sets that triggers compaction into a new snapshot.
MAX_PENDING_CHANGES = 32

_TOMBSTONE_COLUMN = "row_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with schema ``columns`` and a unique, non-null primary ``key``."""

    spark: SparkSession
    path: str
    columns: schemas.Columns
    key: Sequence[str]

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        snapshot_version, pending_versions = self._current()
        return max(pending_versions, default=snapshot_version)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists."""
        if self.version() is None:
            self._write(df.select(*self.columns), "snapshots", 0)

    def merge(
        self,
        changes: DataFrame,
        deleted: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``changes``, deleting the keys where ``deleted`` is true. Keys must be unique.

        Callers that may retry, such as streaming jobs, pass ``version`` to make the write
        idempotent: a version that is already committed is skipped.
        """
        snapshot_version, pending_versions = self._current()
        latest_version = max(pending_versions, default=snapshot_version or 0)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        tombstone = F.lit(False) if deleted is None else deleted
        self._write(
            changes.select(*self.columns, tombstone.alias(_TOMBSTONE_COLUMN)),
            "changes",
            version,
        )
        if len(pending_versions) + 1 >= MAX_PENDING_CHANGES:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        snapshot_version, pending_versions = self._current()
        if not pending_versions:
            return self._snapshot(snapshot_version)
        changes = latest_changes = self._changes(pending_versions)
        if len(pending_versions) > 1:
            row_num = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("version"))
            )
            latest_changes = changes.withColumn("_age", row_num).where("_age = 1")
        upserts = latest_changes.where(~F.col(_TOMBSTONE_COLUMN)).select(*self.columns)
        if snapshot_version is None:
            return upserts
        return upserts.unionByName(
            self._snapshot(snapshot_version).join(changes, list(self.key), "anti")
        )

    def compact(self) -> None:
        """Compact pending changes into a new snapshot so that reads are a plain scan again."""
        _, pending_versions = self._current()
        if pending_versions:
            self._write(self.read(), "snapshots", max(pending_versions))

    def _snapshot(self, version: int | None) -> DataFrame:
        if version is None:
            return create_small_df(self.spark, [], self.columns)
        reader = self.spark.read.schema(schemas.to_ddl(self.columns))
        return reader.parquet(self._folder("snapshots", version))

    def _changes(self, versions: Sequence[int]) -> DataFrame:
        schema = schemas.to_ddl(
            {**self.columns, _TOMBSTONE_COLUMN: "boolean", "version": "bigint"}
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/changes"
        )
        return reader.parquet(
            *[self._folder("changes", version) for version in versions]
        )

    def _current(self) -> tuple[int | None, list[int]]:
        """Return the latest committed snapshot version and the committed change versions after it."""
        snapshot_version = max(self._committed("snapshots", after=-1), default=None)
        return snapshot_version, self._committed("changes", after=snapshot_version or 0)

    def _committed(self, kind: str, after: int) -> list[int]:
        names = folders.list_directory(self.spark, f"{self.path}/{kind}")
        versions = [
            int(name.split("=")[1]) for name in names if name.startswith("version=")
        ]
        return [
            version
            for version in sorted(versions)
            if version > after
            and folders.is_committed(self.spark, self._folder(kind, version))
        ]

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        version_dir = self._folder(kind, version)
        folders.safe_overwrite_writer(df, version_dir).parquet(version_dir)
