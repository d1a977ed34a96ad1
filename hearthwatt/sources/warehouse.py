"""Parquet tables with atomic multi-table commits.

A load writes to several related tables, but Spark commits each write separately. To make the load
atomic, every write is a plain ``DataFrame.write.parquet`` to a new folder, which becomes visible only
when a manifest listing it is published. A failed job leaves the tables unchanged, and files are never
overwritten or deleted. A warehouse supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import floor_to_multiple
from hearthwatt.operators.keys import (
    last_per_key,
    union_all,
    with_surrogate_ids,
    anti_join_null_safe,
)
from hearthwatt.sources.manifests import Folder, Manifest, ManifestLog
from hearthwatt.sources.scratch import new_scratch_path
from hearthwatt.sources.table import REVISION, Table

_PARALLEL_WRITES = 8
_DAY = "filed_day"
_FOLDER_DAY = "first_day"
_WRITE_NAME = "[0-9a-f]" * 32


class WriteConflict(RuntimeError):
    """Raised when another job commits to the warehouse while a transaction is open."""


class Warehouse:
    """A set of tables under one root folder, which defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.log = ManifestLog(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables, isolated from later commits."""
        return Snapshot(self, self.log.latest())

    def read(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of a table."""
        return self.snapshot().read(table, days)

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by rewrites and failed runs.

        Delete them only when no job is running, since a running job reads old folders and writes uncommitted ones.
        """
        manifest = self.log.latest()
        used_paths = {
            folder.path for folders in manifest.folders.values() for folder in folders
        }
        used_parents = {path.rpartition("/")[0] for path in used_paths}
        write_paths = (
            path
            for name in manifest.tables
            for path in self.log.find(name, _WRITE_NAME)
        )
        candidates = (
            self._day_folders(path) if path in used_parents else [path]
            for path in write_paths
        )
        return [
            f"{self.root}/{path}"
            for path in chain.from_iterable(candidates)
            if path not in used_paths
        ]

    def write_folders(
        self, table: Table, df: DataFrame, unique_keys: bool, by_time: bool = False
    ) -> list[Folder]:
        """Write ``df`` to new folders, which stay invisible to readers until a transaction commits them."""
        path = f"{table.name}/{uuid.uuid4().hex}"
        df = table.conform(df)
        if table.time is None:
            df.write.parquet(f"{self.root}/{path}")
            return [Folder(path, None, unique_keys)]
        df = df.withColumn(_DAY, table.filed_day()).withColumn(
            _FOLDER_DAY, floor_to_multiple(_DAY, table.days_per_folder)
        )
        if not by_time:
            # Rebalance so that small partitions get one file each and large ones are split across tasks.
            df = df.hint("rebalance", _FOLDER_DAY)
        df.sortWithinPartitions(_FOLDER_DAY, _DAY).write.partitionBy(
            _FOLDER_DAY
        ).parquet(f"{self.root}/{path}")
        return [
            Folder(folder, int(folder.rpartition("=")[2]), unique_keys)
            for folder in self._day_folders(path)
        ]

    def _day_folders(self, path: str) -> list[str]:
        return self.log.find(path, f"{_FOLDER_DAY}=*")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits at the end of the block unless an exception is raised."""
        transaction = Transaction(self, self.log.latest())
        try:
            yield transaction
            transaction.publish()
        finally:
            transaction.close()


class Snapshot:
    """A consistent view of all tables. A table that was never written reads as empty."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._manifest = manifest

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._manifest.tables

    def tables(self) -> list[Table]:
        """Return the definitions of all committed tables."""
        return list(self._manifest.tables.values())

    def create_views(self) -> None:
        """Register each table's current rows as a temporary view of the same name for ``spark.sql``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def folders(
        self, table: Table, days: Collection[int] | None = None
    ) -> list[Folder]:
        """List a table's folders, optionally pruned to those covering the given epoch days."""
        folders = self._all_folders(table)
        if days is None:
            return folders
        first_days = {day - day % table.days_per_folder for day in days}
        return [folder for folder in folders if folder.first_day in first_days]

    def versions(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Read all stored rows, including superseded versions, optionally filtered to the given epoch days."""
        return self._scan(table, self.folders(table, days), days)

    def versions_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored rows near the time ranges in ``df``. Parquet predicate pushdown skips the rest."""
        if table.time is None or not self.folders(table):
            return self.versions(table)
        time_ranges = table.spans_of(df)
        return self.versions(table, time_ranges).filter(
            table.is_near(time_ranges.values())
        )

    def current(self, table: Table, keys: DataFrame) -> DataFrame:
        """Look up the latest row for each of ``keys`` in a versioned table. Keys must not be null."""
        matched = self.versions_near(table, keys).join(
            keys, list(table.key), "left_semi"
        )
        return last_per_key(matched, table.key, table.version)

    def settled_and_contested(
        self, table: Table, days: Collection[int] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: the partitions with unique keys, and those that may contain duplicate keys."""
        folders = self.folders(table, days)
        fragmented = _find_fragmented_folders(folders, 2)
        return self._scan(
            table, _exclude_folders(folders, fragmented), days
        ), self._scan(table, fragmented, days)

    def read(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Read the current rows. Only partitions that may contain duplicate keys are shuffled to deduplicate."""
        if not table.version:
            return self.versions(table, days)
        unique_rows, rows_to_dedup = self.settled_and_contested(table, days)
        return unique_rows.unionByName(
            last_per_key(rows_to_dedup, table.key, table.version)
        )

    def highest_id(self, table: Table) -> int:
        """Return the highest surrogate ID in use, or 0 if there is no positive one."""
        if not self.folders(table):
            return 0
        return (
            self.versions(table)
            .agg(F.greatest(F.max(table.serial), F.lit(0)))
            .first()[0]
        )

    def _all_folders(self, table: Table) -> list[Folder]:
        return self._manifest.folders.get(table.name, [])

    def _scan(
        self, table: Table, folders: list[Folder], days: Collection[int] | None = None
    ) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = [f"{self._warehouse.root}/{folder.path}" for folder in folders]
        if days is None:
            return self.spark.read.schema(table.ddl).parquet(*paths)
        df = self.spark.read.schema(f"{table.ddl}, {_DAY} int").parquet(*paths)
        covered_days = {
            folder.first_day + n
            for folder in folders
            for n in range(table.days_per_folder)
        }
        return df.filter(
            f"{_DAY} IN ({', '.join(str(day) for day in sorted(covered_days) if day in days)})"
        ).drop(_DAY)


class Transaction(Snapshot):
    """Uncommitted changes on top of a snapshot. Reads see the transaction's own writes.

    Writes run concurrently in the background; reading a table blocks until its pending writes finish.
    """

    def __init__(self, warehouse: Warehouse, manifest: Manifest):
        super().__init__(warehouse, manifest)
        self._pool = ThreadPoolExecutor(_PARALLEL_WRITES)
        self._kept: dict[Table, list[Folder]] = {}
        self._copies: dict[Table, Future[list[Folder]]] = {}
        self._writes: dict[Table, list[Future[list[Folder]]]] = defaultdict(list)
        self._batches: dict[str, int] = {}
        self._cached: list[DataFrame] = []

    def exists(self, table: Table) -> bool:
        """Return whether the table already existed or was created in this transaction."""
        return table in self._kept or super().exists(table)

    def changed_tables(self) -> list[Table]:
        """Return the tables created or modified in this transaction."""
        return list(self._kept)

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the transaction ends. Lost blocks are recomputed."""
        self._cached.append(df.persist())
        return df

    def claim_batch(self, stream_id: str, batch_id: int) -> bool:
        """Record that this transaction applies a micro-batch. Return False if it was already committed."""
        if batch_id <= self._manifest.batches.get(stream_id, -1):
            return False
        self._batches[stream_id] = batch_id
        return True

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._kept[table] = []

    def truncate(self, table: Table, folders: list[Folder] | None = None) -> None:
        """Remove all rows from a table, or only those in the given folders."""
        current_folders = self.folders(table)
        self._kept[table] = (
            [] if folders is None else _exclude_folders(current_folders, folders)
        )
        self._writes.pop(table, None)

    def adopt(self, table: Table, source_df: DataFrame) -> None:
        """Create a table as a copy of ``source_df`` if it does not exist."""
        if not self.exists(table):
            self.create(table)
            self._copies[table] = self._start_write(
                table, source_df, unique_keys=True, by_time=False
            )

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        unique_keys: bool = True,
        by_time: bool = False,
    ) -> None:
        """Append ``df`` to a table. Pass ``unique_keys=False`` if it may contain several versions of a key.

        Pass ``by_time=True`` if it is already range-partitioned by time, to skip the shuffle before the write.
        """
        if table.serial and table.serial not in df.columns:
            df = with_surrogate_ids(
                df,
                table.serial,
                table.key,
                max(self.highest_id(table), table.serials_above),
            )
        if REVISION in table.version:
            df = df.withColumn(REVISION, F.lit(self._manifest.number + 1))
        self._kept.setdefault(table, super()._all_folders(table))
        self._writes[table].append(self._start_write(table, df, unique_keys, by_time))

    def append_row(self, table: Table, **values: object) -> None:
        """Append a single row of literal values, such as a log entry."""
        row_df = self.spark.range(1, numPartitions=1).withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )
        self.append(table, row_df)

    def appended(self, table: Table) -> DataFrame:
        """Return the rows appended to a table in this transaction, read back from their files."""
        return self._scan(table, self._new_folders(table))

    def absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key (and version, if the table has one) is not in the table."""
        if not self.folders(table):
            return df
        existing = self.versions_near(table, self.cached(df) if table.time else df)
        return anti_join_null_safe(df, existing, table.key + table.version)

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Insert the rows of ``df`` that are not in the table yet. ``df`` must be unique on the table's key."""
        self.append(table, self.absent(table, df))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        folders: list[Folder] | None = None,
        *,
        by_time: bool = False,
    ) -> None:
        """Replace the whole table, or only the given folders, with ``df``."""
        self.truncate(table, folders)
        self.append(table, df, by_time=by_time)

    def upsert(
        self, table: Table, df: DataFrame, *, removing: DataFrame | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key.

        Versioned tables use merge-on-read: rows are appended and reads return the highest version.
        Other tables require unique keys and use copy-on-write: the affected partitions are rewritten,
        which also deletes the keys in ``removing``.
        """
        if table.version:
            self.append(
                table, last_per_key(table.conform(df), table.key, table.version)
            )
        elif not self.folders(table):
            self.append(table, df)
        else:
            df = self.cached(table.conform(df))
            changes = df if removing is None else union_all([df, removing])
            affected_folders = self.folders(table, table.days_of(changes))
            unchanged = anti_join_null_safe(
                self._scan(table, affected_folders), changes, table.key
            )
            self.replace(table, unchanged.unionByName(df), affected_folders)

    def compact(
        self, table: Table, days: Collection[int] | None = None, min_folders: int = 2
    ) -> None:
        """Compact partitions that are fragmented across folders, dropping superseded versions."""
        fragmented = _find_fragmented_folders(self.folders(table, days), min_folders)
        if fragmented:
            df = self._scan(table, fragmented)
            self.replace(
                table,
                last_per_key(df, table.key, table.version) if table.version else df,
                fragmented,
            )

    def publish(self) -> None:
        """Wait for all pending writes and commit them."""
        changes = {table: self.folders(table) for table in self._kept}
        if not changes and not self._batches:
            return
        if not self._warehouse.log.publish(
            self._manifest.followed_by(changes, self._batches)
        ):
            raise WriteConflict(
                f"Could not publish under {self._warehouse.root}. Run one job per target at a time."
            )

    def close(self) -> None:
        """Shut down the write pool and unpersist cached DataFrames."""
        self._pool.shutdown(cancel_futures=True)
        for df in reversed(self._cached):
            df.unpersist()

    def _all_folders(self, table: Table) -> list[Folder]:
        if table in self._copies:
            self._kept[table] = self._copies.pop(table).result()
        return self._kept.get(table, super()._all_folders(table)) + self._new_folders(
            table
        )

    def _new_folders(self, table: Table) -> list[Folder]:
        return [
            folder
            for future in self._writes.get(table, [])
            for folder in future.result()
        ]

    def _start_write(
        self, table: Table, df: DataFrame, unique_keys: bool, by_time: bool
    ) -> Future[list[Folder]]:
        write = inheritable_thread_target(self.spark)(self._warehouse.write_folders)
        return self._pool.submit(write, table, df, unique_keys, by_time)


def _find_fragmented_folders(folders: list[Folder], min_folders: int) -> list[Folder]:
    """Return the folders of partitions that have at least ``min_folders``. One with non-unique keys counts twice."""
    counts = Counter(
        folder.first_day
        for folder in folders
        for _ in range(1 if folder.unique_keys else 2)
    )
    return [folder for folder in folders if counts[folder.first_day] >= min_folders]


def _exclude_folders(folders: list[Folder], excluded: list[Folder]) -> list[Folder]:
    excluded_set = set(excluded)
    return [folder for folder in folders if folder not in excluded_set]
