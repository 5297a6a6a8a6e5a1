"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old data before the new data exists, and there is no
atomic commit across folders. Each write therefore goes to a new folder, and a small version
file, written last, lists the folders that make up each table::

    _versions/0000000002.json
    sales/write=w1f.../part-*.parquet
    rep_facts/write=w9c.../sale_year=2024/part-*.parquet

Files are never modified in place or deleted. A store assumes a single writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from posixpath import basename, dirname
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import Folder, escape_glob_path
from tallyhouse.operators.merging import upserted
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.tables import WAREHOUSE_TABLES, Table, Warehouse

Result = TypeVar("Result")


class Delivery(NamedTuple):
    """The idempotency key of an input: a named delivery or a streaming micro-batch."""

    source: str
    number: int = 0


class Snapshot:
    """A view of a store's tables as of one version, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: Folder, version: int):
        self.spark = spark
        self.version = version
        self._root = root
        manifest = json.loads(root.read_text(_version_file(version))) if version else {}
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self._applied: dict[str, int] = manifest.get("applied", {})
        # Per source, the ranges of unapplied delivery numbers below its high-water mark.
        self._skipped: dict[str, list[list[int]]] = manifest.get("skipped", {})

    def has_applied(self, delivery: Delivery) -> bool:
        source, number = delivery
        is_skipped = any(number in range(*gap) for gap in self._skipped.get(source, []))
        return self._applied.get(source, -1) >= number and not is_skipped

    def has_table(self, table: Table) -> bool:
        return table.name in self._folders

    def folders(self, table: Table) -> list[str]:
        """Return the paths of a table's Parquet folders, for external readers."""
        return [self._root / folder for folder in self._folders.get(table.name, [])]

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. The result is empty if it was never written."""
        return self._read_folders(table, self._folders.get(table.name, []))

    def warehouse(self) -> Warehouse:
        return Warehouse(*(self.read(table) for table in WAREHOUSE_TABLES))

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self._root / table.name
        )
        df = reader.parquet(
            *(escape_glob_path(self._root / folder) for folder in folders)
        )
        return df.select(*table.columns)


class Update(Snapshot):
    """An open transaction on a store. Its writes are visible only to itself until committed."""

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        self._folders[table.name] = self._write(table, df)
        return self.read(table)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def append(
        self, table: Table, df: DataFrame, *, gathered: bool = False
    ) -> DataFrame:
        """Append ``df`` to the table and return the appended rows as stored.

        Set ``gathered`` to skip the shuffle if ``df`` is already clustered by the partition column.
        """
        new_folders = self._write(table, df, gathered)
        self._folders[table.name] = self._folders.get(table.name, []) + new_folders
        return self._read_folders(table, new_folders)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Write ``combine(existing rows, changes)`` and return the written rows.

        For a partitioned table, only the partitions affected by ``changes`` are read and rewritten.
        """
        changes = materialize(table.conform(changes))
        if not table.partition:
            return self.replace(table, combine(self.read(table), changes))
        partition_values = [
            row[0] for row in changes.select(table.partition).distinct().collect()
        ]
        existing_df = self.read(table).filter(
            F.col(table.partition).isin(partition_values)
        )
        stale_names = {f"{table.partition}={value}" for value in partition_values}
        folders = self._folders.get(table.name, [])
        self._folders[table.name] = [
            path for path in folders if basename(path) not in stale_names
        ]
        return self.append(table, combine(existing_df, changes))

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Insert ``changes``, replacing existing rows with the same key."""
        self.merge(table, changes, partial(upserted, key=table.key))

    def clear(self, table: Table) -> None:
        self._folders[table.name] = []

    def _write(self, table: Table, df: DataFrame, gathered: bool = False) -> list[str]:
        folder = f"{table.name}/write=w{uuid.uuid4().hex}"
        if not table.partition:
            table.conform(df).write.parquet(self._root / folder)
            return [folder]
        df = table.conform(df)
        if not gathered:
            # Rebalance so that tasks do not each write a small file to every partition.
            df = df.hint("rebalance", table.partition)
        df.write.parquet(self._root / folder, partitionBy=table.partition)
        return [f"{folder}/{partition}" for partition in self._root.names(folder)]

    def _publish(self, delivery: Delivery | None) -> None:
        if delivery:
            source, number = delivery
            high_water_mark = self._applied.get(source, -1)
            gaps = [*self._skipped.get(source, []), [high_water_mark + 1, number]]
            gaps_below = ([start, min(stop, number)] for start, stop in gaps)
            gaps_above = ([max(start, number + 1), stop] for start, stop in gaps)
            self._skipped[source] = [
                gap for gap in (*gaps_below, *gaps_above) if gap[0] < gap[1]
            ]
            self._applied[source] = max(high_water_mark, number)
        manifest = {
            "tables": self._folders,
            "applied": self._applied,
            "skipped": self._skipped,
        }
        self._root.write_new_text(
            _version_file(self.version + 1), json.dumps(manifest, indent=1)
        )


class Store:
    """The committed tables under one root folder."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self.root = Folder(spark, location)
        self._last_seen = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables as of ``version`` (default: latest)."""
        return Snapshot(
            self.spark, self.root, self._latest() if version is None else version
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def has_applied(self, delivery: Delivery) -> bool:
        return self.snapshot().has_applied(delivery)

    @contextmanager
    def update(self, delivery: Delivery | None = None) -> Iterator[Update]:
        """Commit all writes in the block atomically, or none of them if it raises.

        ``delivery`` is marked as applied in the same commit. Raises ``FileExistsError``
        if another job has committed since the block began.
        """
        update = Update(self.spark, self.root, self._latest())
        yield update
        update._publish(delivery)

    def apply(
        self, delivery: Delivery, update_fn: Callable[..., Result], *args
    ) -> Result | None:
        """Commit ``update_fn(update, *args)``, unless the delivery has already been applied."""
        if self.has_applied(delivery):
            return None
        with self.update(delivery) as update:
            return update_fn(update, *args)

    def publish(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables atomically."""
        with self.update() as update:
            update.replace_all(tables)

    def reset(self, *tables: Table) -> None:
        """Truncate the given tables atomically."""
        with self.update() as update:
            for table in tables:
                update.clear(table)

    def compact(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        with self.update() as update:
            update.replace(table, update.read(table).hint("rebalance"))

    def obsolete_folders(self, table: Table, versions_kept: int = 1) -> list[str]:
        """List the table's folders not referenced by any of the last ``versions_kept`` versions.

        A retention job may delete them while nothing is writing to the store.
        """
        latest = self._latest()
        retained_versions = range(max(1, latest - versions_kept + 1), latest + 1)
        in_use = {
            folder
            for v in retained_versions
            for folder in self.snapshot(v).folders(table)
        }
        in_use |= set(map(dirname, in_use))
        all_folders = (
            self.root / f"{table.name}/{name}" for name in self.root.names(table.name)
        )
        return [folder for folder in all_folders if folder not in in_use]

    def _latest(self) -> int:
        """Return the latest committed version.

        Streams add a version per batch, so list the version files once and then probe forward.
        """
        version = self._last_seen
        if not self.root.has(_version_file(version)):
            name = self.root.last_name("_versions/*.json")
            version = int(name.removesuffix(".json")) if name else 0
        while self.root.has(_version_file(version + 1)):
            version += 1
        self._last_seen = version
        return version


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"
