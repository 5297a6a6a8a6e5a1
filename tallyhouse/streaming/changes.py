"""Merge-on-read tables that streams append to, so write cost depends only on batch size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.store import Snapshot, Update
from tallyhouse.tables import Table


@dataclass(frozen=True)
class ChangeLog:
    """A table stored as a log of changes, which ``fold`` reduces to the current rows.

    Pre-applying ``fold`` to any subset of the changes must not alter the result. It is applied to
    each batch, and compacts the whole log at ``max_parts`` folders to bound the read cost.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]
    max_parts: int = 200

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self.table.conform(self.fold(snapshot.read(self.table)))

    def add(self, update: Update, changes: DataFrame) -> None:
        update.append(self.table, self.fold(self.table.conform(changes)))
        if len(update.folders(self.table)) >= self.max_parts:
            update.replace(self.table, self.read(update))
