"""Upserts, additive merges and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_columns
from tallyhouse.operators.joins import join_null_safe


def upserted(stored: DataFrame, changes: DataFrame, *, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, replacing rows that match on ``key``."""
    return join_null_safe(stored, changes.select(*key), key, "left_anti").unionByName(
        changes
    )


def added_up(
    stored: DataFrame, changes: DataFrame, *, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` across ``stored`` and ``changes``, grouping by all other columns."""
    group_cols = [name for name in stored.columns if name not in measures]
    return stored.unionByName(changes).groupBy(*group_cols).agg(*sum_columns(*measures))


def with_change_type(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` to ``after``: ``inserted``, ``updated`` or ``unchanged``."""
    values = F.struct(*(name for name in after.columns if name not in key))
    joined = join_null_safe(
        after, before.select(*key, values.alias("_before")), key, "left"
    )
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == values, "unchanged")
        .otherwise("updated")
    )
    return joined.select(*after.columns, change_type.alias("change_type"))
