"""Checks for primary and foreign key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.tables import Table


class DuplicateKeyError(ValueError):
    """Raised when a table would be published with a duplicate key."""


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``has_null``."""
    has_null = reduce(or_, (F.col(name).isNull() for name in key))
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return key_counts.withColumn("has_null", has_null).filter(
        (F.col("row_count") > 1) | has_null
    )


def require_unique_key(table: Table, df: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` if the table's key is not unique. Nulls compare as equal."""
    duplicates = find_key_violations(df, table.key).filter(F.col("row_count") > 1)
    example = duplicates.select(*table.key).first()
    if example is not None:
        raise DuplicateKeyError(f"{table.name} repeats the key {example.asDict()}")


def find_orphan_rows(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is null or missing from ``dimension``."""
    return lookup(df, dimension.select(key), key, "left_anti")


def get_max_id(table: Table, df: DataFrame) -> int:
    """Return the maximum id, used as the offset for new ids, or 0 if the table is empty."""
    return df.agg(F.max(*table.key)).first()[0] or 0
