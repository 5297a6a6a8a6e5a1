"""Repartitioning to preserve parallelism before a step with high fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.session import get_shuffle_partitions


def across_tasks(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into a fixed number of partitions.

    Otherwise Spark would choose the partition count from the data size before the fan-out.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)
