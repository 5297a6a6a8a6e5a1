"""Row numbers, running totals and lead/lag values for groups of any size.

A window function sorts each group in one task, which fails when the group is a whole table,
a year or one very large file. These operators range-partition by the sort order, compute within
each partition, and combine the results using one summary row per partition and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.joins import join_null_safe, lookup
from tallyhouse.scratch import materialize

Order = Sequence[Column | str]

_RANGE_KEY_COLUMNS = ["_group", "_range"]


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    *,
    within: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers per group, starting at ``after + 1``."""
    partitioned = _range_partition(df, order_by, within).sortWithinPartitions(
        *within, *order_by
    )
    partitioned = materialize(
        partitioned.withColumn("_place", F.monotonically_increasing_id())
    )
    range_stats = _aggregate_ranges(
        partitioned, within, F.count("*").alias("_rows"), F.min("_place").alias("_from")
    )
    offset = _sum_preceding_ranges("_rows") - F.col("_from") + (after + 1)
    joined = _join_range_offsets(
        partitioned,
        range_stats.select(*_RANGE_KEY_COLUMNS, offset.alias("_shift")),
        within,
    )
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Order,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``."""
    partitioned = materialize(
        _range_partition(df.withColumns(dict(totals)), order_by, within)
    )
    range_stats = _aggregate_ranges(
        partitioned, within, *(F.sum(name).alias(name) for name in totals)
    )
    offsets = range_stats.select(
        *_RANGE_KEY_COLUMNS,
        *(_sum_preceding_ranges(name).alias(f"_before_{name}") for name in totals),
    )
    running_window = (
        Window.partitionBy(_RANGE_KEY_COLUMNS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _join_range_offsets(partitioned, offsets, within).select(
        *df.columns,
        *(
            (
                F.col(f"_before_{name}")
                + coalesce_zero(F.sum(name).over(running_window))
            ).alias(name)
            for name in totals
        ),
    )


def with_offset_values(
    df: DataFrame,
    row_number_col: str,
    offset: int,
    values: Mapping[str, Column],
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``values`` from the row ``offset`` positions ahead in the group, or null if absent."""
    shifted = df.select(
        *within,
        (F.col(row_number_col) - offset).alias(row_number_col),
        *(value.alias(name) for name, value in values.items()),
    )
    return join_null_safe(df, shifted, [*within, row_number_col], "left")


def get_top_n_rows(
    df: DataFrame, top_n: int, rank_col: str, order_by: Order, *, within: Sequence[str]
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their rank in ``rank_col``.

    Spark pushes the window group limit below the shuffle, so no task receives an entire group.
    This applies only up to a configured threshold; larger limits fall back to ``number_rows``.
    """
    if top_n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, rank_col, order_by, within=within).filter(
            F.col(rank_col) <= top_n
        )
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, rank).filter(F.col(rank_col) <= top_n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest full row per key by ``order_by``, using map-side partial aggregation."""
    values = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest"), *aggregates
    )
    return latest.select(*key, "_latest.*", *latest.columns[len(key) + 1 :])


def _range_partition(
    df: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Range-partition by the sort order and add ``_range`` and ``_group`` columns.

    Range bounds are sampled, so callers must materialize the result before reusing it. The input
    partition id is the last sort key, which lets a long run of tied rows span several ranges.
    """
    return (
        df.withColumn("_input", F.spark_partition_id())
        .repartitionByRange(*within, *order_by, "_input")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            (F.struct(*within) if within else F.lit(0)).alias("_group"),
        )
    )


def _aggregate_ranges(
    partitioned: DataFrame, within: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by group and range. If ungrouped, coalesce the small result to avoid a shuffle."""
    range_stats = partitioned.groupBy(_RANGE_KEY_COLUMNS).agg(*aggregates)
    return range_stats if within else range_stats.coalesce(1)


def _join_range_offsets(
    partitioned: DataFrame, offsets: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Join ``offsets`` to each row, broadcasting if ungrouped (one row per shuffle partition)."""
    return (
        lookup(partitioned, offsets, _RANGE_KEY_COLUMNS)
        if within
        else partitioned.join(F.broadcast(offsets), _RANGE_KEY_COLUMNS)
    )


def _sum_preceding_ranges(value_col: str) -> Column:
    window = Window.partitionBy("_group").orderBy("_range")
    return coalesce_zero(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
