"""Per-key time series operators at daily granularity.

These expect a bounded number of rows per key and day, or deduplicate hot keys first. Window
partition size is then bounded by the date range, however many sales a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_columns
from tallyhouse.operators.joins import split_off_hot_keys


def as_of_join(
    df: DataFrame, states: DataFrame, key: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest state for its key dated on or before the row's date.

    ``states`` must have one row per key and day. The matched date is added as ``state_day``.
    It is null, like the other state columns, for rows that precede their key's first state.
    """
    value_cols = (name for name in states.columns if name not in (*key, date_col))
    state = F.struct(F.col(date_col).alias("state_day"), *value_cols)
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        states.select(
            *key, date_col, state.alias("_state"), F.lit(False).alias("_is_row")
        ),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*key).orderBy(date_col, "_is_row")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = timeline.withColumn(
        "_state", F.last("_state", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter("_is_row").select(*df.columns, "_state.*")


def trailing_distinct_changes(
    df: DataFrame, key: str, date_col: str, member_col: str, window_days: int
) -> DataFrame:
    """Return the daily ``change`` in distinct members over the trailing ``window_days`` days.

    A running sum of the changes gives the exact distinct count. A member emits +1 on entering
    the window and -1 on leaving it, which avoids exploding each row across the window's days.
    """
    activity = df.filter(F.col(member_col).isNotNull()).select(
        key, member_col, date_col
    )
    # Same-day duplicates do not affect the result, so only hot keys need deduplicating.
    non_skewed, skewed = split_off_hot_keys(activity, key, member_col)
    # Range partitioning gives each task few keys, so changes pre-aggregate before the next shuffle.
    activity = non_skewed.union(skewed.distinct()).repartitionByRange(key, member_col)
    # Sort by member first, since it has higher cardinality than the key within a partition.
    window = Window.partitionBy(member_col, key).orderBy(date_col)

    def gap_exceeds_window(end_date, start_date):
        return F.coalesce(F.datediff(end_date, start_date) > window_days, F.lit(True))

    def build_event(event_date, delta: int):
        return F.struct(event_date.alias(date_col), F.lit(delta).alias("change"))

    events = F.array(
        F.when(
            gap_exceeds_window(date_col, F.lag(date_col).over(window)),
            build_event(F.col(date_col), 1),
        ),
        F.when(
            gap_exceeds_window(F.lead(date_col).over(window), date_col),
            build_event(F.date_add(date_col, window_days), -1),
        ),
    )
    changes = activity.select(key, events.alias("events")).select(
        key, F.inline("events")
    )
    return (
        changes.filter(F.col("change").isNotNull())
        .groupBy(key, date_col)
        .agg(*sum_columns("change"))
    )


def merge_spans(
    spans: DataFrame, key: Sequence[str], max_gap: int, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``first_date``, ``last_date``) at most ``max_gap`` days apart."""
    window = Window.partitionBy(*key).orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(
        F.datediff("first_date", prev_max_end) > max_gap, F.lit(True)
    )
    return (
        spans.withColumn("_opens", is_new_span)
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*key, "_span")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *sum_columns(*measures),
        )
        .drop("_span")
    )
