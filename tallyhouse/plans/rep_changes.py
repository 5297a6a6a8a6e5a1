"""Rep feed change tracking: latest records, territory history and reassigned revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_columns
from tallyhouse.functions.periods import utc_date
from tallyhouse.operators.ordering import (
    get_latest_rows,
    number_rows,
    with_offset_values,
)
from tallyhouse.operators.timelines import as_of_join
from tallyhouse.plans.cleaning import QUARANTINED_REPS, get_invalid_reps
from tallyhouse.plans.selections import filter_not_null
from tallyhouse.session import run_concurrently
from tallyhouse.sources.records import ARRIVAL_ORDER, parse_feed_reps, parse_feed_sales
from tallyhouse.sources.store import Update
from tallyhouse.tables import REPS, Table

TERRITORY_HISTORY = Table(
    "territory_history",
    {
        "rep_id": "bigint",
        "version_no": "bigint",
        "territory": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    key=("rep_id", "version_no"),
)


def get_latest_reps(rep_records: DataFrame) -> DataFrame:
    """Return each rep's latest valid record in full, by arrival order. Supports streaming."""
    return get_latest_rows(
        parse_feed_reps(rep_records).filter("loadable"), ["rep_id"], ARRIVAL_ORDER
    )


def upsert_reps(update: Update, rep_records: DataFrame) -> None:
    """Upsert the latest record for each rep in the feed and quarantine invalid rows."""
    run_concurrently(
        update.spark,
        lambda: update.upsert(REPS, get_latest_reps(rep_records)),
        lambda: update.append(QUARANTINED_REPS, get_invalid_reps(rep_records)),
    )


def build_territory_history(rep_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each rep's territory assignments.

    Returning to an earlier territory creates a new version; the current one has a null ``valid_to``.
    """
    rep_key = ["rep_id"]
    assignments = number_rows(
        _extract_territory_assignments(rep_records),
        "posting_no",
        ARRIVAL_ORDER,
        within=rep_key,
    )
    lag_cols = {"previous": F.col("territory")}
    assignments = with_offset_values(
        assignments, "posting_no", -1, lag_cols, within=rep_key
    )
    is_new_version = (F.col("posting_no") == 1) | ~F.col("territory").eqNullSafe(
        F.col("previous")
    )
    changes = assignments.filter(is_new_version).select(
        "rep_id", "posting_no", "territory", F.col("arrived_at").alias("valid_from")
    )
    versions = number_rows(changes, "version_no", ["posting_no"], within=rep_key)
    lead_cols = {"valid_to": F.col("valid_from")}
    versions = with_offset_values(versions, "version_no", 1, lead_cols, within=rep_key)
    return TERRITORY_HISTORY.conform(versions)


def compute_territory_revenue_shifts(
    txn_records: DataFrame, rep_records: DataFrame
) -> DataFrame:
    """Aggregate sales by the rep's territory as of the sale date and their current territory.

    The facts attribute all sales to the current territory, so rows where the two differ show
    the reattributed revenue. Sales dated before a rep's first record are excluded.
    """
    assignments = _extract_territory_assignments(rep_records).withColumn(
        "day", utc_date("arrived_at")
    )
    daily_assignments = get_latest_rows(assignments, ["rep_id", "day"], ARRIVAL_ORDER)
    territories = daily_assignments.select(
        "rep_id",
        "day",
        F.col("territory").alias("territory_then"),
        F.max_by("territory", "day")
        .over(Window.partitionBy("rep_id"))
        .alias("territory_now"),
    )
    daily_sales = (
        parse_feed_sales(txn_records)
        .groupBy("rep_id", F.col("sale_date").alias("day"))
        .agg(F.count("*").alias("sale_count"), *sum_columns("total_amount"))
    )
    matched_sales = filter_not_null(
        as_of_join(daily_sales, territories, ["rep_id"], "day"), "state_day"
    )
    grouped = matched_sales.groupBy("territory_then", "territory_now")
    return grouped.agg(*sum_columns("sale_count", "total_amount"))


def _extract_territory_assignments(rep_records: DataFrame) -> DataFrame:
    reps_with_id = parse_feed_reps(rep_records).filter(F.col("rep_id").isNotNull())
    return reps_with_id.select("rep_id", "territory", *ARRIVAL_ORDER)
