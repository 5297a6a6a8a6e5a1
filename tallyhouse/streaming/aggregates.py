"""Streaming jobs that maintain running aggregates.

Sales can arrive years late and must still be counted, so none of these jobs uses a watermark.
State grows with the number of distinct days, quarters and names, not with the row count.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import rep_name
from tallyhouse.functions.measures import sum_where, sum_columns
from tallyhouse.functions.periods import sale_year, utc_date
from tallyhouse.operators.merging import added_up, upserted
from tallyhouse.operators.timelines import merge_spans
from tallyhouse.plans import facts, reports
from tallyhouse.plans.selections import filter_dated_sales, filter_not_null
from tallyhouse.sources.records import parse_feed_sales
from tallyhouse.sources.store import Store, Update
from tallyhouse.streaming.changes import ChangeLog
from tallyhouse.streaming.job import StreamJob
from tallyhouse.tables import MONEY_SUM, Table

LIVE_PRODUCT_FACTS = Table(
    "live_product_facts",
    {
        "product_name": "string",
        "sale_year": "int",
        "quarter": "string",
        "territory": "string",
        "total_amount_sold": MONEY_SUM,
        "total_units_sold_per_region": "bigint",
        "sale_count": "bigint",
    },
    key=("product_name", "sale_year", "quarter", "territory"),
    partition="sale_year",
)
LIVE_REP_SALES = replace(
    reports.REP_SALES, name="live_rep_sales", partition="sale_year"
)
LEADERBOARD = replace(reports.TOP_REPS, name="leaderboard")
DAILY_SALES = Table(
    "daily_sales",
    {
        "sale_date": "date",
        "sale_count": "bigint",
        "total_amount": MONEY_SUM,
        "late_count": "bigint",
        "late_amount": MONEY_SUM,
        "max_delay_days": "int",
    },
    key=("sale_date",),
)
PURCHASE_SESSIONS = Table(
    "buying_spells",
    {
        "customer_name": "string",
        "country": "string",
        "first_date": "date",
        "last_date": "date",
        "sale_count": "bigint",
        "total_amount": MONEY_SUM,
    },
    key=("customer_name", "country", "first_date"),
)
_CUSTOMER_KEY = ("customer_name", "country")


def keep_product_facts(
    txn_records: DataFrame, reps: DataFrame, store: Store
) -> StreamJob:
    """Maintain quarterly facts by product name, including products not in the warehouse."""

    def merge_batch(update: Update, batch_df: DataFrame) -> None:
        totals = facts.regional_totals(batch_df, reps, "product_name")
        update.merge(
            LIVE_PRODUCT_FACTS,
            totals,
            partial(added_up, measures=facts.PRODUCT_MEASURES),
        )

    required_cols = ["product_name", "rep_id", "sale_date", "quantity", "total_amount"]
    sales = parse_feed_sales(txn_records).select(required_cols)
    return StreamJob("keep_product_facts", sales, store, merge_batch)


def keep_leaderboard(
    txn_records: DataFrame, reps: DataFrame, store: Store
) -> StreamJob:
    """Publish each year's top reps after every micro-batch.

    Product returns can drop a rep from the leaderboard, so totals for all rep names are also
    stored. Only the years present in a batch are re-ranked.
    """

    def update_rankings(update: Update, batch_df: DataFrame) -> None:
        total_sales = F.sum("total_amount").alias("total_sales")
        sales_by_rep = batch_df.groupBy("rep_id", "sale_year").agg(total_sales)
        deltas = facts.join_totals_to_reps(sales_by_rep, reps, rep_name())
        totals = update.merge(
            LIVE_REP_SALES, deltas, partial(added_up, measures=["total_sales"])
        )
        update.merge(
            LEADERBOARD, reports.top_reps(totals), partial(upserted, key=["sale_year"])
        )

    sales = parse_feed_sales(txn_records).select("rep_id", sale_year(), "total_amount")
    return StreamJob("keep_leaderboard", sales, store, update_rankings)


def keep_daily_sales(
    txn_records: DataFrame, store: Store, late_after_days: int = 30
) -> StreamJob:
    """Maintain daily sales totals, with subtotals for sales over ``late_after_days`` days late."""
    delay_days = F.datediff(utc_date("arrived_at"), "sale_date")
    is_late = delay_days > late_after_days
    daily_totals = (
        filter_dated_sales(parse_feed_sales(txn_records))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("sale_count"),
            *sum_columns("total_amount"),
            F.count_if(is_late).alias("late_count"),
            sum_where(is_late, "total_amount").alias("late_amount"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )

    def upsert_batch(update: Update, batch_df: DataFrame) -> None:
        update.upsert(DAILY_SALES, batch_df)

    # State is only one row per day, so a few partitions suffice regardless of cluster size.
    return StreamJob(
        "keep_daily_sales", daily_totals, store, upsert_batch, state_partitions=4
    )


def build_session_change_log(max_gap_days: int = 30) -> ChangeLog:
    """Build a change log that sessionizes each customer's sales up to ``max_gap_days`` apart."""
    measures = ["sale_count", "total_amount"]
    sessionize = partial(
        merge_spans, key=_CUSTOMER_KEY, max_gap=max_gap_days, measures=measures
    )
    return ChangeLog(PURCHASE_SESSIONS, sessionize)


def keep_buying_spells(
    txn_records: DataFrame, store: Store, max_gap_days: int = 30
) -> StreamJob:
    """Append each batch's sessions to ``buying_spells``, extending or merging existing ones."""

    def append_sessions(update: Update, batch_df: DataFrame) -> None:
        daily_totals = batch_df.groupBy(
            *_CUSTOMER_KEY, F.col("sale_date").alias("first_date")
        ).agg(
            F.max("sale_date").alias("last_date"),
            F.count("*").alias("sale_count"),
            *sum_columns("total_amount"),
        )
        build_session_change_log(max_gap_days).add(update, daily_totals)

    sales = filter_not_null(parse_feed_sales(txn_records), "customer_name", "sale_date")
    sales = sales.select(*_CUSTOMER_KEY, "sale_date", "total_amount")
    return StreamJob("keep_buying_spells", sales, store, append_sessions)
