"""Queries that replay recorded deliveries through a streaming job and return its final table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.ingest import INGESTED_SALES
from tallyhouse.queries.support import create_scratch_store, cast_decimals_to_double
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming import aggregates, intake
from tallyhouse.streaming.replay import replay_feeds, replay_files
from tallyhouse.tables import REP_RECORDS, TXN_RECORDS


def stream_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming XML file exactly once, and return the ingested sales."""
    store = create_scratch_store(spark)
    replay_files(
        Dataset(spark, data_dir).xml_files, partial(intake.ingest_xml, store=store)
    )
    return cast_decimals_to_double(store.read(INGESTED_SALES))


def stream_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain quarterly product facts, updating past quarters with late-arriving sales."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(aggregates.keep_product_facts, reps=dataset.reps, store=store)
    replay_feeds({TXN_RECORDS: dataset.txn_records.select("rep_id", "sale")}, job)
    return cast_decimals_to_double(
        store.read(aggregates.LIVE_PRODUCT_FACTS).drop("sale_count")
    )


def stream_top_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live leaderboard of the top five reps per year."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(aggregates.keep_leaderboard, reps=dataset.reps, store=store)
    replay_feeds({TXN_RECORDS: dataset.txn_records.select("rep_id", "sale")}, job)
    return cast_decimals_to_double(store.read(aggregates.LEADERBOARD))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, tracking how much was reported more than 30 days late."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(aggregates.keep_daily_sales, store=store)
    replay_feeds({TXN_RECORDS: dataset.txn_records.select("arrived_at", "sale")}, job)
    return cast_decimals_to_double(store.read(aggregates.DAILY_SALES))


def stream_customer_buying_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases to show when the customer became inactive."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(aggregates.keep_buying_spells, store=store)
    replay_feeds(
        {TXN_RECORDS: dataset.txn_records.select("customer_name", "country", "sale")},
        job,
    )
    return cast_decimals_to_double(
        aggregates.build_session_change_log().read(store.snapshot())
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store feed records, and return record and gap counts per file."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    replay_feeds(
        {TXN_RECORDS: dataset.txn_records},
        partial(intake.store_records_once, store=store),
    )
    return intake.count_delivery_gaps(store.read(intake.UNIQUE_RECORDS))


def stream_current_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each rep, handling out-of-order updates."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    replay_feeds(
        {REP_RECORDS: dataset.rep_records},
        partial(intake.keep_current_reps, store=store),
    )
    return intake.CURRENT_REPS.read(store.snapshot()).drop("source_file", "record_no")


def stream_txns_awaiting_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with no matching warehouse rep, and whether the rep arrived in the feed."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(intake.hold_for_unknown_reps, reps=dataset.reps, store=store)
    replay_feeds(
        {TXN_RECORDS: dataset.txn_records, REP_RECORDS: dataset.rep_records}, job
    )
    txn_status_df = intake.get_pending_txn_status(store.snapshot())
    return txn_status_df.select(
        "source_file", "record_no", "rep_id", "announced_at", "status"
    )
