"""Incremental updates and deduplication for a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import rep_name
from tallyhouse.operators.merging import with_change_type
from tallyhouse.plans import (
    appends,
    cleaning,
    dimensions,
    duplicates,
    facts,
    refresh,
    rep_changes,
)
from tallyhouse.queries.support import (
    create_scratch_store,
    copy_to_scratch_store,
    cast_decimals_to_double,
)
from tallyhouse.sources import records
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.store import Delivery, Store
from tallyhouse.tables import (
    CUSTOMERS,
    PRODUCT_FACTS,
    PRODUCTS,
    REP_FACTS,
    REPS,
    SALES,
    WAREHOUSE_TABLES,
    Table,
)

# The store records these with the commit, which makes applying a delivery idempotent.
_TXN_FEED = Delivery("txn_records")
_REP_FEED = Delivery("rep_records")
_BOTH_FEEDS = Delivery("txn_records and rep_records")


def _changes_since_first_version(store: Store, table: Table) -> DataFrame:
    return with_change_type(store.snapshot(1).read(table), store.read(table), table.key)


def _append_to_dimension(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    store = copy_to_scratch_store(dataset, table)
    store.apply(
        _TXN_FEED,
        appends.append_unknown,
        table,
        records.raw_feed_txns(dataset.txn_records),
    )
    is_new = F.col("change_type") == "inserted"
    return _changes_since_first_version(store, table).select(
        *table.columns, is_new.alias("is_new")
    )


def _merge_feed_into_facts(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    facts.build_facts(dataset.warehouse, store, [table])
    store.apply(
        _TXN_FEED,
        refresh.merge_into_facts,
        dataset.warehouse,
        dataset.txn_records,
        [table],
    )
    return cast_decimals_to_double(_changes_since_first_version(store, table))


def clean_txn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store valid feed rows, quarantine the rest, and return both with typed columns."""
    store = create_scratch_store(spark)
    cleaning.clean_txns(Dataset(spark, data_dir).txn_records, store)
    valid_txns = store.read(cleaning.CLEAN_TXNS).withColumn("loadable", F.lit(True))
    quarantined_txns = cleaning.with_periods(
        records.parse_feed_txns(store.read(cleaning.QUARANTINED_TXNS))
    )
    return cast_decimals_to_double(
        valid_txns.unionByName(quarantined_txns.withColumn("loadable", F.lit(False)))
    )


def drop_resent_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store only the first delivery of each transaction; return its source and delivery counts."""
    store = create_scratch_store(spark)
    table = cleaning.FIRST_DELIVERIES
    store.publish(
        {table: cleaning.first_deliveries(Dataset(spark, data_dir).txn_records)}
    )
    return store.read(table).select(*table.key, "txn_id", "deliveries", "file_count")


def dedup_reps_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last record per rep and feed file, with the number of records it supersedes."""
    reps = records.parse_feed_reps(Dataset(spark, data_dir).rep_records)
    reps = reps.select(
        "source_file", "rep_id", "record_no", rep_name(), "territory", "commission"
    )
    return dimensions.get_last_rep_per_file(
        reps.distinct(), (F.count("*") - 1).alias("replaced")
    )


def append_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's rep files to the reps table and return each file's load status."""
    dataset = Dataset(spark, data_dir)
    raw_reps = records.raw_feed_reps(dataset.rep_records).withColumn(
        "well_formed", F.lit(True)
    )
    return copy_to_scratch_store(dataset, REPS).apply(
        _REP_FEED, appends.append_reps, raw_reps
    )


def append_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new product names from the feed and return the full table with new rows flagged."""
    return _append_to_dimension(spark, data_dir, PRODUCTS)


def append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new customers from the feed and return the full table with new rows flagged."""
    return _append_to_dimension(spark, data_dir, CUSTOMERS)


def append_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's transactions to the sales table and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    store = copy_to_scratch_store(dataset, PRODUCTS, CUSTOMERS, SALES)
    return cast_decimals_to_double(
        store.apply(_TXN_FEED, appends.append_sales, dataset.txn_records)
    )


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store products deduplicated by name and return each original row with its surviving id."""
    warehouse = Dataset(spark, data_dir).warehouse
    dedup_result = duplicates.deduplicate(
        PRODUCTS, warehouse, create_scratch_store(spark)
    )
    return dedup_result.select(*PRODUCTS.columns, "kept_id", "removed", "sale_count")


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customers deduplicated by name and country, remap sales, and return surviving rows."""
    warehouse = Dataset(spark, data_dir).warehouse
    dedup_result = duplicates.deduplicate(
        CUSTOMERS, warehouse, create_scratch_store(spark)
    )
    return duplicates.summarize_by_survivor(CUSTOMERS, dedup_result)


def upsert_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rep feed into the reps table and return every row with its change type."""
    dataset = Dataset(spark, data_dir)
    store = copy_to_scratch_store(dataset, REPS)
    store.apply(_REP_FEED, rep_changes.upsert_reps, dataset.rep_records)
    return _changes_since_first_version(store, REPS)


def rep_territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each rep's effective-dated territory history (SCD Type 2)."""
    store = create_scratch_store(spark)
    table = rep_changes.TERRITORY_HISTORY
    store.publish(
        {
            table: rep_changes.build_territory_history(
                Dataset(spark, data_dir).rep_records
            )
        }
    )
    return store.read(table)


def merge_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored product facts and return every row with its change type."""
    return _merge_feed_into_facts(spark, data_dir, PRODUCT_FACTS).select(
        *PRODUCTS.columns,
        "sale_year",
        "quarter",
        "territory",
        "total_amount_sold",
        "total_units_sold_per_region",
        "change_type",
    )


def merge_rep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored rep facts and return every row with its change type."""
    return _merge_feed_into_facts(spark, data_dir, REP_FACTS).select(
        *REP_FACTS.key, "total_amount_sold", "average_amount_sold", "change_type"
    )


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds to the warehouse and facts in one commit and return the product facts."""
    dataset = Dataset(spark, data_dir)
    store = copy_to_scratch_store(dataset, *WAREHOUSE_TABLES)
    facts.build_facts(dataset.warehouse, store)
    store.apply(
        _BOTH_FEEDS, refresh.apply_delivery, dataset.txn_records, dataset.rep_records
    )
    return cast_decimals_to_double(store.read(PRODUCT_FACTS))
