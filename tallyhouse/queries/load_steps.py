"""Individual load steps that can be run in isolation to inspect their output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.operators.keys import get_max_id
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans import appends, dimensions, quality
from tallyhouse.plans.ingest import INGESTED_SALES
from tallyhouse.plans.screening import validate_txns
from tallyhouse.queries.support import (
    create_scratch_store,
    restore_inbox,
    copy_to_scratch_store,
    cast_decimals_to_double,
)
from tallyhouse.sources import records
from tallyhouse.sources.archive import ArchivedInbox
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.records import LOAD_ORDER, drop_placeholder_rows
from tallyhouse.tables import CUSTOMERS, PRODUCTS, SALES, WAREHOUSE_TABLES, Table


def _count_by_value(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def _append_staged(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    txns = validate_txns(restore_inbox(spark, data_dir).txns()).accepted_records()
    with copy_to_scratch_store(Dataset(spark, data_dir), table).update() as update:
        staged = dimensions.stage_dimension(
            table, txns, after=get_max_id(table, update.read(table))
        )
        return update.append(table, staged)


def xml_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inbox files and their sizes, sorted by name."""
    listing = restore_inbox(spark, data_dir).pinned().listing()
    return listing.withColumnRenamed("source_file", "file_name").orderBy("file_name")


def xml_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per XML record and id attribute, with the raw value or null if absent."""
    inbox = restore_inbox(spark, data_dir).pinned()

    def unpivot_attributes(
        raw_records: DataFrame, column_mapping: dict[str, str]
    ) -> DataFrame:
        renamed = drop_placeholder_rows(raw_records).withColumnsRenamed(column_mapping)
        return renamed.unpivot(
            list(LOAD_ORDER), list(column_mapping.values()), "attribute", "value"
        )

    txn_attributes = unpivot_attributes(
        inbox.txns(), {"txn_id": "txnID", "rep_id": "repID"}
    )
    return txn_attributes.unionByName(unpivot_attributes(inbox.reps(), {"rid": "rID"}))


def xml_first_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rep files' records, using each field's first matching element at any depth."""
    return drop_placeholder_rows(
        ArchivedInbox(Dataset(spark, data_dir).xml_files, any_depth=True).reps()
    )


def scan_products_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product elements at any depth from the well-formed files routed to products."""
    return restore_inbox(spark, data_dir).product_tags()


def scan_customers_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer and country of each transaction in the well-formed files."""
    txns = drop_placeholder_rows(restore_inbox(spark, data_dir).txns())
    return txns.select(*LOAD_ORDER, "customer_name", "country")


def union_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the parsed transactions from all sales files and the feed, keeping duplicates."""
    inbox = restore_inbox(spark, data_dir)
    inbox_txns = records.parse_txns(
        drop_placeholder_rows(inbox.txns(inbox.feeds_sales))
    )
    feed_txns = records.parse_feed_txns(Dataset(spark, data_dir).txn_records)
    inbox_txns = INGESTED_SALES.conform(inbox_txns).withColumn(
        "channel", F.lit("inbox")
    )
    feed_txns = INGESTED_SALES.conform(feed_txns).withColumn("channel", F.lit("feed"))
    return cast_decimals_to_double(inbox_txns.unionByName(feed_txns))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested feed rows to the raw columns produced by an XML scan."""
    raw_txns = records.raw_feed_txns(Dataset(spark, data_dir).txn_records)
    return raw_txns.drop("arrived_at", "product_names")


def parse_rep_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw rep id in the feed with its parsed value."""
    value_counts = _count_by_value(Dataset(spark, data_dir).rep_records, "rid")
    return value_counts.withColumn("rep_id", parsing.parse_rep_id("rid"))


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct quantity or total string in the feed as both whole units and money."""
    raw_txns = records.raw_feed_txns(Dataset(spark, data_dir).txn_records)
    raw_numbers = raw_txns.select(
        F.explode(F.array("qty_text", "total_text")).alias("text")
    )
    value_counts = _count_by_value(raw_numbers, "text")
    parsed_columns = {
        "as_units": parsing.parse_units("text"),
        "as_money": parsing.parse_money("text"),
    }
    return cast_decimals_to_double(value_counts.withColumns(parsed_columns))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the feed with its parsed date."""
    value_counts = _count_by_value(
        records.raw_feed_txns(Dataset(spark, data_dir).txn_records), "date_text"
    )
    return value_counts.withColumn("sale_date", parsing.parse_date("date_text"))


def missing_date_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose date parses to null, with the raw date string."""
    raw_txns = records.raw_feed_txns(Dataset(spark, data_dir).txn_records)
    return raw_txns.filter(parsing.parse_date("date_text").isNull()).select(
        *LOAD_ORDER, "date_text"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the feed rows from 1 by file name and position, as is done for surrogate keys."""
    record_positions = Dataset(spark, data_dir).txn_records.select(*LOAD_ORDER)
    return number_rows(record_positions, "row_id", LOAD_ORDER)


def distinct_products_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each product name in each feed file."""
    return dimensions.products_per_file(
        records.raw_feed_txns(Dataset(spark, data_dir).txn_records)
    )


def anti_join_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer rows that deduplication would remove."""
    customers = Dataset(spark, data_dir).customers
    return customers.join(
        dimensions.deduplicate_by_natural_key(CUSTOMERS, customers),
        "customer_id",
        "left_anti",
    )


def lookup_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the warehouse product id for each feed row; null if there is no match."""
    dataset = Dataset(spark, data_dir)
    feed_products = records.raw_feed_txns(dataset.txn_records).select(
        *LOAD_ORDER, "product_name"
    )
    joined = dimensions.with_product_id(
        feed_products, dimensions.deduplicate_by_natural_key(PRODUCTS, dataset.products)
    )
    return joined.select(*feed_products.columns, "product_id")


def lookup_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the warehouse customer id for each feed row; null if there is no match."""
    dataset = Dataset(spark, data_dir)
    feed_customers = records.raw_feed_txns(dataset.txn_records).select(
        *LOAD_ORDER, "customer_name", "country"
    )
    return dimensions.with_customer_id(
        feed_customers,
        dimensions.deduplicate_by_natural_key(CUSTOMERS, dataset.customers),
    )


def write_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the inbox's rep files to a new table and return each file's load status."""
    with create_scratch_store(spark).update() as update:
        return appends.append_reps(update, restore_inbox(spark, data_dir).reps())


def write_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return each inbox file's distinct products, before deduplication."""
    return _append_staged(spark, data_dir, PRODUCTS)


def write_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return one customer row per inbox transaction, before deduplication."""
    return _append_staged(spark, data_dir, CUSTOMERS)


def write_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the inbox's sales to a copy of the warehouse and return the appended rows."""
    inbox = restore_inbox(spark, data_dir)
    txns = validate_txns(inbox.txns(inbox.feeds_sales)).accepted_records()
    with copy_to_scratch_store(
        Dataset(spark, data_dir), PRODUCTS, CUSTOMERS, SALES
    ).update() as update:
        return cast_decimals_to_double(
            update.append(
                SALES, appends.build_incremental_sales(update.warehouse(), txns)
            )
        )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the warehouse and return each table's row count before and after."""
    store = copy_to_scratch_store(Dataset(spark, data_dir), *WAREHOUSE_TABLES)
    snapshot_before = store.snapshot()
    store.reset(*WAREHOUSE_TABLES)
    return quality.compare_row_counts(
        snapshot_before, store.snapshot(), WAREHOUSE_TABLES
    )
