"""Stage one: load the warehouse from XML files or a database."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import stages
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import ingest, layouts, load, quality, salvage, screening
from tallyhouse.queries.support import (
    resolve_database,
    create_scratch_store,
    restore_inbox,
    copy_to_scratch_store,
    cast_decimals_to_double,
)
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import ArchivedInbox, read_archive
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import WAREHOUSE_PREFIX, Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.records import drop_placeholder_rows, xml_txns
from tallyhouse.sources.store import Snapshot
from tallyhouse.tables import CUSTOMERS, PRODUCTS, REPS, WAREHOUSE_TABLES

log = logging.getLogger(__name__)


def _denormalize_sales(snapshot: Snapshot) -> DataFrame:
    warehouse = snapshot.warehouse()
    sales = lookup(warehouse.sales, warehouse.products, "product_id", "left")
    sales = lookup(sales, warehouse.customers, "customer_id", "left")
    dimension_columns = ["product_name", "customer_name", "country"]
    return cast_decimals_to_double(
        sales.select(
            "sale_id",
            "txn_id",
            "rep_id",
            *dimension_columns,
            "sale_date",
            "quantity",
            "total_amount",
        )
    )


def xml_file_routing(
    spark: SparkSession,
    data_dir: str,
    rep_marker: str = Inbox.rep_marker,
    sales_marker: str = Inbox.sales_marker,
) -> DataFrame:
    """List the inbox files in load order, with the target tables derived from each file name."""
    inbox = restore_inbox(spark, data_dir)
    routed_files = screening.route_files(
        replace(inbox, rep_marker=rep_marker, sales_marker=sales_marker)
    )
    return routed_files.withColumnRenamed("source_file", "file_name")


def validate_xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation verdict so that errors can be fixed before a load."""
    verdicts = screening.validate_inbox(restore_inbox(spark, data_dir))
    return verdicts.withColumnRenamed("source_file", "file_name")


def scan_txns_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions from the well-formed files, with their source file and position."""
    return drop_placeholder_rows(restore_inbox(spark, data_dir).txns()).drop(
        "product_names"
    )


def scan_reps_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rep records from the well-formed files, with their source file and position."""
    return drop_placeholder_rows(restore_inbox(spark, data_dir).reps())


def extract_txns_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from all archived documents, regardless of field nesting."""
    reader = partial(xml_txns, any_depth=True)
    txns = drop_placeholder_rows(
        read_archive(reader, Dataset(spark, data_dir).xml_files)
    )
    return txns.drop("currency", "product_names").withColumnRenamed(
        "source_file", "file_path"
    )


def salvage_damaged_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover parseable transactions from malformed documents for review."""
    return cast_decimals_to_double(
        read_archive(salvage.salvage_txns, Dataset(spark, data_dir).xml_files)
    )


def profile_xml_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all element and attribute paths in the archive to find fields that a load ignores."""
    return layouts.profile_layouts(Dataset(spark, data_dir).xml_files)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four tables from the inbox and return the denormalized sales."""
    inbox = restore_inbox(spark, data_dir)
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    return _denormalize_sales(
        stages.load(spark, inbox.folder, warehouse_dir, allow_empty=True)
    )


def load_warehouse_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four tables directly from the XML archive table, without a directory listing."""
    store = create_scratch_store(spark)
    load.load_warehouse(ArchivedInbox(Dataset(spark, data_dir).xml_files), store)
    return _denormalize_sales(store.snapshot())


def load_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reps table from the inbox's rep files."""
    store = create_scratch_store(spark)
    load.load_reps(restore_inbox(spark, data_dir), store)
    return store.read(REPS)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the products table from the names in the inbox's transactions."""
    store = create_scratch_store(spark)
    load.load_products(restore_inbox(spark, data_dir), store)
    return store.read(PRODUCTS)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customers table from the names and countries in the inbox's transactions."""
    store = create_scratch_store(spark)
    load.load_customers(restore_inbox(spark, data_dir), store)
    return store.read(CUSTOMERS)


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try a strict refresh, retry without rejected files, and return row counts per attempt.

    Rep files are routed only to the reps table here, even if their names match other markers.
    """
    store, inbox = run_concurrently(
        spark,
        lambda: copy_to_scratch_store(Dataset(spark, data_dir), *WAREHOUSE_TABLES),
        lambda: replace(restore_inbox(spark, data_dir), mixed_files=False),
    )
    results, rejected_files = [], None
    for attempt in (1, 2):
        try:
            load.load_warehouse(inbox, store, strict=True, omit=rejected_files)
            committed = True
        except load.FaultyFilesError as error:
            log.warning("Attempt %d changed nothing: %s", attempt, error)
            committed, rejected_files = False, error.files
        row_counts = quality.count_table_rows(store.snapshot(), WAREHOUSE_TABLES)
        results.append(
            row_counts.select(
                F.lit(attempt).alias("attempt"),
                "table_name",
                F.lit(committed).alias("committed"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, results)


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an incremental load halfway, resume it, rerun it, and return the ingestion ledger."""
    inbox = restore_inbox(spark, data_dir)
    store = create_scratch_store(spark)
    pinned_inbox = inbox.pinned()
    batch_size = max(1, pinned_inbox.listing().filter(inbox.feeds_sales).count() // 2)
    next(
        ingest.ingest_in_commits(pinned_inbox, store, files_per_commit=batch_size), None
    )
    ingest.ingest_pending_files(inbox, store)
    ingest.ingest_pending_files(inbox, store)
    return cast_decimals_to_double(ingest.ledger_report(store.snapshot()))


def export_warehouse_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the warehouse through XML and return the reloaded sales joined with reps."""
    export_dir = create_scratch_folder(spark, "export")
    stages.export_xml(spark, data_dir, f"{export_dir}/inbox")
    snapshot = stages.load(
        spark,
        f"{export_dir}/inbox",
        f"{export_dir}/warehouse",
        strict=True,
        allow_empty=True,
    )
    sales = _denormalize_sales(snapshot)
    reps = snapshot.read(REPS)
    return lookup(sales, reps, "rep_id", "left").select(
        *sales.columns, *reps.columns[1:]
    )


def scan_warehouse_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Import the ``wh_*`` tables from a database and return control counts for each column.

    If ``database`` is omitted, an embedded database is first populated from ``data_dir``.
    """
    with resolve_database(spark, database) as source:
        if database is None:
            dataset = Dataset(spark, data_dir)
            for table in WAREHOUSE_TABLES:
                source.publish(
                    table, dataset.read(table), WAREHOUSE_PREFIX + table.name
                )
        warehouse_dir = create_scratch_folder(spark, "warehouse")
        snapshot = stages.import_warehouse(source, warehouse_dir, WAREHOUSE_PREFIX)
    profiles = (
        quality.profile_columns(snapshot.read(table)).select(
            F.lit(WAREHOUSE_PREFIX + table.name).alias("table_name"), "*"
        )
        for table in WAREHOUSE_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)
