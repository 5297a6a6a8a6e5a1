"""Path-based entry points for the three pipeline stages.

Each stage can run independently from the stored output of the previous one.

    XML inbox --load--> warehouse --build_facts--> facts --run_reports--> reports
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import escape_glob_path
from tallyhouse.plans import export, facts, reports
from tallyhouse.plans.load import load_warehouse
from tallyhouse.sources.archive import ArchivedInbox
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.tables import (
    FACT_TABLES,
    SALES,
    WAREHOUSE_TABLES,
    XML_FILES,
    Table,
    Warehouse,
)


def load(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    *,
    strict: bool = False,
    archived: bool = False,
    allow_empty: bool = False,
    **routing_options,
) -> Snapshot:
    """Refresh the warehouse from a folder of XML files, or from an ``archived`` table of them.

    See ``XmlFiles`` for the ``routing_options``. Loading an empty inbox would truncate the
    warehouse, so it raises unless ``allow_empty`` is set.
    """
    if archived:
        files_df = spark.read.schema(XML_FILES.schema).parquet(
            escape_glob_path(inbox_dir)
        )
        inbox = ArchivedInbox(files_df, **routing_options)
    else:
        inbox = Inbox(spark, inbox_dir, **routing_options).pinned()
        files_df = inbox.listing()
    if not allow_empty and files_df.isEmpty():
        raise FileNotFoundError(f"{inbox_dir} holds no .xml files")
    store = Store(spark, warehouse_dir)
    load_warehouse(inbox, store, strict=strict)
    return store.snapshot()


def import_warehouse(
    database: Database, warehouse_dir: str, prefix: str = ""
) -> Snapshot:
    """Refresh the warehouse from a database whose table names start with ``prefix``."""
    store = Store(database.spark, warehouse_dir)
    store.publish(
        {table: database.read(table, prefix + table.name) for table in WAREHOUSE_TABLES}
    )
    return store.snapshot()


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open the warehouse from exported ``wh_*`` tables if present, otherwise from a store."""
    dataset = Dataset(spark, warehouse_dir)
    if dataset.has_table(SALES):
        return dataset.warehouse
    return _open_store(spark, warehouse_dir, WAREHOUSE_TABLES).warehouse()


def export_xml(
    spark: SparkSession,
    warehouse_dir: str,
    inbox_dir: str,
    records_per_file: int = 10_000,
) -> DataFrame:
    """Export the warehouse as reloadable XML files and return the quarantined records."""
    warehouse = open_warehouse(spark, warehouse_dir)
    return export.export_warehouse(warehouse, inbox_dir, records_per_file)


def build_facts(
    spark: SparkSession,
    warehouse_dir: str,
    facts_dir: str,
    tables: Sequence[Table] = FACT_TABLES,
) -> Snapshot:
    """Rebuild the fact tables from the stored warehouse."""
    store = Store(spark, facts_dir)
    facts.build_facts(open_warehouse(spark, warehouse_dir), store, tables)
    return store.snapshot()


def open_facts(spark: SparkSession, facts_dir: str) -> Snapshot:
    return _open_store(spark, facts_dir, FACT_TABLES)


def run_reports(spark: SparkSession, facts_dir: str, reports_dir: str) -> Snapshot:
    """Run the standard reports on the stored fact tables."""
    store = Store(spark, reports_dir)
    store.publish(reports.build_standard_reports(open_facts(spark, facts_dir)))
    return store.snapshot()


def run_reports_from_database(database: Database, reports_dir: str) -> Snapshot:
    """Run the standard reports on the fact tables in a reporting database.

    Each fact table is fetched once and stored alongside the reports derived from it.
    """
    store = Store(database.spark, reports_dir)
    with store.update() as update:
        update.replace_all({table: database.read(table) for table in FACT_TABLES})
        update.replace_all(reports.build_standard_reports(update))
    return store.snapshot()


def run_all(
    spark: SparkSession, inbox_dir: str, output_dir: str, **load_options
) -> Snapshot:
    """Run all stages, writing to ``warehouse``, ``facts`` and ``reports`` under ``output_dir``."""
    load(spark, inbox_dir, f"{output_dir}/warehouse", **load_options)
    build_facts(spark, f"{output_dir}/warehouse", f"{output_dir}/facts")
    return run_reports(spark, f"{output_dir}/facts", f"{output_dir}/reports")


def _open_store(
    spark: SparkSession, location: str, required_tables: Sequence[Table]
) -> Snapshot:
    """Return the store's latest snapshot, raising if a required table is missing.

    Otherwise a wrong path would read as empty tables and truncate the next stage's output.
    """
    snapshot = Store(spark, location).snapshot()
    if missing := [
        table.name for table in required_tables if not snapshot.has_table(table)
    ]:
        raise FileNotFoundError(f"{location} lacks the tables {', '.join(missing)}")
    return snapshot
