"""Queries for stages 2 and 3: fact tables, the standard reports and their charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import stages
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans import charts, facts, reports
from tallyhouse.queries.support import (
    resolve_database,
    create_scratch_store,
    restore_inbox,
    build_scratch_facts,
    cast_decimals_to_double,
)
from tallyhouse.scratch import materialize, create_scratch_folder
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.tables import FACT_TABLES, PRODUCT_FACTS, REP_FACTS, Table


def _build_fact_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return build_scratch_facts(spark, data_dir, table).read(table)


def build_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the product facts: amount and units by product, quarter and rep territory."""
    return cast_decimals_to_double(
        _build_fact_table(spark, data_dir, PRODUCT_FACTS).drop("sale_count")
    )


def build_rep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the rep facts: total and average amount by rep name and quarter."""
    return cast_decimals_to_double(
        _build_fact_table(spark, data_dir, REP_FACTS).drop("sale_count")
    )


def publish_facts_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish both fact tables to a database, and return the yearly totals read back from it.

    The tables are published twice, so the totals also show that publishing overwrites existing rows.
    Uses an embedded database if ``database`` is not given.
    """
    snapshot = build_scratch_facts(spark, data_dir, *FACT_TABLES)
    with resolve_database(spark, database) as target_db:
        facts.publish_facts(snapshot, target_db)
        facts.publish_facts(snapshot, target_db)
        return cast_decimals_to_double(materialize(facts.published_totals(target_db)))


def xml_to_top_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages starting from the XML files, and return the top five reps per year."""
    inbox = restore_inbox(spark, data_dir)
    output_dir = create_scratch_folder(spark, "output")
    published_reports = stages.run_all(
        spark, inbox.folder, output_dir, allow_empty=True
    )
    return cast_decimals_to_double(published_reports.read(reports.TOP_REPS))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts and the four derived reports, and return the reports' long-format union."""
    output_dir = create_scratch_folder(spark, "output")
    stages.build_facts(spark, data_dir, f"{output_dir}/facts")
    return reports.union_reports(
        stages.run_reports(spark, f"{output_dir}/facts", f"{output_dir}/reports")
    )


def reports_from_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the facts to a database, and write the four reports using it as the only source.

    Returns the reports' long-format union. Uses an embedded database if ``database`` is not given.
    """
    with resolve_database(spark, database) as target_db:
        facts.publish_facts(
            build_scratch_facts(spark, data_dir, *FACT_TABLES), target_db
        )
        snapshot = stages.run_reports_from_database(
            target_db, create_scratch_folder(spark, "reports")
        )
    return reports.union_reports(snapshot, facts=snapshot)


def rep_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report 1: each rep's yearly total, with rows numbered by year and descending total."""
    report_df = reports.rep_sales_by_year(_build_fact_table(spark, data_dir, REP_FACTS))
    return cast_decimals_to_double(
        number_rows(report_df, "row_no", reports.rep_sales_sort_order())
    )


def top_reps_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five reps by total sales for each year."""
    report_df = reports.rep_sales_by_year(_build_fact_table(spark, data_dir, REP_FACTS))
    return cast_decimals_to_double(reports.top_reps(report_df))


def product_sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report 2: sales amount by product and quarter."""
    return cast_decimals_to_double(
        reports.product_sales_by_quarter(
            _build_fact_table(spark, data_dir, PRODUCT_FACTS)
        )
    )


def product_units_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report 3: units sold by product and territory."""
    return reports.product_units_by_region(
        _build_fact_table(spark, data_dir, PRODUCT_FACTS)
    )


def rep_average_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report 4: each rep's yearly total and quarterly average, numbered by name and year."""
    report_df = reports.rep_average_by_year(
        _build_fact_table(spark, data_dir, REP_FACTS)
    )
    return cast_decimals_to_double(
        number_rows(report_df, "row_no", reports.REP_AVERAGE.key)
    )


def series_rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart series and tooltips for report 1."""
    report_df = reports.rep_sales_by_year(
        facts.rep_facts(Dataset(spark, data_dir).warehouse)
    )
    return cast_decimals_to_double(charts.rep_ranking_bars(report_df))


def series_product_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart series for report 2."""
    warehouse = Dataset(spark, data_dir).warehouse
    report_df = reports.product_sales_by_quarter(facts.product_facts(warehouse))
    return cast_decimals_to_double(charts.product_quarter_lines(report_df))


def series_product_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart series for report 3."""
    warehouse = Dataset(spark, data_dir).warehouse
    report_df = reports.product_units_by_region(facts.product_facts(warehouse))
    return charts.product_region_lines(report_df)


def series_rep_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart series for report 4."""
    report_df = reports.rep_average_by_year(
        facts.rep_facts(Dataset(spark, data_dir).warehouse)
    )
    return charts.rep_average_lines(report_df)


def export_reports_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports 1 and 2 partitioned by year, and return an index of the exported years."""
    warehouse = Dataset(spark, data_dir).warehouse
    store = create_scratch_store(spark)
    reports.export_by_year(
        facts.rep_facts(warehouse), facts.product_facts(warehouse), store
    )
    return reports.build_export_index(store.snapshot())
