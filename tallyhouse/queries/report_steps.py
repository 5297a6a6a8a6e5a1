"""Individual warehouse-to-report steps, each runnable on its own to trace a reported value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import labels, periods
from tallyhouse.functions.measures import safe_divide, sum_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import charts, facts, quality, reports
from tallyhouse.queries.support import (
    resolve_database,
    create_scratch_store,
    build_scratch_facts,
    cast_decimals_to_double,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.tables import FACT_TABLES, PRODUCT_FACTS, REP_FACTS


def _aggregate_sales_by_period(
    spark: SparkSession, data_dir: str, period: Column
) -> DataFrame:
    grouped_sales = Dataset(spark, data_dir).sales.groupBy(period)
    return cast_decimals_to_double(
        grouped_sales.agg(
            F.count("*").alias("sale_count"), *sum_columns("total_amount")
        )
    )


def _compute_rep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.rep_facts(Dataset(spark, data_dir).warehouse)


def sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month across all years; undated sales have a null month."""
    return _aggregate_sales_by_period(spark, data_dir, periods.sale_month())


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by quarter across all years; undated sales are labeled ``Unknown``."""
    return _aggregate_sales_by_period(spark, data_dir, periods.sale_quarter())


def sale_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year; undated sales are assigned to year 0."""
    return _aggregate_sales_by_period(spark, data_dir, periods.sale_year())


def rep_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's name as it appears in the fact tables and reports."""
    return Dataset(spark, data_dir).reps.select("rep_id", labels.rep_name())


def join_reps_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the rep facts: sales with a matching rep, plus the rep's name."""
    dataset = Dataset(spark, data_dir)
    sales_df = dataset.sales.select("sale_id", "rep_id", "sale_date", "total_amount")
    joined_df = facts.join_reps(sales_df, dataset.reps, labels.rep_name())
    return cast_decimals_to_double(joined_df.select(*sales_df.columns, "rep_name"))


def join_products_sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the product facts: sales with a matching product and rep."""
    dataset = Dataset(spark, data_dir)
    sales_df = dataset.sales.drop("txn_id", "customer_id")
    joined_df = facts.join_products(
        facts.join_reps(sales_df, dataset.reps, "territory"), dataset.products
    )
    return cast_decimals_to_double(
        joined_df.select(*sales_df.columns, "product_name", "territory")
    )


def product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product facts, including sale counts, without writing them."""
    return cast_decimals_to_double(
        facts.product_facts(Dataset(spark, data_dir).warehouse)
    )


def rep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rep facts, including sale counts, without writing them."""
    return cast_decimals_to_double(_compute_rep_facts(spark, data_dir))


def build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write both fact tables together, and return their row counts."""
    return quality.count_table_rows(
        build_scratch_facts(spark, data_dir, *FACT_TABLES), FACT_TABLES
    )


def reset_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and then truncate the fact tables, and return their row counts before and after."""
    store = create_scratch_store(spark)
    facts.build_facts(Dataset(spark, data_dir).warehouse, store)
    before_snapshot = store.snapshot()
    store.reset(*FACT_TABLES)
    return quality.compare_row_counts(before_snapshot, store.snapshot(), FACT_TABLES)


def publish_facts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish both fact tables to a database, and read the rep facts back from it."""
    with resolve_database(spark, database) as target_db:
        facts.publish_facts(
            build_scratch_facts(spark, data_dir, *FACT_TABLES), target_db
        )
        return cast_decimals_to_double(materialize(target_db.read(REP_FACTS)))


def scan_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the product facts, and push the sum by product and year down to the database."""
    with resolve_database(spark, database) as source_db:
        snapshot = build_scratch_facts(spark, data_dir, PRODUCT_FACTS)
        source_db.publish_with_key(PRODUCT_FACTS, snapshot.read(PRODUCT_FACTS))
        product_col, year_col, amount_col = map(
            source_db.quote, ("product_id", "sale_year", "total_amount_sold")
        )
        totals_df = source_db.query(
            f"SELECT {product_col}, {year_col}, SUM({amount_col}) AS {amount_col}"
            f" FROM product_facts GROUP BY {product_col}, {year_col}"
        )
        return cast_decimals_to_double(materialize(totals_df))


def ratio_of_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount per active quarter (as in report 4) and per sale, by rep and year."""
    total_amount = F.sum("total_amount_sold")
    return (
        _compute_rep_facts(spark, data_dir)
        .groupBy("rep_name", "sale_year")
        .agg(
            safe_divide(total_amount, F.count("*")).alias("per_quarter"),
            safe_divide(total_amount, F.sum("sale_count")).alias("per_sale"),
        )
    )


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years covered by the reports."""
    return _compute_rep_facts(spark, data_dir).select("sale_year").distinct()


def filter_year(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return report 1 for ``year`` (default: the latest), reading only that year's partition."""
    rep_facts_df = build_scratch_facts(spark, data_dir, REP_FACTS).read(REP_FACTS)
    if year is None:
        year = rep_facts_df.agg(F.max("sale_year")).first()[0]
    return cast_decimals_to_double(
        reports.filter_by_year(reports.rep_sales_by_year(rep_facts_df), year)
    )


def sort_year_sales(
    spark: SparkSession, data_dir: str, best_first: bool = True
) -> DataFrame:
    """Sort report 1 for display by year, then by total sales (descending if ``best_first``)."""
    report_df = reports.rep_sales_by_year(_compute_rep_facts(spark, data_dir))
    return cast_decimals_to_double(
        report_df.orderBy(reports.rep_sales_sort_order(best_first=best_first))
    )


def sort_rep_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort report 4 for display by rep, then by year."""
    report_df = reports.rep_average_by_year(_compute_rep_facts(spark, data_dir))
    return cast_decimals_to_double(report_df.orderBy(*reports.REP_AVERAGE.key))


def category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each year's chart in report 1, and of each rep within that chart."""
    report_df = materialize(
        reports.rep_sales_by_year(_compute_rep_facts(spark, data_dir))
    )
    years_df = materialize(
        charts.with_year_position(report_df.select("sale_year").distinct())
    )
    bars_df = charts.rep_ranking_bars(report_df).select(
        "sale_year", "rep_name", "position"
    )
    positions_df = lookup(bars_df, years_df, "sale_year")
    return positions_df.select("sale_year", "year_position", "rep_name", "position")


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart title, tooltip and dollar label for each row of report 1."""
    total_sales = F.col("total_sales")
    return reports.rep_sales_by_year(_compute_rep_facts(spark, data_dir)).select(
        "sale_year",
        "rep_name",
        labels.rep_chart_title().alias("title"),
        labels.rep_tooltip("rep_name", total_sales).alias("tooltip"),
        labels.dollars(total_sales).alias("amount_label"),
    )
