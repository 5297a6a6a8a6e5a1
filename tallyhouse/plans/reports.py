"""Stage three: build the four standard reports from the fact tables only."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import product_chart_title, rep_chart_title
from tallyhouse.functions.measures import coalesce_zero, safe_divide
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ordering import get_top_n_rows
from tallyhouse.plans.charts import with_year_position
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.tables import MONEY_SUM, PRODUCT_FACTS, REP_FACTS, Table

TOP_REP_COUNT = 5

REP_SALES = Table(
    "rep_sales",
    {"rep_name": "string", "total_sales": MONEY_SUM, "sale_year": "int"},
    key=("rep_name", "sale_year"),
)
TOP_REPS = Table(
    "top_reps",
    {
        "sale_year": "int",
        "sales_rank": "bigint",
        "rep_name": "string",
        "total_sales": MONEY_SUM,
    },
    key=("sale_year", "sales_rank"),
)
PRODUCT_SALES = Table(
    "product_sales",
    {
        "product_name": "string",
        "sale_year": "int",
        "quarter": "string",
        "total_sold": MONEY_SUM,
    },
    key=("product_name", "sale_year", "quarter"),
)
PRODUCT_UNITS = Table(
    "product_units",
    {"product_name": "string", "territory": "string", "total_units_sold": "bigint"},
    key=("product_name", "territory"),
)
REP_AVERAGE = Table(
    "rep_average",
    {
        "rep_name": "string",
        "sale_year": "int",
        "total_sales": MONEY_SUM,
        "number_of_sales": "bigint",
        "average_sales": "double",
    },
    key=("rep_name", "sale_year"),
)

YEARLY_REP_SALES = replace(REP_SALES, name="yearly_rep_sales", partition="sale_year")
YEARLY_PRODUCT_SALES = replace(
    PRODUCT_SALES, name="yearly_product_sales", partition="sale_year"
)


def rep_sales_by_year(rep_facts: DataFrame) -> DataFrame:
    """Build report one: total sales per rep name and year."""
    totals = rep_facts.groupBy(*REP_SALES.key).agg(
        F.sum("total_amount_sold").alias("total_sales")
    )
    return REP_SALES.conform(totals)


def rep_sales_sort_order(*, best_first: bool = True) -> list[Column]:
    """Return the rep sales sort order: each year's top reps first (report) or last (chart)."""
    sales_order = F.desc("total_sales") if best_first else F.asc("total_sales")
    return [F.asc("sale_year"), sales_order, F.asc("rep_name")]


def top_reps(rep_sales: DataFrame, top_n: int = TOP_REP_COUNT) -> DataFrame:
    """Return each year's ``top_n`` reps by total sales, breaking ties by ascending name."""
    ranked = get_top_n_rows(
        rep_sales, top_n, "sales_rank", rep_sales_sort_order()[1:], within=["sale_year"]
    )
    return TOP_REPS.conform(ranked)


def product_sales_by_quarter(product_facts: DataFrame) -> DataFrame:
    """Build report two: total sales per product name and quarter, across all territories."""
    amount = F.sum("total_amount_sold").alias("total_sold")
    return product_facts.groupBy(*PRODUCT_SALES.key).agg(amount)


def product_units_by_region(product_facts: DataFrame) -> DataFrame:
    """Build report three: all-time units sold per product name and territory."""
    units = F.sum("total_units_sold_per_region").alias("total_units_sold")
    return product_facts.groupBy(*PRODUCT_UNITS.key).agg(units)


def rep_average_by_year(rep_facts: DataFrame) -> DataFrame:
    """Build report four: each rep's yearly total and average per active quarter.

    ``number_of_sales`` counts quarters with sales, not transactions.
    """
    totals = rep_facts.groupBy(*REP_AVERAGE.key).agg(
        F.sum("total_amount_sold").alias("total_sales"),
        F.count("*").alias("number_of_sales"),
    )
    return totals.withColumn(
        "average_sales", safe_divide("total_sales", "number_of_sales")
    )


def build_standard_reports(facts: Snapshot) -> dict[Table, DataFrame]:
    """Build the four standard reports and the top reps ranking, keyed by output table."""
    rep_facts = facts.read(REP_FACTS)
    product_facts = facts.read(PRODUCT_FACTS)
    return {
        REP_SALES: rep_sales_by_year(rep_facts).orderBy(rep_sales_sort_order()),
        TOP_REPS: top_reps(rep_sales_by_year(rep_facts)),
        PRODUCT_SALES: product_sales_by_quarter(product_facts),
        PRODUCT_UNITS: product_units_by_region(product_facts),
        REP_AVERAGE: rep_average_by_year(rep_facts).orderBy(*REP_AVERAGE.key),
    }


def union_reports(reports: Snapshot, facts: Snapshot | None = None) -> DataFrame:
    """Union the four stored reports in long format, filling missing columns with null.

    If ``facts`` is given, ``fact_rows`` holds the number of fact rows aggregated into each row.
    """

    def to_long_format(table: Table, measure_col: str, fact_table: Table) -> DataFrame:
        value = F.col(measure_col).cast("double").alias("measure")
        df = reports.read(table).select(
            F.lit(table.name).alias("report"), *table.key, value
        )
        if facts:
            fact_counts = (
                facts.read(fact_table)
                .groupBy(*table.key)
                .agg(F.count("*").alias("fact_rows"))
            )
            df = join_null_safe(df, fact_counts, table.key, "left")
        return df.withColumnRenamed(table.key[0], "subject")

    long_reports = (
        to_long_format(REP_SALES, "total_sales", REP_FACTS),
        to_long_format(PRODUCT_SALES, "total_sold", PRODUCT_FACTS),
        to_long_format(PRODUCT_UNITS, "total_units_sold", PRODUCT_FACTS),
        to_long_format(REP_AVERAGE, "average_sales", REP_FACTS),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), long_reports
    )
    key_cols = ["report", "subject", "sale_year", "quarter", "territory"]
    return combined.select(*key_cols, *combined.drop(*key_cols).columns)


def export_by_year(
    rep_facts: DataFrame, product_facts: DataFrame, store: Store
) -> None:
    """Publish the rep sales and product sales reports, partitioned by year."""
    store.publish(
        {
            YEARLY_REP_SALES: rep_sales_by_year(rep_facts),
            YEARLY_PRODUCT_SALES: product_sales_by_quarter(product_facts),
        }
    )


def filter_by_year(report: DataFrame, year: int | None) -> DataFrame:
    """Filter a report to one year. Partition pruning applies if it is partitioned by year."""
    return report.filter(F.col("sale_year") == F.lit(year))


def build_export_index(exports: Snapshot) -> DataFrame:
    """List the exported years with their position and each output's row count and chart title."""

    def count_by_year(table: Table, count_col: str) -> DataFrame:
        return (
            exports.read(table).groupBy("sale_year").agg(F.count("*").alias(count_col))
        )

    years = with_year_position(count_by_year(YEARLY_REP_SALES, "rep_rows"))
    return years.join(
        count_by_year(YEARLY_PRODUCT_SALES, "product_rows"), "sale_year", "left"
    ).select(
        "sale_year",
        "year_position",
        "rep_rows",
        coalesce_zero("product_rows"),
        rep_chart_title().alias("rep_title"),
        product_chart_title().alias("product_title"),
    )
