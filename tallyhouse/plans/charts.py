"""Datasets for the report charts. Line series include only points that have sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.labels import rep_tooltip
from tallyhouse.operators.ordering import number_rows


def with_year_position(years: DataFrame) -> DataFrame:
    """Add ``year_position`` to a table with one row per ``sale_year``."""
    other_columns = [name for name in years.columns if name != "sale_year"]
    sorted_years = F.sort_array(F.collect_list(F.struct("sale_year", *other_columns)))
    aggregated = years.agg(sorted_years.alias("years"))
    return aggregated.select(F.posexplode("years").alias("index", "year")).select(
        "year.*", (F.col("index") + 1).cast("bigint").alias("year_position")
    )


def rep_ranking_bars(rep_sales: DataFrame) -> DataFrame:
    """Return one bar and tooltip per rep and year, positioned by ascending total sales."""
    bars = number_rows(
        rep_sales, "position", ["total_sales", "rep_name"], within=["sale_year"]
    )
    label = rep_tooltip("rep_name", F.col("total_sales"))
    return bars.select(
        "sale_year", "position", "rep_name", "total_sales", label.alias("label")
    )


def product_quarter_lines(product_sales: DataFrame) -> DataFrame:
    """Return a series of quarterly sales for each product and year."""
    position = _position_on_line(["sale_year", "product_name"], "quarter")
    return product_sales.select(
        "sale_year", "product_name", position, "quarter", "total_sold"
    )


def product_region_lines(product_units: DataFrame) -> DataFrame:
    """Return a series of units sold by territory for each product, unknown territory first."""
    position = _position_on_line(["product_name"], "territory")
    return product_units.select(
        "product_name", position, "territory", "total_units_sold"
    )


def rep_average_lines(rep_average: DataFrame) -> DataFrame:
    """Return a series of average sales by year for each rep."""
    position = _position_on_line(["rep_name"], "sale_year")
    return rep_average.select("rep_name", position, "sale_year", "average_sales")


def _position_on_line(series_columns: list[str], axis_column: str) -> Column:
    """Number each series' points. Window partitions are small: at most one row per axis value."""
    position = F.row_number().over(
        Window.partitionBy(*series_columns).orderBy(axis_column)
    )
    return position.cast("bigint").alias("position")
