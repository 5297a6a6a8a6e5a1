"""Calendar period expressions. Sales with a null date map to year 0 and quarter ``Unknown``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_YEAR = 0
UNKNOWN_QUARTER = "Unknown"

_MICROSECONDS_PER_DAY = 86_400_000_000


def sale_year(date_col: Column | str = "sale_date") -> Column:
    return F.coalesce(F.year(date_col), F.lit(UNKNOWN_YEAR)).alias("sale_year")


def sale_month(date_col: Column | str = "sale_date") -> Column:
    """Return the zero-padded two-digit month, or null if the date is null."""
    return F.lpad(F.month(date_col).cast("string"), 2, "0").alias("sale_month")


def quarter_label(quarter_number: Column) -> Column:
    """Format quarters 1 to 4 as ``Q1`` to ``Q4``, and null as ``Unknown``."""
    label = F.concat(F.lit("Q"), quarter_number.cast("string"))
    return F.coalesce(label, F.lit(UNKNOWN_QUARTER)).alias("quarter")


def sale_quarter(date_col: Column | str = "sale_date") -> Column:
    return quarter_label(F.quarter(date_col))


def quarter_index(date_col: Column | str = "sale_date") -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return (F.year(date_col) * 4 + F.quarter(date_col) - 1).alias("quarter_index")


def fact_quarter_index() -> Column:
    """Compute the quarter index of a dated fact row from its ``sale_year`` and ``quarter``."""
    quarter_number = F.substring("quarter", 2, 1).try_cast("int")
    return (F.col("sale_year") * 4 + quarter_number - 1).alias("quarter_index")


def year_and_quarter(index: Column) -> tuple[Column, Column]:
    """Convert a quarter index back to ``sale_year`` and ``quarter`` columns."""
    return F.floor(index / 4).cast("int").alias("sale_year"), quarter_label(
        index % 4 + 1
    )


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(moment) / _MICROSECONDS_PER_DAY).cast("int")
    )
