"""Arithmetic column expressions shared by the aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.tables import MONEY


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if the denominator is 0.

    Decimal division would limit the result to a few decimal places.
    """
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def unit_price() -> Column:
    """Return a sale's unit price, rounded to cents (half away from zero)."""
    return F.try_divide("total_amount", "quantity").cast(MONEY).alias("unit_price")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, e.g. for a sum over no rows. A column passed by name keeps its name."""
    filled = F.coalesce(value, F.lit(0))
    return filled.alias(value) if isinstance(value, str) else filled


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, as_column(value))))
