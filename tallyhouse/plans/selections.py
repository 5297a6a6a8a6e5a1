"""Common sales filters shared by the analyses."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    return filter_not_null(sales, "sale_date")


def filter_orders(sales: DataFrame) -> DataFrame:
    """Keep sales with a customer, product, date and positive quantity, which excludes returns."""
    return filter_not_null(sales, "customer_id", "product_id", "sale_date").filter(
        F.col("quantity") > 0
    )


def semi_join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` exists in ``dimension``."""
    return lookup(df, dimension.select(key), key, "left_semi")
