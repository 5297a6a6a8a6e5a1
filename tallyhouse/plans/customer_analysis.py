"""Customer analytics: revenue concentration, cohort retention, reorder intervals and returns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, sum_columns
from tallyhouse.functions.periods import quarter_index, year_and_quarter
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows, with_running_totals
from tallyhouse.operators.statistics import estimate_frequent_keys
from tallyhouse.operators.timelines import as_of_join
from tallyhouse.plans.selections import (
    filter_dated_sales,
    filter_orders,
    filter_not_null,
)
from tallyhouse.scratch import materialize
from tallyhouse.tables import Warehouse


def revenue_concentration(warehouse: Warehouse) -> DataFrame:
    """Rank customers with positive revenue overall and by country, adding the cumulative share."""
    revenue = warehouse.sales.groupBy("customer_id").agg(*sum_columns("total_amount"))
    revenue = revenue.filter(F.col("total_amount") > 0)
    countries = warehouse.customers.select("customer_id", "country")
    revenue = materialize(countries.join(revenue, "customer_id"))
    rank_order = [F.desc("total_amount"), "customer_id"]
    ranked = number_rows(revenue, "country_rank", rank_order, within=["country"])
    ranked = with_running_totals(
        ranked,
        {"overall_rank": F.lit(1), "amount_so_far": F.col("total_amount")},
        rank_order,
    )
    share = safe_divide("amount_so_far", revenue.agg(F.sum("total_amount")).scalar())
    rank_columns = ["overall_rank", "country_rank"]
    return ranked.select(
        *revenue.columns, *rank_columns, share.alias("cumulative_share")
    )


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by first purchase quarter."""
    sales = filter_dated_sales(warehouse.sales)
    activity = sales.groupBy("customer_id", quarter_index()).agg(
        *sum_columns("total_amount")
    )
    activity = activity.join(warehouse.customers, "customer_id", "left_semi")
    first_quarter = F.min("quarter_index").over(Window.partitionBy("customer_id"))
    cohorts = (
        activity.withColumn("cohort", first_quarter)
        .groupBy(
            "cohort", (F.col("quarter_index") - F.col("cohort")).alias("quarters_since")
        )
        .agg(F.count("*").alias("active_customers"), *sum_columns("total_amount"))
    )
    size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("quarters_since")
    )
    year, quarter = year_and_quarter(F.col("cohort"))
    return cohorts.select(
        year.alias("cohort_year"),
        quarter.alias("cohort_quarter"),
        "quarters_since",
        "active_customers",
        size.alias("cohort_size"),
        safe_divide("active_customers", size).alias("retention"),
        "total_amount",
    )


def reorder_gaps(sales: DataFrame) -> DataFrame:
    """Compute the median and maximum days between order dates for each customer and product."""
    # The set size is bounded by the number of calendar days, regardless of sales volume.
    dates = F.sort_array(F.collect_set("sale_date"))
    accounts = (
        filter_orders(sales)
        .groupBy("customer_id", "product_id")
        .agg(dates.alias("days"))
    )
    n_gaps = F.size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, n_gaps), F.slice("days", 1, n_gaps), F.datediff
    )
    reordered = accounts.filter(n_gaps > 0).withColumn("gaps", F.sort_array(gaps))
    lower, upper = (
        F.get("gaps", F.floor(n / 2).cast("int")) for n in (n_gaps - 1, n_gaps)
    )
    return reordered.select(
        "customer_id",
        "product_id",
        F.size("days").cast("bigint").alias("order_days"),
        F.array_max("days").alias("last_order_date"),
        ((lower + upper) / 2).alias("median_gap"),
        F.array_max("gaps").alias("longest_gap"),
    )


def traced_returns(sales: DataFrame) -> DataFrame:
    """Match daily returns per customer and product to the latest order on or before that date.

    All returns are included. The status is ``untraceable`` if the customer, product or date is
    null, ``no_order`` if no order matches, ``exceeds_order`` if ``returned_since_order`` exceeds
    the units ordered on the matched date, and ``covered`` otherwise.
    """
    join_keys = ["customer_id", "product_id"]
    all_returns = materialize(
        sales.filter(F.col("quantity") < 0)
        .groupBy(*join_keys, "sale_date")
        .agg(
            (-F.sum("quantity")).alias("returned_units"),
            (-F.sum("total_amount")).alias("refunded_amount"),
        )
    )
    is_untraceable = (
        F.isnull("customer_id") | F.isnull("product_id") | F.isnull("sale_date")
    )
    traceable_returns = all_returns.filter(~is_untraceable)
    all_orders = filter_orders(sales).select(*join_keys, "sale_date", "quantity")
    # Few customer-product pairs have returns, so semi-join first to sort only their orders.
    daily_orders = (
        lookup(
            all_orders,
            traceable_returns.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, "sale_date")
        .agg(F.sum("quantity").alias("ordered_units"))
    )
    order_window = Window.partitionBy(*join_keys, "state_day").orderBy("sale_date")
    cumulative_returns = F.when(
        F.isnotnull("state_day"), F.sum("returned_units").over(order_window)
    )
    status = (
        F.when(is_untraceable, "untraceable")
        .when(F.isnull("state_day"), "no_order")
        .when(F.col("returned_since_order") > F.col("ordered_units"), "exceeds_order")
        .otherwise("covered")
    )
    return (
        as_of_join(traceable_returns, daily_orders, join_keys, "sale_date")
        .withColumn("returned_since_order", cumulative_returns)
        .unionByName(all_returns.filter(is_untraceable), allowMissingColumns=True)
        .withColumn("status", status)
        .withColumnsRenamed({"sale_date": "return_date", "state_day": "order_date"})
    )


def heavy_accounts(
    sales: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find heavy hitters: customer-product pairs with at least ``min_share`` of all transactions.

    Counts are underestimated by at most ``max_error`` times the transaction count. Pairs less
    than ``max_error`` below ``min_share`` may be included as false positives.
    """
    key_columns = ["customer_id", "product_id"]
    sales = filter_not_null(sales, *key_columns)
    total_count = sales.count()
    estimates = estimate_frequent_keys(
        sales, key_columns, counters=math.ceil(1 / max_error)
    )
    return estimates.filter(
        F.col("estimate") > (min_share - max_error) * total_count
    ).select(
        *key_columns,
        F.col("estimate").alias("approx_sales"),
        F.lit(total_count).cast("bigint").alias("all_sales"),
    )
