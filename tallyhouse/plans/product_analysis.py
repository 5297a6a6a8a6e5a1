"""Product analytics: subtotals, growth, regional and trailing demand, bundles and reach."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero, safe_divide, sum_columns
from tallyhouse.functions.periods import (
    UNKNOWN_QUARTER,
    fact_quarter_index,
    sale_quarter,
    sale_year,
    year_and_quarter,
)
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.ordering import get_top_n_rows
from tallyhouse.operators.timelines import trailing_distinct_changes
from tallyhouse.plans import reports
from tallyhouse.plans.selections import (
    filter_dated_sales,
    semi_join_dimension,
    filter_orders,
    filter_not_null,
)
from tallyhouse.scratch import materialize
from tallyhouse.tables import Warehouse

_TIME_LEVELS = (["sale_year", "quarter"], ["sale_year"], [])

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def _time_level() -> Column:
    level = F.when(F.grouping("quarter") == 0, "quarter").when(
        F.grouping("sale_year") == 0, "year"
    )
    return level.otherwise("all").alias("time_level")


def sales_cube(product_facts: DataFrame) -> DataFrame:
    """Compute quarterly, yearly and all-time subtotals, with and without territory and product.

    The grouping flags distinguish a rolled-up column from a null territory or product name.
    """
    dimension_cols = ["sale_year", "quarter", "territory", "product_name"]
    grouping_sets = [
        time_cols + territory_cols + product_cols
        for time_cols, territory_cols, product_cols in itertools.product(
            _TIME_LEVELS, (["territory"], []), (["product_name"], [])
        )
    ]
    cube = product_facts.groupingSets(grouping_sets, *dimension_cols).agg(
        _time_level(),
        (F.grouping("territory") == 0).alias("by_territory"),
        (F.grouping("product_name") == 0).alias("by_product"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("total_amount_sold").alias("total_amount"),
        F.sum("total_units_sold_per_region").alias("total_units"),
    )
    return cube.select(
        "time_level",
        "by_territory",
        "by_product",
        *dimension_cols,
        "sale_count",
        "total_amount",
        "total_units",
    )


def quarterly_growth(product_facts: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year revenue growth per product.

    Gaps between a product's first and last quarter with sales are filled with 0. Growth is null
    when the baseline is not positive.
    """
    index = F.col("quarter_index")
    product_window = Window.partitionBy("product_name").orderBy(index)
    totals = (
        product_facts.filter(F.col("quarter") != UNKNOWN_QUARTER)
        .groupBy("product_name", fact_quarter_index())
        .agg(F.sum("total_amount_sold").alias("total_sold"))
        .withColumn(
            "empty_after", coalesce_zero(F.lead(index).over(product_window) - index - 1)
        )
    )
    gap_filled = totals.select(
        "*", F.explode(F.sequence(F.lit(0), "empty_after")).alias("step")
    ).select(
        "product_name",
        (index + F.col("step")).alias("quarter_index"),
        F.when(F.col("step") == 0, F.col("total_sold"))
        .otherwise(0)
        .alias("total_sold"),
    )

    def growth_rate(lag_quarters: int) -> Column:
        baseline = F.lag("total_sold", lag_quarters).over(product_window)
        return F.when(
            baseline > 0, safe_divide(F.col("total_sold") - baseline, baseline)
        )

    return gap_filled.select(
        "product_name",
        *year_and_quarter(index),
        "total_sold",
        growth_rate(1).alias("quarter_growth"),
        growth_rate(4).alias("year_growth"),
    )


def revenue_bridge(product_facts: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year revenue change into volume and price effects.

    ``volume_effect`` is the change in units times the prior year's average price, and
    ``price_effect`` is the remainder. Both years must have positive net units.
    """
    yearly_totals = (
        product_facts.filter(F.col("quarter") != UNKNOWN_QUARTER)
        .groupBy("product_id", "product_name", "sale_year")
        .agg(
            F.sum("total_amount_sold").alias("total_amount"),
            F.sum("total_units_sold_per_region").alias("total_units"),
        )
        .filter(F.col("total_units") > 0)
    )
    prior_year_window = (
        Window.partitionBy("product_id").orderBy("sale_year").rangeBetween(-1, -1)
    )
    prior_amount, prior_units = (
        F.max(name).over(prior_year_window) for name in ("total_amount", "total_units")
    )
    amount_change = F.col("total_amount") - prior_amount
    volume_effect = (F.col("total_units") - prior_units) * safe_divide(
        prior_amount, prior_units
    )
    bridge = yearly_totals.withColumns(
        {
            "amount_change": amount_change,
            "volume_effect": volume_effect,
            "price_effect": amount_change - volume_effect,
        }
    )
    return filter_not_null(bridge, "amount_change")


def regional_favourites(product_facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by units sold in each territory.

    ``demand_index`` is the product's territory share divided by its overall share. Products
    without positive net units in a territory have those units excluded from both shares.
    """
    units = reports.product_units_by_region(product_facts)
    units = units.withColumnRenamed("total_units_sold", "total_units")
    units = materialize(units.filter(F.col("total_units") > 0))
    total = F.sum("total_units")
    # These window partitions are bounded by the number of products and territories.
    territory_share = safe_divide(
        "total_units", total.over(Window.partitionBy("territory"))
    )
    overall_share = safe_divide(
        total.over(Window.partitionBy("product_name")), units.agg(total).scalar()
    )
    shares = units.withColumns(
        {
            "territory_share": territory_share,
            "demand_index": territory_share / overall_share,
        }
    )
    top_products = get_top_n_rows(
        shares,
        top_n,
        "units_rank",
        [F.desc("total_units"), "product_name"],
        within=["territory"],
    )
    return top_products.select(
        "territory",
        "units_rank",
        "product_name",
        "total_units",
        "territory_share",
        "demand_index",
    )


def trailing_demand(warehouse: Warehouse, window_days: int = 28) -> DataFrame:
    """Compute trailing-window units and exact distinct customers per product and sale date."""
    sales = filter_dated_sales(warehouse.sales).select(
        "product_id", "customer_id", "sale_date", "quantity"
    )
    sales = semi_join_dimension(sales, warehouse.products, "product_id")
    daily_units = sales.groupBy("product_id", "sale_date").agg(
        F.sum("quantity").alias("day_units")
    )
    customer_deltas = trailing_distinct_changes(
        sales, "product_id", "sale_date", "customer_id", window_days
    )
    date_window = Window.partitionBy("product_id").orderBy(F.unix_date("sale_date"))
    timeline = daily_units.unionByName(
        customer_deltas, allowMissingColumns=True
    ).select(
        "product_id",
        "sale_date",
        "day_units",
        F.sum("day_units")
        .over(date_window.rangeBetween(1 - window_days, 0))
        .alias("trailing_units"),
        coalesce_zero(F.sum("change").over(date_window)).alias("trailing_customers"),
    )
    return timeline.filter(F.col("day_units").isNotNull())


def frequent_bundles(
    sales: DataFrame, min_support: float = 0.002, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    A basket is the set of products one customer ordered on one day, so the catalog bounds its size.
    """
    baskets = filter_orders(sales).groupBy("customer_id", "sale_date")
    baskets = materialize(
        baskets.agg(F.collect_set("product_id").alias("items")).select("items")
    )
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    has_multiple_items = F.size("items") > 1
    bundles = find_frequent_itemsets(
        baskets.filter(has_multiple_items), min_count
    ).filter(has_multiple_items)
    return bundles.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("count").alias("basket_count"),
        safe_divide("count", F.lit(total_baskets)).alias("support"),
    )


def customer_reach(sales: DataFrame) -> DataFrame:
    """Estimate each product's distinct customers per quarter, per year and over all time.

    HyperLogLog sketches are built once per quarter and merged for the longer periods.
    """
    quarterly_sketches = (
        filter_not_null(sales, "product_id", "customer_id", "sale_date")
        .groupBy("product_id", sale_year(), sale_quarter())
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("buyers"),
        )
    )
    grouping_sets = [["product_id", *time_cols] for time_cols in _TIME_LEVELS]
    reach = quarterly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        _time_level(),
        *sum_columns("sale_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )
    return reach.select(
        "product_id",
        "time_level",
        "sale_year",
        "quarter",
        "sale_count",
        "approx_customers",
    )
