"""Analytical queries on products, reps, territories and customers beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    customer_analysis,
    product_analysis,
    rep_analysis,
    rep_changes,
)
from tallyhouse.plans.facts import product_facts, rep_facts
from tallyhouse.queries.support import cast_decimals_to_double
from tallyhouse.sources.dataset import Dataset


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals of the product facts by time, territory and product for drill-down."""
    facts = product_facts(Dataset(spark, data_dir).warehouse)
    return cast_decimals_to_double(product_analysis.sales_cube(facts))


def product_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth per product."""
    facts = product_facts(Dataset(spark, data_dir).warehouse)
    return cast_decimals_to_double(product_analysis.quarterly_growth(facts))


def product_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's yearly revenue growth into volume and price effects."""
    facts = product_facts(Dataset(spark, data_dir).warehouse)
    return cast_decimals_to_double(product_analysis.revenue_bridge(facts))


def top_products_per_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's ten best-selling products with their regional sales lift."""
    return product_analysis.regional_favourites(
        product_facts(Dataset(spark, data_dir).warehouse)
    )


def product_trailing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 28-day units and buyers for each product and sale date."""
    return product_analysis.trailing_demand(Dataset(spark, data_dir).warehouse)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products ordered by the same customer on the same day."""
    return product_analysis.frequent_bundles(Dataset(spark, data_dir).sales)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product by quarter, by year and overall."""
    return product_analysis.customer_reach(Dataset(spark, data_dir).sales)


def rep_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's yearly rank, previous rank and consecutive years in the top five."""
    return cast_decimals_to_double(
        rep_analysis.compute_rank_changes(rep_facts(Dataset(spark, data_dir).warehouse))
    )


def rep_commission_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commission earned per rep and quarter."""
    return cast_decimals_to_double(
        rep_analysis.compute_commissions(Dataset(spark, data_dir).warehouse)
    )


def rep_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's year-to-date sales with the same period of the prior year."""
    return cast_decimals_to_double(
        rep_analysis.compute_ytd_sales(Dataset(spark, data_dir).warehouse)
    )


def rep_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line to each rep's quarterly sales."""
    return rep_analysis.fit_sales_trends(Dataset(spark, data_dir).warehouse)


def rep_account_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams of reps connected by shared customers, which new territories should not split."""
    return rep_analysis.find_account_teams(Dataset(spark, data_dir).warehouse)


def territory_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by rep territory, customer country and year."""
    return cast_decimals_to_double(
        rep_analysis.aggregate_sales_by_territory_and_country(
            Dataset(spark, data_dir).warehouse
        )
    )


def sales_by_territory_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed sales by the rep's territory as of the sale date and current territory."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        rep_changes.compute_territory_revenue_shifts(
            dataset.txn_records, dataset.rep_records
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper quantiles of sale amounts per territory and year."""
    return rep_analysis.estimate_amount_quantiles(Dataset(spark, data_dir).warehouse)


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and compute the cumulative revenue share at each rank."""
    return cast_decimals_to_double(
        customer_analysis.revenue_concentration(Dataset(spark, data_dir).warehouse)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly customer retention for cohorts defined by first purchase quarter."""
    return cast_decimals_to_double(
        customer_analysis.cohort_retention(Dataset(spark, data_dir).warehouse)
    )


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder intervals in days per customer and product."""
    return customer_analysis.reorder_gaps(Dataset(spark, data_dir).sales)


def trace_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest order to find refunds not covered by an order."""
    return cast_decimals_to_double(
        customer_analysis.traced_returns(Dataset(spark, data_dir).sales)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer-product pairs, with approximate transaction counts."""
    return customer_analysis.heavy_accounts(Dataset(spark, data_dir).sales)
