"""Sales rep and territory analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero, safe_divide, sum_columns
from tallyhouse.functions.periods import UNKNOWN_QUARTER, quarter_index, sale_year
from tallyhouse.operators.components import with_connected_component
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans import reports
from tallyhouse.plans.facts import rep_quarter_totals, join_totals_to_reps, join_reps
from tallyhouse.plans.selections import filter_dated_sales
from tallyhouse.scratch import materialize
from tallyhouse.tables import Warehouse

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def compute_rank_changes(rep_facts: DataFrame) -> DataFrame:
    """Compute the yearly rank, prior-year rank and top-five streak for each rep name."""
    yearly_sales = reports.rep_sales_by_year(
        rep_facts.filter(F.col("quarter") != UNKNOWN_QUARTER)
    )
    ranked = number_rows(
        yearly_sales,
        "sales_rank",
        [F.desc("total_sales"), "rep_name"],
        within=["sale_year"],
    )
    year = F.col("sale_year")
    rep_window = Window.partitionBy("rep_name").orderBy(year)
    prior_year_window = rep_window.rangeBetween(-1, -1)
    ranked = ranked.withColumn(
        "previous_rank", F.max("sales_rank").over(prior_year_window)
    )
    is_top = F.col("sales_rank") <= reports.TOP_REP_COUNT
    was_top = F.coalesce(F.col("previous_rank") <= reports.TOP_REP_COUNT, F.lit(False))
    streak_start_year = F.max(F.when(is_top & ~was_top, year)).over(rep_window)
    streak = F.when(is_top, year - streak_start_year + 1).otherwise(0).cast("bigint")
    return ranked.select(
        "rep_name",
        "sale_year",
        "total_sales",
        "sales_rank",
        "previous_rank",
        streak.alias("top_five_streak"),
    )


def compute_commissions(warehouse: Warehouse) -> DataFrame:
    """Compute each rep's quarterly commission, using the stored rate directly as a multiplier."""
    quarterly_totals = join_totals_to_reps(
        rep_quarter_totals(warehouse.sales), warehouse.reps, "commission"
    )
    total = F.col("total_amount_sold")
    return quarterly_totals.select(
        "rep_id",
        "sale_year",
        "quarter",
        total.alias("total_sales"),
        "commission",
        (total.cast("double") * F.col("commission")).alias("commission_amount"),
    )


def compute_ytd_sales(warehouse: Warehouse) -> DataFrame:
    """Compute each rep's year-to-date sales and the prior year's total as of the same day."""
    daily_sales = filter_dated_sales(warehouse.sales).groupBy("rep_id", "sale_date")
    daily_sales = daily_sales.agg(F.sum("total_amount").alias("day_amount"))

    # As a yyyyMMdd integer, the same date in the prior year is always 10,000 lower.
    year = F.year("sale_date")
    date_key = year * 10_000 + F.month("sale_date") * 100 + F.dayofmonth("sale_date")
    ytd_window = Window.partitionBy("rep_id", year).orderBy("sale_date")
    rep_window = Window.partitionBy("rep_id").orderBy(date_key)
    prior_window = rep_window.rangeBetween(Window.unboundedPreceding, -10_000)
    running_totals = (
        daily_sales.repartition("rep_id")
        .join(warehouse.reps.select("rep_id"), "rep_id")
        .withColumn("ytd_amount", F.sum("day_amount").over(ytd_window))
        .withColumn(
            "prior",
            F.last(F.struct(year.alias("year"), "ytd_amount")).over(prior_window),
        )
    )
    prior_ytd = F.when(F.col("prior.year") == year - 1, F.col("prior.ytd_amount"))
    return running_totals.select(
        "rep_id",
        "sale_date",
        "day_amount",
        "ytd_amount",
        coalesce_zero(prior_ytd).alias("prior_ytd_amount"),
    )


def fit_sales_trends(warehouse: Warehouse, min_quarters: int = 3) -> DataFrame:
    """Fit a least-squares trend line per rep over the quarters with sales.

    Quarter indexes are centred with integer arithmetic and multiplied as decimals, so the slope
    is exact and independent of row order.
    """
    quarterly_totals = filter_dated_sales(warehouse.sales).groupBy(
        "rep_id", quarter_index()
    )
    quarterly_totals = quarterly_totals.agg(F.sum("total_amount").alias("amount"))
    rep_window = Window.partitionBy("rep_id")
    centred_index = F.col("quarter_index") * F.count("*").over(rep_window) - F.sum(
        "quarter_index"
    ).over(rep_window)
    x, y = F.col("x"), F.col("amount")
    regression_stats = (
        quarterly_totals.withColumn("x", centred_index)
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("active_quarters"),
            F.sum(x * y).cast("double").alias("xy"),
            F.sum(x.cast("double") * x).alias("xx"),
            F.max(x).alias("latest_x"),
            safe_divide(F.sum(y), F.count("*")).alias("mean"),
            F.when(F.min(y) < F.max(y), F.var_pop(y) * F.count("*")).alias("yy"),
        )
        .filter(F.col("active_quarters") >= min_quarters)
    )
    scaled_slope = safe_divide("xy", "xx")
    return regression_stats.join(warehouse.reps, "rep_id", "left_semi").select(
        "rep_id",
        "active_quarters",
        (scaled_slope * F.col("active_quarters")).alias("slope"),
        (F.col("mean") + scaled_slope * F.col("latest_x")).alias("fitted_latest"),
        safe_divide(scaled_slope * F.col("xy"), "yy").alias("r_squared"),
    )


def _join_territory_and_country(accounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the rep's territory and the customer's country, dropping unmatched rows."""
    territories = warehouse.reps.select("rep_id", "territory")
    countries = warehouse.customers.select("customer_id", "country")
    accounts = lookup(accounts, territories, "rep_id", sample_from=warehouse.sales)
    return lookup(accounts, countries, "customer_id", sample_from=warehouse.sales)


def find_account_teams(warehouse: Warehouse) -> DataFrame:
    """Find teams as the connected components of reps linked by shared customers.

    Each rep gets an edge to the lowest rep id of each of their customers, which gives the same
    components as connecting every pair of reps who share a customer.
    """
    accounts = warehouse.sales.select("rep_id", "customer_id").distinct()
    accounts = materialize(
        _join_territory_and_country(accounts, warehouse).select(*accounts.columns)
    )
    lead_reps = accounts.groupBy("customer_id").agg(F.min("rep_id").alias("lead_id"))
    edges = lookup(accounts, lead_reps, "customer_id").select("rep_id", "lead_id")

    customer_counts = lead_reps.groupBy(F.col("lead_id").alias("rep_id")).agg(
        F.count("*").alias("customers_led")
    )
    reps = warehouse.reps.select("rep_id").join(customer_counts, "rep_id", "left")
    members = materialize(with_connected_component(reps, "rep_id", edges, "team_id"))
    team_sizes = members.groupBy("team_id").agg(
        F.count("*").alias("team_reps"),
        coalesce_zero(F.sum("customers_led")).alias("team_customers"),
    )
    members_with_sizes = lookup(members, team_sizes, "team_id")
    return members_with_sizes.select("rep_id", "team_id", "team_reps", "team_customers")


def aggregate_sales_by_territory_and_country(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by year, rep territory and customer country."""
    account_totals = warehouse.sales.groupBy(sale_year(), "rep_id", "customer_id").agg(
        F.count("*").alias("sale_count"), *sum_columns("total_amount")
    )
    grouped = _join_territory_and_country(account_totals, warehouse).groupBy(
        "sale_year", "territory", "country"
    )
    return grouped.agg(
        *sum_columns("sale_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("rep_id").alias("rep_count"),
        *sum_columns("total_amount"),
    )


def estimate_amount_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts per territory and year."""
    percentiles = (50, 90, 99)
    sales = warehouse.sales.select(
        "rep_id", sale_year(), F.col("total_amount").cast("double")
    )
    quantiles = F.percentile_approx(
        "total_amount", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    territory_stats = (
        join_reps(sales, warehouse.reps, "territory")
        .groupBy("territory", "sale_year")
        .agg(F.count("*").alias("sale_count"), quantiles.alias("quantiles"))
    )
    return territory_stats.select(
        "territory",
        "sale_year",
        "sale_count",
        *(
            F.col("quantiles")[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
