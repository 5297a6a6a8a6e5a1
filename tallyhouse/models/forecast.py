"""Quarterly unit sales forecasts per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero, safe_divide
from tallyhouse.functions.periods import quarter_index, quarter_label
from tallyhouse.plans.selections import filter_dated_sales, semi_join_dimension
from tallyhouse.tables import Warehouse

# Exponential decay factor per quarter, giving a half-life of about one year.
_DECAY = 0.84
# Fraction of the fitted trend that is extrapolated into the forecast.
_DAMPING = 0.6
# Shrinkage prior: the number of sales at which a product's own seasonality gets 50% weight.
_SEASON_PRIOR = 100


def forecast_units(warehouse: Warehouse, year: int) -> DataFrame:
    """Forecast the four quarters of ``year`` from earlier sales, alongside the actual units.

    Each product's history is deseasonalized and fitted with a linear trend weighted toward recent
    quarters. The damped trend is then extrapolated and multiplied by the seasonal index.
    """
    # Quarter offsets are relative to the start of the forecast year, so history is negative.
    time = F.col("time")
    quarterly_sales = filter_dated_sales(warehouse.sales).groupBy(
        "product_id", (quarter_index() - year * 4).alias("time")
    )
    quarterly_sales = quarterly_sales.agg(
        F.sum("quantity").alias("units"), F.count("*").alias("sales")
    ).filter(time < 4)
    quarters = _fill_missing_quarters(
        semi_join_dimension(quarterly_sales, warehouse.products, "product_id"), last=3
    )

    product_window = Window.partitionBy("product_id").orderBy(time)
    product_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    season_window = Window.partitionBy("product_id", F.pmod(time, F.lit(4)))
    past_units = F.when(time < 0, F.greatest("units", F.lit(0)))
    past_sales = F.sum(F.when(time < 0, F.col("sales"))).over(product_window)
    raw_index = safe_divide(
        F.avg(past_units).over(season_window), F.avg(past_units).over(product_window)
    )
    seasonal_index = 1 + coalesce_zero(raw_index - 1) * past_sales / (
        past_sales + _SEASON_PRIOR
    )
    seasonal_df = quarters.withColumn("season", seasonal_index).filter(
        F.col("season").isNotNull()
    )

    def weighted_mean(value: Column) -> Column:
        weight = F.when(time < 0, F.pow(_DECAY, -time))
        return safe_divide(
            F.sum(weight * value).over(product_window),
            F.sum(weight).over(product_window),
        )

    level = past_units / F.col("season")
    mean_time = weighted_mean(time)
    variance = weighted_mean(time * time) - mean_time * mean_time
    covariance = weighted_mean(time * level) - mean_time * weighted_mean(level)
    # Skip the trend when there is less than a year of history.
    slope = F.when(variance > 1, covariance / variance)
    forecast = (
        weighted_mean(level) + _DAMPING * coalesce_zero(slope) * (time - mean_time)
    ) * F.col("season")
    return (
        seasonal_df.withColumn("forecast_units", F.greatest(forecast, F.lit(0.0)))
        .filter(time >= 0)
        .withColumnRenamed("units", "actual_units")
        .select("product_id", quarter_label(time + 1), "forecast_units", "actual_units")
    )


def _fill_missing_quarters(quarterly_sales: DataFrame, last: int) -> DataFrame:
    """Zero-fill missing quarters from each product's first sale through ``last``."""
    product_window = Window.partitionBy("product_id").orderBy("time")
    next_quarter = F.lead("time", default=last + 1).over(product_window)
    spans = quarterly_sales.withColumn("until", next_quarter - 1)
    filled = spans.withColumn("each", F.explode(F.sequence("time", "until")))
    is_observed = F.col("each") == F.col("time")
    return filled.select(
        "product_id",
        F.col("each").alias("time"),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in ("units", "sales")
        ),
    )
