"""ML queries. Forward-looking models train only on sales before ``year`` to allow backtesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import churn, forecast, prices, recommendations, segments
from tallyhouse.queries.support import cast_decimals_to_double
from tallyhouse.sources.dataset import Dataset

PREDICTED_YEAR = 2024


def forecast_product_units(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Return forecast and actual units sold per product for each quarter of ``year``."""
    return forecast.forecast_units(Dataset(spark, data_dir).warehouse, year)


def recommend_products(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Recommend five products per customer, excluding those the customer has already bought."""
    return recommendations.recommend(
        Dataset(spark, data_dir).warehouse, before_year=year
    )


def customer_churn_scores(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Return each prior-year customer's churn probability and actual outcome.

    A customer has churned if they make no purchase in ``year``.
    """
    return churn.churn_scores(Dataset(spark, data_dir).warehouse, year - 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        segments.segment_customers(Dataset(spark, data_dir).warehouse)
    )


def estimate_txn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed record's total from historical prices, for imputation or validation."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        prices.estimate_totals(dataset.warehouse, dataset.txn_records)
    )
