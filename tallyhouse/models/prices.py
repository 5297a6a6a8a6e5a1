"""Unit price model fitted on warehouse sales, used to estimate incoming transaction totals."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero, unit_price
from tallyhouse.functions.periods import utc_date
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.statistics import lower_median
from tallyhouse.plans.facts import join_products
from tallyhouse.plans.selections import filter_dated_sales, filter_not_null
from tallyhouse.scratch import materialize
from tallyhouse.sources.records import LOAD_ORDER, parse_feed_txns
from tallyhouse.tables import Warehouse

# Maximum number of years to extrapolate the price trend beyond the training data.
_MAX_EXTRAPOLATION_YEARS = 5


class Effect(NamedTuple):
    """A linear effect on log price. Inputs are clamped to guard against data entry errors."""

    slope: float
    lowest: int
    highest: int

    def at(self, value: Column) -> Column:
        return self.slope * F.least(
            F.greatest(value, F.lit(self.lowest)), F.lit(self.highest)
        )


@dataclass(frozen=True)
class PriceModel:
    """Log-linear model: log(unit price) = product intercept + inflation + volume discount."""

    levels: DataFrame
    inflation: Effect
    discount: Effect

    def estimate(self, txns: DataFrame) -> DataFrame:
        """Return transactions whose product name is in the catalog, with ``estimated_total``.

        Transactions without a sale date are priced as of their arrival date.
        """
        year = F.year(F.coalesce("sale_date", utc_date("arrived_at")))
        price = F.exp(
            F.col("level")
            + self.inflation.at(year)
            + self.discount.at(_log2_quantity())
        )
        total = coalesce_zero(F.round(price * F.col("quantity"), 2))
        priced = lookup(txns, self.levels, "product_name")
        return priced.select(*txns.columns, total.alias("estimated_total"))


def fit_price_model(warehouse: Warehouse) -> PriceModel:
    """Fit the model to median prices per product, year and volume bucket.

    Medians are robust to mistyped totals. Products with no sales get the mean intercept.
    """
    sales = (
        filter_dated_sales(warehouse.sales)
        .filter(F.col("quantity") > 0)
        .filter(F.col("total_amount") > 0)
    )
    prices = sales.select(
        "product_id", F.year("sale_date").alias("year"), _log2_quantity(), unit_price()
    )
    medians = lower_median(
        prices, "unit_price", "price", within=["product_id", "year", "volume"]
    )
    medians = materialize(
        join_products(medians.filter(F.col("price") > 0), warehouse.products)
    )
    inflation, discount = _fit_effects(medians)

    total_effect = inflation.at(F.col("year")) + discount.at(F.col("volume"))
    level = _weighted_mean(F.log("price") - total_effect)
    fitted_levels = medians.groupBy("product_name").agg(level.alias("level"))
    imputed_level = F.coalesce("level", fitted_levels.agg(F.avg("level")).scalar())
    levels = (
        warehouse.products.select("product_name")
        .distinct()
        .join(fitted_levels, "product_name", "left")
    )
    return PriceModel(
        levels.withColumn("level", F.round(imputed_level, 8)), inflation, discount
    )


def estimate_totals(warehouse: Warehouse, txn_records: DataFrame) -> DataFrame:
    """Return each feed record's stated total and the total estimated from historical prices."""
    txns = filter_not_null(parse_feed_txns(txn_records), "quantity").select(
        *LOAD_ORDER,
        "arrived_at",
        "sale_date",
        "product_name",
        "quantity",
        "total_amount",
    )
    estimated = fit_price_model(warehouse).estimate(txns.distinct())
    stated_total = F.col("total_amount").alias("stated_total")
    return estimated.select(*LOAD_ORDER, "quantity", stated_total, "estimated_total")


def _fit_effects(medians: DataFrame) -> tuple[Effect, Effect]:
    """Fit the year and volume effects by weighted least squares on within-product variation."""
    terms = {"year": F.col("year"), "volume": F.col("volume"), "price": F.log("price")}
    product_window = Window.partitionBy("product_id")
    centred = medians.withColumns(
        {
            f"centred_{name}": term - _weighted_mean(term, product_window)
            for name, term in terms.items()
        }
    )

    def summarize_term(name: str) -> Column:
        cross_products = (
            F.col(f"centred_{name}") * F.col(f"centred_{other}") for other in terms
        )
        covariances = F.array(
            *(coalesce_zero(F.round(_weighted_mean(p), 9)) for p in cross_products)
        )
        return F.struct(
            covariances, coalesce_zero(F.min(name)), coalesce_zero(F.max(name))
        )

    year_stats, volume_stats = centred.agg(
        summarize_term("year"), summarize_term("volume")
    ).first()
    equations = np.array([year_stats[0], volume_stats[0]])
    year_slope, volume_slope = np.linalg.lstsq(equations[:, :2], equations[:, 2])[
        0
    ].tolist()
    return (
        Effect(
            year_slope,
            year_stats[1] - _MAX_EXTRAPOLATION_YEARS,
            year_stats[2] + _MAX_EXTRAPOLATION_YEARS,
        ),
        Effect(volume_slope, volume_stats[1], volume_stats[2]),
    )


def _log2_quantity() -> Column:
    """Bucket the absolute quantity on a log2 scale, so returns are priced like sales."""
    return F.floor(F.log2(F.greatest(F.abs("quantity"), F.lit(1)))).alias("volume")


def _weighted_mean(value: Column, window: WindowSpec | None = None) -> Column:
    weighted_sum = F.sum(value * F.col("size"))
    total_weight = F.sum("size")
    return (
        weighted_sum.over(window) / total_weight.over(window)
        if window
        else weighted_sum / total_weight
    )
