"""Churn scoring: the risk that an active customer makes no purchase in the following year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero, sum_columns
from tallyhouse.plans.selections import filter_dated_sales
from tallyhouse.scratch import materialize
from tallyhouse.tables import Warehouse


def build_churn_features(warehouse: Warehouse) -> DataFrame:
    """Build year-end ``features`` and the ``churned`` label per customer and year with sales."""
    sale_date = F.col("sale_date")
    yearly_activity = (
        filter_dated_sales(warehouse.sales)
        .groupBy("customer_id", F.year(sale_date).alias("year"))
        .agg(
            F.count("*").alias("sales"),
            F.count_if(F.quarter(sale_date) == 4).alias("recent_sales"),
            F.bit_count(F.bit_or(F.pow(2, F.month(sale_date)).cast("int"))).alias(
                "active_months"
            ),
            (366 - F.max(F.dayofyear(sale_date))).alias("quiet_days"),
            (366 - F.min(F.dayofyear(sale_date))).alias("known_days"),
            *sum_columns("total_amount"),
        )
        .join(warehouse.customers, "customer_id", "left_semi")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    recency_days = F.col("quiet_days")
    # Expected number of active months since the last sale, at the customer's purchase frequency.
    missed_months = (
        recency_days
        * F.col("active_months")
        / (F.col("known_days") - recency_days + 90)
    )
    features = F.array(
        recency_days / 366,
        F.log1p(recency_days),
        F.log1p(missed_months),
        F.log("active_months"),
        F.log("sales"),
        F.log1p("recent_sales"),
        F.log1p(F.greatest("total_amount", F.lit(0))),
        F.log1p(
            coalesce_zero(
                F.sum("active_months").over(customer_window.rangeBetween(-1, -1))
            )
        ),
    )
    churned = F.count("*").over(customer_window.rangeBetween(1, 1)) == 0
    return yearly_activity.select(
        "customer_id", "year", features.alias("features"), churned.alias("churned")
    )


def churn_scores(warehouse: Warehouse, year: int) -> DataFrame:
    """Return the churn score and actual ``churned`` label for each customer active in ``year``.

    A logistic regression is trained on all earlier years, whose labels are known by the end of
    ``year``, so later sales cannot leak into the scores.
    """
    examples = materialize(
        build_churn_features(warehouse).filter(F.col("year") <= year)
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("churned").cast("double"),
        }
    )
    train_df = examples.filter(F.col("year") < year)
    scoring_df = examples.filter(F.col("year") == year)

    num_examples, num_churned = train_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(train_df)
        scoring_df = model.transform(scoring_df)
        score = F.round(vector_to_array("probability")[1], 6)
    else:
        score = F.lit((num_churned + 1) / (num_examples + 2))
    return scoring_df.select("customer_id", score.alias("churn_score"), "churned")
