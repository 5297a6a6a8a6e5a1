"""Model tests covering accuracy on held-out sales, temporal data leakage and edge-case inputs."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.churn import churn_scores
from tallyhouse.models.forecast import forecast_units
from tallyhouse.models.prices import estimate_totals
from tallyhouse.models.recommendations import recommend
from tallyhouse.models.segments import segment_customers
from tallyhouse.queries import predictions
from tallyhouse.queries.support import load_equivalent_sql
from tallyhouse.sources.dataset import Dataset
from tests.helpers import build
from tests.helpers.compare import assert_same_rows, connect_duckdb

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, year(sale_date) < 2024
    FROM wh_sales JOIN wh_customers USING (customer_id) JOIN wh_products USING (product_id)
    WHERE quantity > 0 AND sale_date IS NOT NULL
"""


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def load_purchase_split(data_dir):
    train, holdout = {}, set()
    for customer, product, is_train in (
        connect_duckdb(data_dir).sql(PURCHASES_SQL).fetchall()
    ):
        if is_train:
            train.setdefault(customer, set()).add(product)
        else:
            holdout.add((customer, product))
    return train, holdout


def test_forecast_outperforms_flat_baseline(spark, large_dir):
    forecast_df = predictions.forecast_product_units(spark, large_dir)
    errors = connect_duckdb(large_dir, forecast=forecast_df).sql("""
        SELECT sum(abs(forecast_units - actual_units)), sum(abs(coalesce(flat, 0) - actual_units))
        FROM forecast LEFT JOIN (
            SELECT product_id, greatest(sum(quantity) / 4, 0) AS flat
            FROM wh_sales WHERE year(sale_date) = 2023 GROUP BY ALL
        ) USING (product_id)
    """)
    [(model_error, baseline_error)] = errors.fetchall()
    assert model_error < 0.85 * baseline_error


def test_forecast_covers_every_product_with_history(spark, odd_dir):
    forecast_df = predictions.forecast_product_units(spark, odd_dir)
    expected = connect_duckdb(odd_dir).sql("""
        SELECT product_id, 'Q' || q,
               sum(if(year(sale_date) = 2024 AND quarter(sale_date) = q, quantity, 0))
        FROM wh_sales JOIN wh_products USING (product_id), range(1, 5) AS quarters(q)
        GROUP BY product_id, q HAVING min(year(sale_date)) < 2024
    """)
    assert_same_rows(forecast_df.drop("forecast_units"), expected.fetchall())
    assert all(0 <= row.forecast_units < math.inf for row in forecast_df.collect())


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train, holdout = load_purchase_split(large_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, products in train.items()
        for product in [p for p in popular[: len(products) + 5] if p not in products][
            :5
        ]
    }
    recommendations = predictions.recommend_products(spark, large_dir).collect()
    hits = holdout & {(row.customer_id, row.product_id) for row in recommendations}
    assert len(hits) > 2 * len(holdout & baseline)


def test_recommendations_are_unpurchased_ranked_and_independent_of_block_size(
    spark, odd_dir
):
    train, _ = load_purchase_split(odd_dir)
    catalog = set().union(*train.values())
    warehouse = Dataset(spark, odd_dir).warehouse
    recommendations = recommend(warehouse, 2024).orderBy("offer_rank").collect()
    for customer, products in train.items():
        rows = [row for row in recommendations if row.customer_id == customer]
        assert [row.offer_rank for row in rows] == [1, 2, 3, 4, 5][
            : len(catalog - products)
        ]
        assert len({row.product_id for row in rows} & (catalog - products)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    assert_same_rows(
        recommend(warehouse, 2024, max_cells=3 * len(catalog)), recommendations
    )


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, large_dir):
    scores = predictions.customer_churn_scores(spark, large_dir).toPandas()
    n_pos = scores.churned.sum()
    n_neg = (~scores.churned).sum()
    auc = (
        scores.churn_score.rank()[scores.churned].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc > 0.75
    assert abs(scores.churn_score.mean() - scores.churned.mean()) < 0.03


def test_every_active_customer_gets_a_churn_score(spark, odd_dir):
    scores_df = predictions.customer_churn_scores(spark, odd_dir)
    expected_labels = connect_duckdb(odd_dir).sql("""
        SELECT customer_id, NOT bool_or(year(sale_date) = 2024)
        FROM wh_sales JOIN wh_customers USING (customer_id)
        GROUP BY ALL HAVING bool_or(year(sale_date) = 2023)
    """)
    assert_same_rows(scores_df.drop("churn_score"), expected_labels.fetchall())
    assert all(0 <= row.churn_score <= 1 for row in scores_df.collect())


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    result = predictions.customer_segments(spark, large_dir).toPandas()
    log_rfm = np.log1p(
        result[["recency_days", "order_days", "total_amount"]].clip(lower=0).to_numpy()
    )
    features = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    segments = result.segment.to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() > 0.98
    assert ((features - centroids[segments]) ** 2).sum() < 0.32 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_segments_do_not_depend_on_row_order(spark, as_if_large, odd_dir):
    warehouse = Dataset(spark, odd_dir).warehouse
    segments_df = segment_customers(warehouse)
    expected_rfm = connect_duckdb(odd_dir).sql("""
        SELECT customer_id, (SELECT max(sale_date) FROM wh_sales) - max(sale_date),
               count(DISTINCT sale_date), sum(total_amount)
        FROM wh_sales JOIN wh_customers USING (customer_id) WHERE sale_date IS NOT NULL
        GROUP BY customer_id
    """)
    assert_same_rows(segments_df.drop("segment"), expected_rfm.fetchall())
    shuffled = warehouse._replace(sales=warehouse.sales.repartition(7, "customer_id"))
    assert_same_rows(segment_customers(shuffled), segments_df)


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 90], [1, 20, 400]])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, amounts):
    data_dir = build.write_tables(
        tmp_path,
        wh_customers=[(key, None, None) for key in range(len(amounts))],
        wh_sales=[
            (key, 1, 1, 1, key, date(2024, 1, 1), 1, amount)
            for key, amount in enumerate(amounts)
        ],
    )
    actual_df = predictions.customer_segments(spark, data_dir).select(
        "total_amount", "segment"
    )
    assert_same_rows(
        actual_df, [(amount, sorted(set(amounts)).index(amount)) for amount in amounts]
    )


def test_estimated_totals_are_close_to_stated_totals(spark, large_dir):
    totals_df = predictions.estimate_txn_totals(spark, large_dir).where(
        "stated_total != 0"
    )
    relative_error = F.abs(totals_df.estimated_total / totals_df.stated_total - 1)
    assert totals_df.agg(F.median(relative_error)).first()[0] < 0.035


def test_estimates_cover_known_products_and_ignore_stated_totals(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    totals_df = estimate_totals(data.warehouse, data.txn_records)
    expected = connect_duckdb(odd_dir).sql(f"""
        SELECT DISTINCT source_file, record_no, quantity, total_amount
        FROM ({load_equivalent_sql("clean_txn_records")}) JOIN wh_products USING (product_name)
        WHERE quantity IS NOT NULL
    """)
    assert_same_rows(totals_df.drop("estimated_total"), expected.fetchall())
    assert all(
        np.sign(row.estimated_total) == np.sign(row.quantity)
        for row in totals_df.collect()
    )
    masked_sale = F.col("sale").withField("total", F.slice("sale.total", 1, 0))
    masked_df = estimate_totals(
        data.warehouse, data.txn_records.withColumn("sale", masked_sale)
    )
    assert_same_rows(masked_df.drop("stated_total"), totals_df.drop("stated_total"))


@pytest.mark.parametrize(
    "predict",
    [
        lambda warehouse: forecast_units(warehouse, 2024).drop("actual_units"),
        lambda warehouse: churn_scores(warehouse, 2023).drop("churned"),
        lambda warehouse: recommend(warehouse, 2024),
    ],
    ids=["forecast", "churn", "offers"],
)
def test_future_sales_do_not_leak_into_predictions(spark, data_root, predict):
    warehouse = Dataset(spark, str(data_root / "sf0.001")).warehouse
    train_df = warehouse.sales.where("year(sale_date) < 2024").repartition(3)
    assert_same_rows(predict(warehouse._replace(sales=train_df)), predict(warehouse))


@pytest.mark.parametrize(
    "query",
    [
        predictions.forecast_product_units,
        predictions.recommend_products,
        predictions.customer_churn_scores,
        predictions.customer_segments,
        predictions.estimate_txn_totals,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, build.write_tables(tmp_path)).isEmpty()
