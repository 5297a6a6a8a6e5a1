"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_columns
from tallyhouse.plans.selections import filter_dated_sales
from tallyhouse.scratch import materialize
from tallyhouse.tables import Warehouse

_MEASURES = ("recency_days", "order_days", "total_amount")
_CUSTOMERS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def compute_rfm_features(warehouse: Warehouse) -> DataFrame:
    """Compute days since the last sale, distinct sale days and total amount for each buyer."""
    sales = filter_dated_sales(warehouse.sales)
    max_sale_date = sales.agg(F.max("sale_date")).scalar()
    daily_totals = sales.groupBy("customer_id", "sale_date").agg(
        *sum_columns("total_amount")
    )
    rfm = daily_totals.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_day"),
        F.count("*").alias("order_days"),
        *sum_columns("total_amount"),
    )
    rfm = rfm.withColumn("recency_days", F.datediff(max_sale_date, "last_day"))
    rfm = rfm.join(warehouse.customers, "customer_id", "left_semi")
    return rfm.select("customer_id", *_MEASURES)


def segment_customers(
    warehouse: Warehouse, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardized RFM features.

    Segments are numbered in ascending order of spend.
    """
    rfm = materialize(compute_rfm_features(warehouse))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _MEASURES
    ]
    stats = [
        F.struct(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
        for col in log_features
    ]
    num_customers, *stats = rfm.agg(F.count("*"), *stats).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("segment", F.lit(0))
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    features = rfm.withColumn("features", array_to_vector(F.array(*scaled)))

    # Initial centroids are sampled per partition, so reproducible results require
    # partitioning and row order that depend only on the data.
    num_partitions = max(_MIN_PARTITIONS, num_customers // _CUSTOMERS_PER_PARTITION)
    partitioned = features.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(partitioned)

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )
