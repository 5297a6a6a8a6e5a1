"""Skew-tolerant joins between a large DataFrame and a dimension of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. Affects partition balance only, never the result.
_HOT_KEY_SAMPLE_FRACTION = 0.01


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``dimension`` that has few rows per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other. The dimension is broadcast if it fits the session's broadcast threshold.
    Otherwise a shuffle join is used, with hot keys salted across several tasks. Hot keys are
    detected by sampling ``rows``; pass ``sample_from`` to use a cheaper table with the same skew.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_fn = join_null_safe if null_safe else _join
    threshold = _get_broadcast_threshold(dimension)
    if _estimate_size_bytes(dimension) > threshold > 0:
        # Spark greatly overestimates aggregates and joins; the actual size may avoid a shuffle.
        dimension = materialize(dimension)
    if _estimate_size_bytes(dimension) <= threshold:
        return join_fn(rows, F.broadcast(dimension), keys, how)

    salts = F.broadcast(
        _compute_hot_key_salts(rows if sample_from is None else sample_from, keys)
    )
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    salt_count = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash).join(
            salts, "_key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # Include the input partition id in the salt so exact duplicates are also distributed.
    row_salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), salt_count)
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    joined = join_fn(
        add_salt(rows, row_salt),
        add_salt(dimension, exploded_salts),
        [*keys, "_salt"],
        how,
    )
    return joined.drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    return joined.drop(*right_keys.values())


def split_off_hot_keys(
    rows: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by ``keys`` into a pair of DataFrames: (non-skewed rows, hot-key rows).

    Rows with the same key stay together, and null counts as a key value. If no key is hot,
    adaptive query execution skips all work on the second DataFrame, including its scan.
    """
    hot_keys = F.broadcast(_compute_hot_key_salts(rows, keys))
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    return left.join(right, keys, how)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _compute_hot_key_salts(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute salt counts for keys that would fill over an eighth of a shuffle partition.

    There are fewer than eight such keys per partition, so the result is safe to broadcast.
    """
    num_buckets = 8 * get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(F.xxhash64(*keys).alias("_key_hash")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = sample.groupBy("_key_hash").count()
    key_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    salt_counts = counts.select(
        "_key_hash", F.ceil(key_fraction * num_buckets).alias("_salts")
    )
    return materialize(salt_counts.filter(F.col("_salts") > 1))
