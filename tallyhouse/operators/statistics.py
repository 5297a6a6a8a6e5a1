"""Exact medians and approximate heavy hitters, computed in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.batches import chunk_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.scratch import materialize


def lower_median(
    df: DataFrame, value_col: str, output_col: str, *, within: Sequence[str]
) -> DataFrame:
    """Return each group's ``size`` and median, taking the lower middle value for even sizes.

    Spark's ``percentile`` holds all of a group's distinct values in one task; this uses
    cumulative counts over a distributed histogram instead.
    """
    histogram = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*within, value_col).count()
    )
    sizes = histogram.groupBy(*within).agg(F.sum("count").alias("size"))
    cumulative = with_running_totals(
        histogram, {"_through": F.col("count")}, [value_col], within=within
    )
    with_sizes = lookup(cumulative, sizes, within, null_safe=True)
    upper_half = with_sizes.filter(F.col("_through") * 2 >= F.col("size"))
    return upper_half.groupBy(*within, "size").agg(F.min(value_col).alias(output_col))


def estimate_frequent_keys(
    df: DataFrame, keys: Sequence[str], counters: int
) -> DataFrame:
    """Estimate the counts of the most frequent keys in one pass (Misra and Gries, 1982).

    Each task keeps at most ``counters`` keys, so the shuffle does not grow with key cardinality.
    For n rows, ``estimate`` never overcounts and undercounts by at most n / (counters + 1).
    Keys missing from the result have an estimate of 0.
    """
    keys = list(keys)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for chunk in chunk_batches(batches):
            combined = pa.concat_tables([*summary, chunk], promote_options="default")
            summed = combined.group_by(keys, use_threads=False).aggregate(
                [("estimate", "sum")]
            )
            counts = summed["estimate_sum"].to_numpy()
            if len(counts) > counters:
                counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
            summary = [
                summed.select(keys)
                .append_column("estimate", [counts])
                .filter(counts > 0)
            ]
        for table in summary:
            yield from table.to_batches()

    initial_counts = df.select(*keys, F.lit(1).cast("bigint").alias("estimate"))
    summaries = initial_counts.mapInArrow(summarize_partition, initial_counts.schema)
    return summaries.groupBy(*keys).agg(F.sum("estimate").alias("estimate"))
