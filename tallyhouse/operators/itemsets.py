"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth builds each item's entire conditional tree in one task's memory. Here every
step is a plain aggregation that combines map-side and can spill to disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return itemsets found in at least ``min_count`` baskets, as sorted ``items`` and ``count``.

    ``baskets`` must have an array of distinct ``items``, with length bounded by the catalog size.
    """
    items = F.sort_array("items")
    # Each row holds a frequent ``prefix``, its suffix (``later``) and their basket ``count``.
    projected = baskets.select(
        F.slice(items, 1, 0).alias("prefix"),
        items.alias("later"),
        F.lit(1).alias("count"),
    )
    levels = []
    while True:
        candidates = projected.select(
            "prefix", F.explode("later").alias("item"), "count"
        )
        support_counts = candidates.groupBy("prefix", "item").agg(*sum_columns("count"))
        frequent = materialize(support_counts.filter(F.col("count") >= min_count))
        levels.append(
            frequent.select(F.concat("prefix", F.array("item")).alias("items"), "count")
        )

        # A longer itemset can be frequent only if it joins two frequent extensions of one prefix.
        extensions = frequent.groupBy("prefix").agg(
            F.collect_list("item").alias("frequent")
        )
        extensions = extensions.filter(F.size("frequent") > 1)
        if extensions.isEmpty():
            return reduce(DataFrame.union, levels)
        projected = _extend_prefixes(lookup(projected, extensions, "prefix"))


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Extend each prefix with every ``frequent`` suffix item but the last, one row per item."""
    pruned = df.groupBy("prefix", F.array_intersect("later", "frequent").alias("later"))
    pruned = materialize(pruned.agg(*sum_columns("count"))).filter(F.size("later") > 1)
    all_but_last = F.slice("later", 1, F.size("later") - 1)
    return pruned.select("*", F.posexplode(all_but_last).alias("place", "item")).select(
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        "count",
    )
