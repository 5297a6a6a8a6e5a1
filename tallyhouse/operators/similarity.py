"""Similarity joins that find near-duplicate strings and sets without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.spreading import across_tasks
from tallyhouse.scratch import materialize


def digest(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values that distinguishes null from the empty string."""
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def find_one_edit_pairs(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return id pairs that connect all strings one insertion, deletion or substitution apart.

    Strings must be distinct within each group. The blocking keys are the string itself and its
    single-character deletions. Two strings are one edit apart if and only if they share a key
    with the same position deleted, or with one of them unmodified. Each is linked to just one
    match per key, which yields the same connected components as emitting all pairs.
    """
    text = F.col(text_col)
    # 1-based position of the deleted character; 0 leaves the string unchanged.
    delete_pos = F.col("_cut")
    variant = F.concat(F.left(text, delete_pos - 1), F.substr(text, delete_pos + 1))
    variants = (
        df.select(id_col, text_col, digest(*within).alias("_group"))
        .transform(across_tasks, id_col)
        .withColumn("_cut", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select(id_col, "_cut", "_group", variant.alias("_variant"))
    )
    blocking_keys = variants.select(
        id_col,
        "_cut",
        F.xxhash64("_group", "_variant").alias("_key_1"),
        F.xxhash64("_variant", "_group").alias("_key_2"),
    )
    # Strings sharing a variant add at most one character to it, so the alphabet bounds both windows.
    variant_window = Window.partitionBy("_key_1", "_key_2")
    position_window = Window.partitionBy("_key_1", "_key_2", "_cut")
    match_id = F.coalesce(
        F.min(F.when(delete_pos == 0, F.col(id_col))).over(variant_window),
        F.min(id_col).over(position_window),
    )
    edges = blocking_keys.select(id_col, match_id.alias("partner"))
    return edges.filter(F.col(id_col) != F.col("partner"))


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets whose exact Jaccard similarity is at least ``threshold``.

    ``members`` has the columns ``set_id`` and ``item``. Returns ``set_a`` < ``set_b``, the number
    of ``shared`` items and the ``similarity``. Identical sets are deduplicated to one canonical
    set (``leader``) before comparison.
    """
    members = materialize(members.select("set_id", "item").distinct())
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"), _set_signature("item")
    )
    canonical_sets = sets.groupBy("size", "signature").agg(
        F.min("set_id").alias("leader")
    )
    sets = materialize(
        lookup(sets, canonical_sets, ["size", "signature"]).drop("signature")
    )
    canonical_sets = sets.filter(F.col("set_id") == F.col("leader")).select(
        "set_id", "size"
    )

    self_pairs = canonical_sets.select(
        F.col("set_id").alias("a"),
        F.col("set_id").alias("b"),
        F.col("size").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    parts = lookup(_merge_items_into_parts(members), canonical_sets, "set_id")
    pairs = materialize(_prefix_filter_join(parts, threshold).unionByName(self_pairs))

    def select_duplicates(side: str) -> DataFrame:
        return sets.select(
            F.col("leader").alias(side), F.col("set_id").alias(f"copy_{side}")
        )

    # Every pair of duplicate sets produces a row, so repartition to parallelize the fan-out.
    pairs = lookup(pairs, select_duplicates("a"), "a")
    pairs = lookup(across_tasks(pairs, "copy_a"), select_duplicates("b"), "b")
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b"))
    ).select(
        F.least("copy_a", "copy_b").alias("set_a"),
        F.greatest("copy_a", "copy_b").alias("set_b"),
        "shared",
        "similarity",
    )


def _merge_items_into_parts(members: DataFrame) -> DataFrame:
    """Group items found in exactly the same sets into a ``part``; ``weight`` is the item count."""
    item_stats = members.groupBy("item").agg(
        F.count("*").alias("holders"), _set_signature("set_id")
    )
    return materialize(
        lookup(members, item_stats.filter(F.col("holders") > 1), "item")
        .groupBy("set_id", "holders", F.col("signature").alias("part"))
        .agg(F.count("*").alias("weight"))
    )


def _prefix_filter_join(parts: DataFrame, threshold: float) -> DataFrame:
    """Run a set similarity join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    Two sets are compared only if they share a part that, together with the more frequent parts,
    covers at least ``threshold`` of each. This keeps very frequent items from creating candidates.
    """
    frequency_order = [F.desc("holders"), "part"]
    parts = materialize(
        with_running_totals(
            parts, {"reach": F.col("weight")}, frequency_order, within=["set_id"]
        )
    )

    def rename_for_side(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed({"set_id": side, "size": f"size_{side}"})

    prefixes = parts.filter(F.col("reach") / F.col("size") >= threshold)
    prefixes = prefixes.select("part", "set_id", "size")
    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    matches = lookup(
        across_tasks(rename_for_side(prefixes, "a"), "a"),
        rename_for_side(prefixes, "b"),
        "part",
    )
    candidates = (
        matches.filter((F.col("a") < F.col("b")) & size_filter).drop("part").distinct()
    )

    overlaps = (
        lookup(
            candidates, rename_for_side(parts, "a").select("a", "part", "weight"), "a"
        )
        .transform(
            lookup,
            rename_for_side(parts, "b").select("b", "part"),
            ["b", "part"],
            "left_semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum("weight").alias("shared"))
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    scored = overlaps.select("a", "b", "shared", similarity.alias("similarity"))
    return scored.filter(F.col("similarity") >= threshold)


def _set_signature(value_col: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 128-bit hash."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), value_col)).alias(f"half_{seed}")
        for seed in (1, 2)
    )
    return F.struct(*hashes).alias("signature")
