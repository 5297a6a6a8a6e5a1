"""Check the generic operators against brute-force results, using the large-input code paths."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import with_connected_component
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keys import DuplicateKeyError, require_unique_key
from tallyhouse.operators.ordering import (
    number_rows,
    with_running_totals,
    get_top_n_rows,
    with_offset_values,
)
from tallyhouse.operators.similarity import find_one_edit_pairs, find_similar_sets
from tallyhouse.operators.statistics import estimate_frequent_keys, lower_median
from tallyhouse.tables import Table
from tests.helpers.compare import assert_same_rows, collect_rows
from tests.helpers.graphs import reference_connected_components, within_one_edit

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 37)
    value = F.pmod(F.xxhash64("id"), F.lit(500)) - 100
    return spark.range(0, 20_000, numPartitions=5).withColumns(
        {"key": key, "value": value}
    )


def get_largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, skewed, how, null_safe):
    names = {0: "hot", 5: "cold", 99: "unused", None: "none"}
    dimension_df = spark.createDataFrame(list(names.items()), "key int, name string")
    if not null_safe:
        del names[None]
    match_filters = {
        "inner": [True],
        "left": [True, False],
        "left_semi": [True],
        "left_anti": [False],
    }
    columns = ["id", "name"] if how in ("inner", "left") else ["id"]
    expected = [
        (row_id, names.get(key))[: len(columns)]
        for row_id, key, _ in collect_rows(skewed)
        if (key in names) in match_filters[how]
    ]
    joined_df = lookup(skewed, dimension_df, "key", how, null_safe=null_safe)
    assert_same_rows(joined_df.select(columns), expected)


def test_salting_reduces_partition_skew(spark, configure, skewed):
    configure({"spark.sql.shuffle.partitions": "16"})
    dimension_df = spark.range(37).withColumnRenamed("id", "key")
    assert get_largest_partition_share(skewed.join(dimension_df, "key")) > 0.5
    assert get_largest_partition_share(lookup(skewed, dimension_df, "key")) < 0.2


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ordering_operators_match_window_functions(skewed, within):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*within).orderBy(*order_by)
    expected = skewed.select(
        "*",
        F.row_number().over(window) + 7,
        F.sum("value").over(window),
        F.lag("id").over(window),
    )
    actual = number_rows(skewed, "number", order_by, within=within, after=7)
    actual = with_running_totals(
        actual, {"total": F.col("value")}, order_by, within=within
    )
    actual = with_offset_values(
        actual, "number", -1, {"previous": F.col("id")}, within=within
    )
    assert_same_rows(actual, expected)


def test_number_rows_distributes_ties_across_partitions(skewed):
    numbered_df = number_rows(skewed.select("key"), "number", ["key"])
    keys = sorted(
        (key for _, key, _ in collect_rows(skewed)),
        key=lambda k: -1 if k is None else k,
    )
    assert_same_rows(numbered_df, zip(keys, range(1, len(keys) + 1), strict=True))
    assert get_largest_partition_share(numbered_df) < 0.45


@pytest.mark.parametrize("count", [3, 2000])
def test_top_n_rows(skewed, count):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected = skewed.withColumn("place", row_number).filter(F.col("place") <= count)
    assert_same_rows(
        get_top_n_rows(skewed, count, "place", ["value", "id"], within=["key"]),
        expected,
    )


def test_lower_median(skewed):
    groups = {}
    for _, key, value in collect_rows(skewed):
        groups.setdefault(key, []).append(value)
    expected = [
        (key, len(v), sorted(v)[(len(v) - 1) // 2]) for key, v in groups.items()
    ]
    assert_same_rows(lower_median(skewed, "value", "median", within=["key"]), expected)


def test_frequent_key_estimates_are_within_error_bound(skewed):
    df = skewed.select("key", (F.col("value") % 9).alias("value"))
    exact_counts = Counter(collect_rows(df))
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(estimate_frequent_keys(df, ["key", "value"], 40))
    }
    assert 0 < len(estimates) <= 40 * 5 < len(exact_counts)
    assert all(
        0 <= count - estimates.get(key, 0) <= 20_000 / 41
        for key, count in exact_counts.items()
    )


def test_connected_components_of_long_paths_and_star_graphs(spark):
    rng = random.Random(3)
    nodes = list(range(-5, 900))
    edges = [
        *pairwise(nodes[:300]),
        *pairwise(rng.sample(nodes[300:600], 300)),
        *((nodes[800], leaf) for leaf in nodes[600:800]),
        (nodes[850], nodes[850]),
    ]
    actual = with_connected_component(
        spark.createDataFrame([(node,) for node in nodes], "id bigint"),
        "id",
        spark.createDataFrame(edges + edges[:9], "a bigint, b bigint"),
        "component",
    )
    assert_same_rows(actual, reference_connected_components(nodes, edges).items())


def test_one_edit_pairs_yield_same_components_as_brute_force(spark):
    all_strings = [
        "".join(letters)
        for n in range(1, 7)
        for letters in product("ab\N{HERB}", repeat=n)
    ]
    texts = [
        *random.Random(5).sample(all_strings, 90),
        "x" * 2000,
        "x" * 1999 + "y",
        "xy",
        "yx",
    ]
    df = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)] + [(-1, texts[0], "")],
        "id bigint, text string, country string",
    )
    edges = collect_rows(find_one_edit_pairs(df, "id", "text", within=["country"]))
    ids = range(len(texts))
    reference_edges = [
        (a, b) for a, b in combinations(ids, 2) if within_one_edit(texts[a], texts[b])
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(reference_edges)
    assert reference_connected_components(ids, edges) == reference_connected_components(
        ids, reference_edges
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets(spark, threshold):
    rng = random.Random(9)
    sets = {
        f"s{n:02}": {0, *rng.sample(range(9), rng.randint(1, 8))} for n in range(50)
    }
    sets |= {f"copy{n}": sets["s07"] for n in range(3)}
    sets |= {f"own{n}": {0, 100 + n} for n in range(20)}
    members = [(name, item) for name, items in sets.items() for item in items]
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    actual = find_similar_sets(
        spark.createDataFrame(members * 2, "set_id string, item int"), threshold
    )
    assert_same_rows(actual, [pair for pair in scored_pairs if pair[3] >= threshold])


def test_frequent_itemsets(spark):
    rng = random.Random(2)
    baskets = [rng.sample(range(9), rng.randint(0, 6)) for _ in range(150)]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in combinations(sorted(basket), size)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<bigint>")
    expected = [
        (list(items), count) for items, count in support_counts.items() if count >= 7
    ]
    assert max(len(items) for items, _ in expected) >= 4
    assert_same_rows(find_frequent_itemsets(df, 7), expected)


def test_rejects_duplicate_key_containing_null(spark):
    table = Table("pairs", {"a": "int", "b": "string"}, key=("a", "b"))
    df = spark.createDataFrame([(1, None), (1, "")], table.schema)
    require_unique_key(table, df)
    with pytest.raises(DuplicateKeyError, match="pairs"):
        require_unique_key(table, df.union(df.filter("b IS NULL")))
