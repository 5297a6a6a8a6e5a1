import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.top_k import SortedLists, top_inner_products
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import create_test_df

SCHEMA = "vec_id long, embedding array<double>"


def clamp_to_long(value):
    return max(-(2**63), min(value, 2**63 - 1))


def brute_force_top_k(rows, is_query, k):
    quantized_rows = [
        (vec_id, [clamp_to_long(math.floor(1024 * x)) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_index, (query_id, query) in enumerate(quantized_rows):
        scored = [
            (
                vec_id,
                clamp_to_long(sum(x * y for x, y in zip(query, vector, strict=False))),
            )
            for vec_id, vector in quantized_rows[:query_index]
            + quantized_rows[query_index + 1 :]
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        if is_query(query_id):
            yield from (
                (query_id, rank, *pair) for rank, pair in enumerate(scored[:k], 1)
            )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=60),
    st.integers(1, 4),
)
def test_early_termination_preserves_results_and_tie_breaking(rows, k):
    matrix = np.array(rows, float)
    row_indices = np.arange(len(rows))
    ranking_keys = matrix @ matrix.T * len(rows) - row_indices
    np.fill_diagonal(ranking_keys, -np.inf)
    expected = np.sort(np.pad(ranking_keys, [(0, 0), (0, k)], constant_values=-np.inf))[
        :, -k:
    ]
    for i in row_indices:
        top_keys, _ = SortedLists(matrix).search(matrix[[i]], row_indices[[i]], k)
        assert sorted(top_keys[0]) == expected[i].tolist()


def test_threshold_terminates_search_early():
    matrix = np.random.default_rng(0).normal(0, 300, (20_000, 3)).round()
    _, depth = SortedLists(matrix).search(matrix[:20], np.arange(20), k=10)
    assert depth < len(matrix) / 10


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_handles_edge_cases_ties_and_duplicates(spark, block_rows):
    rng = np.random.default_rng(0)
    edge_cases = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan],
        [-math.inf],
        [0.0] * 3,
        [3e6, -1e-9, 1, 2],
    ]
    vectors = [*edge_cases, *(rng.integers(-2, 3, (50, 3)) / 7).tolist()]
    vectors = [v and [x if x is None else float(x) for x in v] for v in vectors]
    rows = [*enumerate(vectors), (20, vectors[20]), (None, vectors[20]), (-1, [1e30])]
    result_df = top_inner_products(
        create_test_df(spark, rows, SCHEMA), F.col("vec_id") < 25, block_rows=block_rows
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(rows, lambda vec_id: vec_id is not None and vec_id < 25, 10),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_rows(spark, count):
    rows = [(n, [n / 2]) for n in range(count)]
    result_df = top_inner_products(create_test_df(spark, rows, SCHEMA), F.lit(True))
    assert_same_rows(result_df, brute_force_top_k(rows, lambda _: True, 10))


def test_nearest_vectors_match_duckdb(spark, data_root):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_root}/sf0.1/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    actual = queries.nearest_vectors(spark, f"{data_root}/sf0.1").toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
