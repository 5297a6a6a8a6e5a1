"""Exact top-k inner-product search by the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import settle
from tallyhouse.operators.ordering import get_top_n_rows
from tallyhouse.operators.spreading import across_tasks

_QUERY_BATCH_SIZE = 64
_INT64_LIMITS = np.iinfo(np.int64)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    *,
    scale: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the ``k`` highest-scoring other rows for each row matching ``is_query``.

    Each component x of ``embedding`` is quantized to floor(scale * x), and a score is the exact
    inner product of two quantized vectors. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
    and ``score``.

    Rows are hash-partitioned into shards, and queries into blocks, of about ``block_rows`` each.
    Every block is searched against every shard, and a shard emits only its top ``k`` per query.

    Ties are broken by ascending id, nulls last. Vectors that are null or have a null or non-finite
    component are excluded, and shorter vectors are zero-padded. Rows are identified by position,
    so duplicate rows can match each other. Components and scores are clamped to the int64 range.
    Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    valid_vectors = vectors.filter(
        F.forall(components, lambda x: F.abs(x) < float("inf"))
    )
    quantized = settle(
        valid_vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            is_query.alias("is_query"),
            F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
        )
    )
    counts = quantized.agg(F.count("*"), F.count_if("is_query")).first()
    partitions = dict(
        zip(
            ("shard", "block"),
            (count // block_rows + 1 for count in counts),
            strict=True,
        )
    )

    def partition_and_replicate(
        df: DataFrame, partition_key: str, replica_key: str
    ) -> DataFrame:
        partition_id = F.pmod(F.xxhash64("row"), F.lit(partitions[partition_key])).cast(
            "int"
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(partitions[replica_key] - 1)))
        df = df.select(
            "row",
            "vec_id",
            "vector",
            partition_id.alias(partition_key),
            replica_id.alias(replica_key),
        )
        return across_tasks(df, *partitions)

    queries = partition_and_replicate(
        quantized.filter("is_query"), "block", "shard"
    ).groupBy(*partitions)
    candidates = queries.cogroup(
        partition_and_replicate(quantized, "shard", "block").groupBy(*partitions)
    ).applyInArrow(
        lambda queries, shard: _search_shard(queries, shard, k),
        "query_row long, query_id long, vec_id long, score long",
    )
    order = [F.desc("score"), F.asc_nulls_last("vec_id")]
    top_k = get_top_n_rows(candidates, k, "rank", order, within=["query_row"])
    return top_k.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


class SortedLists:
    """An index of matrix rows sorted by each dimension. Score ties go to the earlier row.

    A row's ranking key for a query is ``score * len(matrix) - row``, a single number that orders
    rows by score and then by position.
    """

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        self._rising = np.argsort(matrix, axis=0)
        self._values = np.take_along_axis(matrix, self._rising, axis=0)

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return each query's top ``k`` ranking keys (padded with -inf) and the scan depth.

        All queries scan the lists in lockstep: descending for positive components, ascending for
        negative ones, plus a list of the rows by position. Each visited row is scored in full.
        The last values read give an upper bound on the ranking key of any unseen row, and a query
        stops once that threshold cannot beat its kth result.
        """
        num_rows = len(self._matrix)
        top_k = np.full((len(queries), k), -np.inf, self._matrix.dtype)
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active) and not seen.all():
            scan_range = slice(depth, depth := min(num_rows, max(k + 1, 2 * depth)))
            weights = queries[active]
            scanned = np.zeros(num_rows, bool)
            scanned[self._rising[::-1][scan_range][:, (weights > 0).any(axis=0)]] = True
            scanned[self._rising[scan_range][:, (weights < 0).any(axis=0)]] = True
            scanned[scan_range] = True
            new_rows = np.flatnonzero(scanned & ~seen)
            seen |= scanned

            ranking_keys = (
                _clip_to_int64(weights @ self._matrix[new_rows].T) * num_rows - new_rows
            )
            ranking_keys[excluded_rows[active, None] == new_rows] = -np.inf
            top_k[active] = np.partition(np.hstack([top_k[active], ranking_keys]), -k)[
                :, -k:
            ]

            last_read = np.where(
                weights > 0, self._values[-depth], self._values[depth - 1]
            )
            threshold = (
                _clip_to_int64((weights * last_read).sum(axis=1)) * num_rows - depth
            )
            active = active[top_k[active].min(axis=1) < threshold]
        return top_k, depth


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    weights, matrix = _to_exact_matrices(queries["vector"], shard["vector"])
    self_match_rows = (
        pc.index_in(queries["row"], shard["row"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    index = SortedLists(matrix)
    top_k = np.empty((len(queries), k), matrix.dtype)
    for begin in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(begin, begin + _QUERY_BATCH_SIZE)
        top_k[batch], _ = index.search(weights[batch], self_match_rows[batch], k)

    query_idx, result_idx = np.nonzero(top_k > -np.inf)
    rows = -top_k[query_idx, result_idx] % max(len(shard), 1)
    scores = (top_k[query_idx, result_idx] + rows) // max(len(shard), 1)
    return pa.table(
        {
            "query_row": queries["row"].take(query_idx),
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": shard["vec_id"].take(rows.astype(np.int64)),
            "score": scores.astype(np.int64),
        }
    )


def _to_exact_matrices(
    queries: pa.ChunkedArray, shard: pa.ChunkedArray
) -> list[np.ndarray]:
    """Build both matrices as float64 if all ranking keys stay exact, else as Python integers."""
    vectors = pa.concat_arrays([column.combine_chunks() for column in (queries, shard)])
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    float_matrix = matrix.astype(np.float64)
    upper_bound = (
        (np.square(float_matrix).sum(axis=1).max(initial=0) + 1)
        * matrix.shape[1]
        * len(shard)
    )
    return np.split(
        float_matrix if upper_bound < 2.0**52 else matrix.astype(object), [len(queries)]
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
