"""Product recommendations using item-based collaborative filtering."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import get_top_n_rows
from tallyhouse.plans.selections import semi_join_dimension, filter_orders
from tallyhouse.scratch import materialize
from tallyhouse.tables import Table, Warehouse

# Size limit for both the broadcast similarity matrix and any matrix built within a task.
MAX_MATRIX_CELLS = 4_000_000

OFFERS = Table(
    "offers",
    {
        "customer_id": "bigint",
        "offer_rank": "bigint",
        "product_id": "bigint",
        "score": "double",
    },
    key=("customer_id", "offer_rank"),
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _ProductBlock:
    """A slice of the sorted ``catalog`` scored in one pass: ``width`` products from ``start``."""

    catalog: np.ndarray
    start: int
    width: int

    @property
    def columns(self) -> slice:
        return slice(self.start, self.start + self.width)

    def order_counts(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield customer ids and their order counts per product, ``width`` customers at a time."""
        for batch in batches:
            for offset in range(0, len(batch), self.width):
                customers = batch.slice(offset, self.width)
                purchases = customers["bought"].flatten()
                row_idx = np.repeat(
                    np.arange(len(customers)), customers["bought"].value_lengths()
                )
                col_idx = np.searchsorted(self.catalog, purchases.field("product_id"))
                counts = np.zeros((len(customers), len(self.catalog)))
                counts[row_idx, col_idx] = purchases.field("count")
                yield customers["customer_id"].to_numpy(), counts


def recommend(
    warehouse: Warehouse,
    before_year: int,
    top_n: int = 5,
    max_cells: int = MAX_MATRIX_CELLS,
) -> DataFrame:
    """Recommend ``top_n`` products that each customer had not ordered before ``before_year``.

    Products are compared by the cosine similarity of their buyer sets. An offer's score is the
    sum of its similarities to the customer's purchased products, each weighted by log1p of the
    order count. A catalog too large for one matrix is scored in blocks.
    """
    histories = materialize(_get_purchase_histories(warehouse, before_year))
    buyer_counts = histories.select(F.inline("bought")).groupBy("product_id").count()
    buyer_counts = buyer_counts.toArrow().sort_by("product_id")
    catalog = buyer_counts["product_id"].to_numpy()
    norms = np.sqrt(buyer_counts["count"].to_numpy())
    if not len(catalog):
        return OFFERS.empty(histories.sparkSession)

    width = max(1, max_cells // len(catalog))
    offers = []
    for start in range(0, len(catalog), width):
        block = _ProductBlock(catalog, start, width)
        similarity = _compute_cooccurrence(histories, block) / np.outer(
            norms, norms[block.columns]
        )
        offers.append(_get_top_offers(histories, block, similarity, top_n))
    if len(offers) == 1:
        return offers[0]
    candidates = reduce(DataFrame.union, offers)
    order_by = [F.desc("score"), "product_id"]
    return get_top_n_rows(
        candidates, top_n, "offer_rank", order_by, within=["customer_id"]
    )


def _get_purchase_histories(warehouse: Warehouse, before_year: int) -> DataFrame:
    """Collect each customer's per-product order counts in ``bought``, bounded by catalog size."""
    past_orders = filter_orders(warehouse.sales).filter(
        F.col("sale_date") < f"{before_year}-01-01"
    )
    purchases = past_orders.groupBy("customer_id", "product_id").count()
    purchases = semi_join_dimension(purchases, warehouse.products, "product_id")
    purchase_list = F.collect_list(F.struct("product_id", "count")).alias("bought")
    histories = purchases.groupBy("customer_id").agg(purchase_list)
    return histories.join(warehouse.customers, "customer_id", "left_semi")


def _compute_cooccurrence(histories: DataFrame, block: _ProductBlock) -> np.ndarray:
    """Count the buyers that each catalog product shares with each product in ``block``."""
    shape = (len(block.catalog), len(block.catalog[block.columns]))

    def count_partition(batches: Batches) -> Batches:
        cooccurrence = np.zeros(shape)
        for _, counts in block.order_counts(batches):
            purchased = np.sign(counts)
            cooccurrence += purchased.T @ purchased[:, block.columns]
        nonzero_idx = np.flatnonzero(cooccurrence)
        yield pa.record_batch(
            {"cell": nonzero_idx, "buyers": cooccurrence.flat[nonzero_idx]}
        )

    partial_counts = histories.mapInArrow(count_partition, "cell bigint, buyers double")
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("buyers").alias("buyers")).toArrow()
    )
    matrix = np.zeros(shape)
    matrix.flat[totals["cell"].to_numpy()] = totals["buyers"].to_numpy()
    return matrix


def _get_top_offers(
    histories: DataFrame, block: _ProductBlock, similarity: np.ndarray, top_n: int
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products in ``block``; lower ids win ties."""
    similarity_bc = histories.sparkSession.sparkContext.broadcast(similarity)

    def score_partition(batches: Batches) -> Batches:
        for customer_ids, counts in block.order_counts(batches):
            # Round to keep ranks deterministic, since floating-point error can vary by batch.
            scores = (np.log1p(counts) @ similarity_bc.value).round(9)
            scores[counts[:, block.columns] > 0] = -np.inf
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
            row_idx, rank_idx = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_idx, axis=1))
            )
            col_idx = top_idx[row_idx, rank_idx]
            yield pa.record_batch(
                {
                    "customer_id": customer_ids[row_idx],
                    "offer_rank": rank_idx + 1,
                    "product_id": block.catalog[block.columns][col_idx],
                    "score": scores[row_idx, col_idx],
                }
            )

    offers = materialize(histories.mapInArrow(score_partition, OFFERS.schema))
    # Release the broadcast so only one block's matrix is in memory at a time.
    similarity_bc.destroy()
    return offers
