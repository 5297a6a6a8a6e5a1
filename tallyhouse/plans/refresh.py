"""Incremental refresh of the stored fact tables or of an entire stored warehouse.

These functions are update steps; ``Store.apply`` commits an update only once per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.plans import appends, dimensions
from tallyhouse.plans.cleaning import QUARANTINED_TXNS, get_invalid_txns
from tallyhouse.plans.facts import revise_facts
from tallyhouse.plans.rep_changes import upsert_reps
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.records import parse_feed_sales, raw_feed_txns
from tallyhouse.sources.store import Update
from tallyhouse.tables import CUSTOMERS, FACT_TABLES, PRODUCTS, SALES, Table, Warehouse


def merge_into_facts(
    update: Update,
    warehouse: Warehouse,
    txn_records: DataFrame,
    tables: Sequence[Table] = FACT_TABLES,
) -> None:
    """Merge feed rows into the stored facts, giving the same result as a full rebuild.

    Only the warehouse's dimension tables are read. Invalid rows are quarantined.
    """

    def merge_table(table: Table) -> None:
        sales = parse_feed_sales(txn_records)
        if "product_id" in table.columns:
            products = dimensions.deduplicate_by_natural_key(
                PRODUCTS, warehouse.products
            )
            sales = dimensions.with_product_id(sales, products)
        revise_facts(update, table, warehouse._replace(sales=sales))

    run_concurrently(
        update.spark,
        lambda: update.append(QUARANTINED_TXNS, get_invalid_txns(txn_records)),
        *(partial(merge_table, table) for table in tables),
    )


def apply_delivery(
    update: Update, txn_records: DataFrame, rep_records: DataFrame
) -> None:
    """Load both feeds into a store's four warehouse tables and both fact tables.

    The facts attribute sales to a rep's current name and territory. Existing sales for changed
    reps, and for late-arriving reps or products, are therefore retracted from the facts and
    reapplied; no other historical sales are reaggregated.
    """
    before = update.warehouse()
    run_concurrently(
        update.spark,
        lambda: upsert_reps(update, rep_records),
        lambda: appends.append_unknown(update, PRODUCTS, raw_feed_txns(txn_records)),
        lambda: appends.append_unknown(update, CUSTOMERS, raw_feed_txns(txn_records)),
    )
    after = update.warehouse()
    new_sales, restated_sales = run_concurrently(
        update.spark,
        lambda: appends.append_sales(update, txn_records),
        lambda: materialize(_find_sales_to_restate(before, after)),
    )
    additions = after._replace(sales=new_sales.unionByName(restated_sales))
    retractions = before._replace(sales=restated_sales)
    tasks = (
        partial(revise_facts, update, table, additions, retractions)
        for table in FACT_TABLES
    )
    run_concurrently(update.spark, *tasks)


def _find_sales_to_restate(before: Warehouse, after: Warehouse) -> DataFrame:
    def find_changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
        return materialize(
            new.subtract(old).select(key, F.lit(True).alias(f"changed_{key}"))
        )

    changed_products = find_changed_keys(before.products, after.products, "product_id")
    changed_reps = find_changed_keys(
        before.reps.drop("commission"), after.reps.drop("commission"), "rep_id"
    )
    if changed_products.isEmpty() and changed_reps.isEmpty():
        return before.sales.limit(0)
    flagged = lookup(
        lookup(before.sales, changed_products, "product_id", "left"),
        changed_reps,
        "rep_id",
        "left",
    )
    return SALES.conform(
        flagged.filter(F.col("changed_product_id") | F.col("changed_rep_id"))
    )
