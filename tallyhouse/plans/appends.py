"""Append a batch to the stored warehouse. Existing rows are never modified.

These functions are steps of an update; ``Store.apply`` commits it only once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.keys import get_max_id
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans import dimensions
from tallyhouse.plans.cleaning import QUARANTINED_TXNS, split_txns
from tallyhouse.plans.ingest import INGESTED_SALES
from tallyhouse.plans.screening import OK, REJECTED_FILES, validate_reps
from tallyhouse.session import run_concurrently
from tallyhouse.sources.records import LOAD_ORDER
from tallyhouse.sources.store import Update
from tallyhouse.tables import CUSTOMERS, PRODUCTS, REPS, SALES, Table, Warehouse


def append_reps(update: Update, raw_reps: DataFrame) -> DataFrame:
    """Append raw reps, rejecting a whole file if it has an invalid value or an id already in use.

    Returns ``status``, ``distinct_reps`` and ``reps_added`` for each file.
    """
    validation = validate_reps(raw_reps, update.read(REPS))
    accepted = dimensions.get_last_rep_per_file(validation.accepted_records())
    appended, _ = run_concurrently(
        update.spark,
        lambda: update.append(REPS, accepted),
        lambda: update.append(REJECTED_FILES, validation.rejected_files()),
    )
    added = accepted.join(appended, "rep_id", "left_semi")
    added = added.groupBy("source_file").agg(F.count("*").alias("reps_added"))
    status = F.when(F.col("verdict") == OK, "loaded").otherwise(F.col("verdict"))
    return validation.verdicts.join(added, "source_file", "left").select(
        "source_file",
        status.alias("status"),
        "distinct_reps",
        coalesce_zero("reps_added"),
    )


def append_unknown(update: Update, table: Table, txns: DataFrame) -> DataFrame:
    """Append new products or customers, assigning ids above the table's current maximum.

    Returns the appended rows. Idempotent: rerunning with the same transactions adds nothing.
    """
    existing = update.read(table)
    key_columns = dimensions.natural_key(table)
    staged = dimensions.stage_dimension(table, txns, after=get_max_id(table, existing))
    incoming = dimensions.deduplicate_by_natural_key(table, staged)
    new_rows = join_null_safe(
        incoming, existing.select(key_columns).distinct(), key_columns, "left_anti"
    )
    return update.append(table, new_rows)


def build_incremental_sales(warehouse: Warehouse, txns: DataFrame) -> DataFrame:
    """Convert typed transactions to sales, continuing the warehouse's sale ids in load order.

    Names resolve to the lowest matching id, or null if unmatched; no dimension rows are added.
    """
    conformed = INGESTED_SALES.conform(txns)
    numbered = number_rows(
        conformed, "sale_id", LOAD_ORDER, after=get_max_id(SALES, warehouse.sales)
    )
    products = dimensions.deduplicate_by_natural_key(PRODUCTS, warehouse.products)
    customers = dimensions.deduplicate_by_natural_key(CUSTOMERS, warehouse.customers)
    sales = dimensions.with_product_id(numbered.drop(*LOAD_ORDER), products)
    return SALES.conform(
        dimensions.with_customer_id(sales.drop("product_name"), customers)
    )


def append_sales(update: Update, txn_records: DataFrame) -> DataFrame:
    """Append valid feed rows to the sales table and quarantine invalid ones.

    Returns the appended sales.
    """
    valid_txns, invalid_txns = split_txns(txn_records)
    appended, _ = run_concurrently(
        update.spark,
        lambda: update.append(
            SALES, build_incremental_sales(update.warehouse(), valid_txns)
        ),
        lambda: update.append(QUARANTINED_TXNS, invalid_txns),
    )
    return appended
