"""Clean the record feeds. Invalid rows are quarantined, never dropped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.periods import sale_month, sale_quarter, sale_year
from tallyhouse.operators.joins import split_off_hot_keys
from tallyhouse.scratch import materialize
from tallyhouse.sources import records
from tallyhouse.sources.store import Store
from tallyhouse.tables import MONEY, REP_RECORDS, TXN_RECORDS, Table

CLEAN_TXNS = Table(
    "clean_txns",
    {
        "source_file": "string",
        "record_no": "bigint",
        "txn_id": "bigint",
        "rep_id": "bigint",
        "customer_name": "string",
        "country": "string",
        "product_name": "string",
        "sale_date": "date",
        "sale_month": "string",
        "quarter": "string",
        "sale_year": "int",
        "quantity": "int",
        "total_amount": MONEY,
    },
)

# Quarantined rows keep the original feed columns so they can be corrected and reprocessed.
QUARANTINED_TXNS = Table(
    "quarantined_txns", {**TXN_RECORDS.columns, "unreadable": "array<string>"}
)
QUARANTINED_REPS = Table(
    "quarantined_reps", {**REP_RECORDS.columns, "unreadable": "array<string>"}
)

FIRST_DELIVERIES = replace(
    TXN_RECORDS,
    name="first_deliveries",
    columns={**TXN_RECORDS.columns, "deliveries": "bigint", "file_count": "bigint"},
    key=records.LOAD_ORDER,
)


def get_invalid_txns(txn_records: DataFrame) -> DataFrame:
    """Return the raw feed rows whose quantity or total is missing or cannot be parsed."""
    raw_fields = records.feed_txn_fields()
    required_fields = {
        "qty": parsing.parse_units(raw_fields["qty_text"]),
        "total": parsing.parse_money(raw_fields["total_text"]),
    }
    return _filter_missing_required(txn_records, required_fields)


def split_txns(txn_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into typed sales and invalid rows (see ``get_invalid_txns``) in one scan."""
    parsed = records.parse_txns(
        records.raw_feed_txns(txn_records, F.struct("*").alias("original"))
    )
    original_if_invalid = F.when(~F.col("loadable"), F.col("original"))
    staged = materialize(parsed.withColumn("original", original_if_invalid))
    invalid_txns = staged.filter(~F.col("loadable")).select("original.*")
    return staged.filter("loadable").drop("original", "loadable"), get_invalid_txns(
        invalid_txns
    )


def get_invalid_reps(rep_records: DataFrame) -> DataFrame:
    """Return the raw feed rows whose id or commission is missing or cannot be parsed."""
    raw_fields = records.feed_rep_fields()
    required_fields = {
        "rid": parsing.parse_rep_id(raw_fields["rid"]),
        "commission": parsing.parse_rate(raw_fields["commission_text"]),
    }
    return _filter_missing_required(rep_records, required_fields)


def _filter_missing_required(
    df: DataFrame, required_fields: dict[str, Column]
) -> DataFrame:
    missing = (
        F.when(value.isNull(), name).otherwise("")
        for name, value in required_fields.items()
    )
    flagged = df.withColumn("unreadable", F.array_remove(F.array(*missing), ""))
    return flagged.filter(F.size("unreadable") > 0)


def with_periods(txns: DataFrame) -> DataFrame:
    """Add month, quarter and year to typed transactions and conform them to ``CLEAN_TXNS``."""
    return CLEAN_TXNS.conform(
        txns.select("*", sale_month(), sale_quarter(), sale_year())
    )


def clean_txns(txn_records: DataFrame, store: Store) -> None:
    """Publish valid feed rows to a typed table and invalid rows to a quarantine table."""
    store.publish(
        {
            CLEAN_TXNS: with_periods(records.parse_feed_sales(txn_records)),
            QUARANTINED_TXNS: get_invalid_txns(txn_records),
        }
    )


def first_deliveries(txn_records: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the earliest full record with delivery and file counts.

    Senders reuse transaction ids, so rows are duplicates only if every raw field matches.
    """
    dedup_key = records.feed_txn_dedup_key()
    regular_rows, hot_rows = split_off_hot_keys(txn_records, dedup_key)
    # Repartition by the aggregation's hash so rows shuffle once, without a copy of the dedup key.
    # Only hot keys benefit from map-side partial aggregation before the shuffle.
    repartitioned = regular_rows.repartition(F.xxhash64(dedup_key))
    return _deduplicate_deliveries(repartitioned).union(
        _deduplicate_deliveries(hot_rows)
    )


def _deduplicate_deliveries(txn_records: DataFrame) -> DataFrame:
    other_columns = [
        name for name in txn_records.columns if name not in records.ARRIVAL_ORDER
    ]
    dedup_key = records.feed_txn_dedup_key()
    # These aggregations are sort-based; a leading numeric hash avoids most string comparisons.
    keyed = txn_records.select(
        F.xxhash64(dedup_key).alias("hash"),
        dedup_key.alias("identity"),
        "source_file",
        F.struct(*records.ARRIVAL_ORDER, *other_columns).alias("first"),
    )
    per_file = keyed.groupBy("hash", "identity", "source_file").agg(
        F.min("first").alias("first"), F.count("*").alias("deliveries")
    )
    per_txn = per_file.groupBy("hash", "identity").agg(
        F.min("first").alias("first"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("file_count"),
    )
    return FIRST_DELIVERIES.conform(
        per_txn.select("first.*", "deliveries", "file_count")
    )
