"""Streaming ingestion jobs for XML files, transaction records and rep records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import utc_date
from tallyhouse.operators.joins import lookup, split_off_hot_keys
from tallyhouse.operators.keys import find_orphan_rows
from tallyhouse.operators.ordering import get_latest_rows
from tallyhouse.plans.ingest import INGESTED_SALES, ingest_pending_files
from tallyhouse.plans.selections import filter_not_null
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.records import LOAD_ORDER, parse_feed_reps, parse_feed_txns
from tallyhouse.sources.store import Snapshot, Store, Update
from tallyhouse.streaming.changes import ChangeLog
from tallyhouse.streaming.job import IdempotentJob, StreamJob
from tallyhouse.tables import REPS, TXN_RECORDS, Table

UNIQUE_RECORDS = Table(
    "unique_txn_records",
    {**TXN_RECORDS.columns, "arrival_month": "int"},
    key=LOAD_ORDER,
    partition="arrival_month",
)
CURRENT_REPS = ChangeLog(
    Table(
        "current_reps",
        {
            **REPS.columns,
            "updated_at": "timestamp",
            "source_file": "string",
            "record_no": "bigint",
        },
        key=REPS.key,
    ),
    fold=lambda records: get_latest_rows(
        records, REPS.key, ["updated_at", *LOAD_ORDER]
    ),
)
PENDING_TXNS = ChangeLog(
    Table(
        "held_txns",
        {**INGESTED_SALES.columns, "arrived_at": "timestamp"},
        key=LOAD_ORDER,
    ),
    fold=lambda txns: txns.distinct(),
)
ANNOUNCED_REPS = ChangeLog(
    Table(
        "announced_reps",
        {"rep_id": "bigint", "announced_at": "timestamp"},
        key=REPS.key,
    ),
    fold=lambda reps: reps.groupBy("rep_id").agg(
        F.min("announced_at").alias("announced_at")
    ),
)


def ingest_xml(
    inbox: Inbox, store: Store, files_per_commit: int = 100_000
) -> StreamJob:
    """Ingest each sales file exactly once. Invalid files are recorded in the ledger and skipped.

    Each micro-batch lists the folder and detects new files using only the ledger. No file is
    missed because of its name, size or age, and the stream itself tracks no file names.
    """

    def ingest_batch(store: Store, listing_df: DataFrame) -> None:
        ingest_pending_files(
            inbox.limited_to(materialize(listing_df)), store, files_per_commit
        )

    return IdempotentJob("watch_inbox", inbox.listings(), store, ingest_batch)


def store_records_once(txn_records: DataFrame, store: Store) -> StreamJob:
    """Append each feed record exactly once, no matter how late a duplicate arrives.

    Deduplicating against the target table avoids unbounded streaming state. A redelivered record
    is an exact duplicate, including its arrival time, so the scan is pruned to the batch's months
    and file name range, and only existing keys from the batch's files are shuffled.
    """

    def append_new_records(update: Update, batch_df: DataFrame) -> None:
        files_df = materialize(
            batch_df.select("arrival_month", "source_file").distinct()
        )
        file_col = F.col("source_file")
        months, *file_bounds = files_df.agg(
            F.collect_set("arrival_month"), F.min(file_col), F.max(file_col)
        ).first()
        in_batch_range = F.col("arrival_month").isin(months) & file_col.between(
            *map(F.lit, file_bounds)
        )
        key_cols = list(UNIQUE_RECORDS.key)
        existing_keys_df = (
            update.read(UNIQUE_RECORDS).filter(in_batch_range).select(key_cols)
        )
        existing_keys_df = lookup(
            filter_not_null(existing_keys_df, *key_cols), files_df, "source_file"
        )
        update.append(
            UNIQUE_RECORDS,
            _deduplicate_batch(batch_df, existing_keys_df),
            gathered=True,
        )

    arrival_date = utc_date("arrived_at")
    records_df = txn_records.withColumn(
        "arrival_month", F.year(arrival_date) * 100 + F.month(arrival_date)
    )
    return StreamJob("store_records_once", records_df, store, append_new_records)


def _deduplicate_batch(batch_df: DataFrame, existing_keys_df: DataFrame) -> DataFrame:
    """Return distinct rows whose month and key are not in ``existing_keys_df``, clustered by month.

    A single range repartition on month and key co-locates a record's duplicates with its existing
    key and limits the number of months each task writes. Only hot keys are deduplicated before
    that shuffle, because all of their duplicates would go to one task and cause skew.
    """
    partition_cols = [UNIQUE_RECORDS.partition, *UNIQUE_RECORDS.key]
    content_struct = F.struct(
        *(name for name in batch_df.columns if name not in partition_cols)
    )
    regular_df, hot_df = split_off_hot_keys(batch_df, *UNIQUE_RECORDS.key)
    incoming_df = regular_df.union(hot_df.distinct()).select(
        *partition_cols, content_struct.alias("content")
    )
    combined_df = incoming_df.unionByName(
        existing_keys_df, allowMissingColumns=True
    ).repartitionByRange(*partition_cols)

    # Existing keys have null content, so they sort first. Duplicates end up adjacent.
    content = F.col("content")
    window = Window.partitionBy(partition_cols).orderBy(content)
    key_exists = F.first(content.isNull()).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = content.eqNullSafe(F.lag(content).over(window))
    flagged_df = combined_df.withColumn("is_new", ~key_exists & ~is_duplicate)
    return flagged_df.filter("is_new").select(*partition_cols, "content.*")


def count_delivery_gaps(unique_records: DataFrame) -> DataFrame:
    """Count each file's stored records and those missing between its first and last record."""
    first_record_no = F.min("record_no")
    last_record_no = F.max("record_no")
    record_count = F.count("*")
    return unique_records.groupBy("source_file").agg(
        record_count.alias("record_count"),
        first_record_no.alias("first_record_no"),
        last_record_no.alias("last_record_no"),
        (last_record_no - first_record_no + 1 - record_count).alias("missing_records"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def keep_current_reps(rep_records: DataFrame, store: Store) -> StreamJob:
    """Upsert the latest record for each rep. Late-arriving older records never overwrite it."""
    records_df = (
        parse_feed_reps(rep_records)
        .filter("loadable")
        .withColumnRenamed("arrived_at", "updated_at")
    )
    return StreamJob("keep_current_reps", records_df, store, CURRENT_REPS.add)


def hold_for_unknown_reps(
    txn_records: DataFrame, rep_records: DataFrame, reps: DataFrame, store: Store
) -> StreamJob:
    """Buffer transactions with no match in ``reps`` and record when each new rep is announced.

    Either feed can be arbitrarily late, so a watermarked join would drop matches. Instead, both
    sides are persisted and ``get_pending_txn_status`` joins them at read time.
    """

    def buffer_unmatched(update: Update, batch_df: DataFrame) -> None:
        unmatched_df = materialize(find_orphan_rows(batch_df, reps, "rep_id"))
        new_reps_df = unmatched_df.filter(~F.col("is_txn")).withColumnRenamed(
            "arrived_at", "announced_at"
        )
        run_concurrently(
            update.spark,
            lambda: PENDING_TXNS.add(update, unmatched_df.filter("is_txn")),
            lambda: ANNOUNCED_REPS.add(update, new_reps_df),
        )

    txns_df = PENDING_TXNS.table.conform(parse_feed_txns(txn_records)).withColumn(
        "is_txn", F.lit(True)
    )
    rep_events_df = parse_feed_reps(rep_records).select(
        "rep_id", "arrived_at", F.lit(False).alias("is_txn")
    )
    combined_df = filter_not_null(
        txns_df.unionByName(rep_events_df, allowMissingColumns=True), "rep_id"
    )
    return StreamJob("hold_for_unknown_reps", combined_df, store, buffer_unmatched)


def get_pending_txn_status(snapshot: Snapshot, max_wait_hours: int = 720) -> DataFrame:
    """Return pending transactions with their rep's ``announced_at`` and a ``status``.

    The status is ``known`` if the rep was announced by the time the transaction arrived,
    ``released`` if the announcement followed within ``max_wait_hours``, or else ``unmatched``.
    """
    pending_df = lookup(
        PENDING_TXNS.read(snapshot), ANNOUNCED_REPS.read(snapshot), "rep_id", "left"
    )
    wait_micros = F.unix_micros("announced_at") - F.unix_micros("arrived_at")
    within_max_wait = wait_micros <= max_wait_hours * 3_600_000_000
    return pending_df.withColumns(
        {
            "announced_at": F.when(within_max_wait, F.col("announced_at")),
            "status": F.when(wait_micros <= 0, "known")
            .when(within_max_wait, "released")
            .otherwise("unmatched"),
        }
    )
