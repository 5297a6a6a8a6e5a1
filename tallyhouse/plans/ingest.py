"""Ingest sales files incrementally, tracking them in a ledger so interrupted loads can resume."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans.screening import OK, VALIDATION_COLUMNS, validate_txns
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.records import LOAD_ORDER
from tallyhouse.sources.store import Snapshot, Store, Update
from tallyhouse.tables import MONEY, Table

LEDGER = Table("file_ledger", VALIDATION_COLUMNS, key=("source_file",))

INGESTED_SALES = Table(
    "ingested_sales",
    {
        "source_file": "string",
        "record_no": "bigint",
        "txn_id": "bigint",
        "rep_id": "bigint",
        "customer_name": "string",
        "country": "string",
        "product_name": "string",
        "sale_date": "date",
        "quantity": "int",
        "total_amount": MONEY,
    },
    key=LOAD_ORDER,
)


def ingest_in_commits(
    inbox: Inbox, store: Store, files_per_commit: int
) -> Iterator[int]:
    """Ingest sales files not yet in the ledger in name order, yielding each commit's file count.

    The folder is listed and the ledger is read only once, regardless of the number of commits.
    """
    sales_files = inbox.pinned().listing().filter(inbox.feeds_sales)
    pending = materialize(
        sales_files.join(store.read(LEDGER), "source_file", "left_anti")
    )
    if not (pending_count := pending.count()):
        return
    # Materializing in this order clusters each batch's rows, so its scan can skip the rest.
    numbered = materialize(number_rows(pending, "file_no", ["source_file"]))
    for offset in range(0, pending_count, files_per_commit):
        batch = numbered.filter(
            F.col("file_no").between(offset + 1, offset + files_per_commit)
        )
        with scratch_scope(store.spark), store.update() as update:
            _ingest_batch(
                update, inbox.limited_to(batch.drop("file_no")).txns(inbox.feeds_sales)
            )
        yield min(files_per_commit, pending_count - offset)


def ingest_pending_files(
    inbox: Inbox, store: Store, files_per_commit: int = 100_000
) -> int:
    """Ingest all sales files not yet in the ledger and return the number of files processed.

    Safe to interrupt at any point: a rerun reprocesses at most one batch.
    """
    with scratch_scope(store.spark):
        return sum(ingest_in_commits(inbox, store, files_per_commit))


def _ingest_batch(update: Update, raw_txns: DataFrame) -> None:
    """Append the sales from valid files and record every file in the ledger.

    Both writes share one commit, so the ledger and the stored sales are always consistent.
    """
    validation = validate_txns(raw_txns)
    run_concurrently(
        update.spark,
        lambda: update.append(INGESTED_SALES, validation.accepted_records()),
        lambda: update.append(LEDGER, validation.verdicts),
    )


def ledger_report(snapshot: Snapshot) -> DataFrame:
    """Return each file's status with the count and total amount of its ingested sales."""
    file_totals = (
        snapshot.read(INGESTED_SALES)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    status = F.when(F.col("verdict") == OK, "loaded").otherwise("rejected")
    files = snapshot.read(LEDGER).join(file_totals, "source_file", "left")
    return files.select(
        "source_file",
        status.alias("status"),
        coalesce_zero("sale_count"),
        coalesce_zero("total_amount"),
    )
