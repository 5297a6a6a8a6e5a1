"""Tests for the state of the store after maintenance jobs succeed, are rerun or fail."""

from itertools import islice

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import (
    appends,
    cleaning,
    duplicates,
    facts,
    ingest,
    rep_changes,
    reports,
)
from tallyhouse.plans.quality import reconcile_sales_with_facts
from tallyhouse.plans.refresh import apply_delivery, merge_into_facts
from tallyhouse.queries.support import copy_to_scratch_store
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.records import raw_feed_txns
from tallyhouse.sources.store import Delivery, Update
from tallyhouse.tables import (
    CUSTOMERS,
    PRODUCT_FACTS,
    PRODUCTS,
    REP_FACTS,
    REPS,
    SALES,
    WAREHOUSE_TABLES,
)
from tests.helpers import build, plain_load
from tests.helpers.compare import assert_same_rows

MARCH = Delivery("march")


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def fail_on_append_to(monkeypatch, failing_table):
    original_append = Update.append

    def append_or_fail(update, table, rows):
        if table is failing_table:
            raise OSError("made to fail")
        return original_append(update, table, rows)

    monkeypatch.setattr(Update, "append", append_or_fail)


def assert_facts_match(store, warehouse):
    assert_same_rows(store.read(PRODUCT_FACTS), facts.product_facts(warehouse))
    assert_same_rows(store.read(REP_FACTS), facts.rep_facts(warehouse))


def test_delivery_commits_atomically_and_keeps_facts_consistent(data):
    store = copy_to_scratch_store(data, *WAREHOUSE_TABLES)
    facts.build_facts(data.warehouse, store)
    store.apply(MARCH, apply_delivery, data.txn_records, data.rep_records)
    assert store.snapshot().version == 3
    assert_facts_match(store, store.snapshot().warehouse())
    added_df = store.read(SALES).exceptAll(data.sales)
    assert (
        added_df.join(store.read(CUSTOMERS), "customer_id").count()
        == added_df.count()
        > 0
    )


def test_incremental_fact_merge_matches_full_rebuild(data, store):
    facts.build_facts(data.warehouse, store)
    dimensions = data.warehouse._replace(sales=None)
    for _ in range(2):
        store.apply(MARCH, merge_into_facts, dimensions, data.txn_records)

    warehouse_store = copy_to_scratch_store(data, *WAREHOUSE_TABLES)
    added_df = warehouse_store.apply(MARCH, appends.append_sales, data.txn_records)
    assert warehouse_store.apply(MARCH, appends.append_sales, data.txn_records) is None
    assert_same_rows(warehouse_store.read(SALES), data.sales.union(added_df))
    assert_facts_match(store, warehouse_store.snapshot().warehouse())
    for target in (store, warehouse_store):
        quarantined_df = target.read(cleaning.QUARANTINED_TXNS)
        assert quarantined_df.count() + added_df.count() == data.txn_records.count()


def test_failed_append_commits_nothing(data, monkeypatch):
    store = copy_to_scratch_store(data, *WAREHOUSE_TABLES)
    fail_on_append_to(monkeypatch, cleaning.QUARANTINED_TXNS)
    with pytest.raises(OSError, match="made to fail"):
        store.apply(MARCH, appends.append_sales, data.txn_records)
    assert_same_rows(store.read(SALES), data.sales)
    assert not store.has_applied(MARCH)


@pytest.mark.parametrize("table", [PRODUCTS, CUSTOMERS], ids=lambda table: table.name)
def test_dimension_append_starts_surrogate_keys_at_one_and_is_idempotent(
    data, store, table
):
    txns_df = raw_feed_txns(data.txn_records)
    added_df = store.apply(MARCH, appends.append_unknown, table, txns_df)
    assert min(row[0] for row in added_df.collect()) == 1
    assert store.apply(
        Delivery("resent"), appends.append_unknown, table, txns_df
    ).isEmpty()


def test_repeated_upsert_quarantines_invalid_records_once(data, odd_dir):
    store = copy_to_scratch_store(data, REPS)
    for _ in range(2):
        store.apply(MARCH, rep_changes.upsert_reps, data.rep_records)
    invalid_records = [
        (row["source_file"], row["record_no"])
        for row in build.read_table(odd_dir, "rep_records")
        if plain_load.to_rep_id(row["rid"]) is None
        or plain_load.to_number((row["commission"] or [None])[0]) is None
    ]
    quarantined_df = store.read(cleaning.QUARANTINED_REPS)
    assert_same_rows(quarantined_df.select("source_file", "record_no"), invalid_records)


def test_quarantine_keeps_raw_values_and_rejection_reason(spark, tmp_path, store):
    rows = [
        build.txn_record(position=1),
        build.txn_record(position=2, qty=["2 boxes", "2"]),
        build.txn_record(position=3, qty=None, total="tbd"),
    ]
    data = Dataset(spark, build.write_tables(tmp_path, txn_records=rows))
    cleaning.clean_txns(data.txn_records, store)
    assert_same_rows(store.read(cleaning.CLEAN_TXNS).select("record_no"), [(1,)])
    assert_same_rows(
        store.read(cleaning.QUARANTINED_TXNS).select(
            "record_no", "sale.qty", "unreadable"
        ),
        [(2, ["2 boxes", "2"], ["qty"]), (3, None, ["qty", "total"])],
    )


def test_deduplication_preserves_sale_to_customer_mapping(data, store):
    def join_customers(sales_df, customers_df):
        known_df = customers_df.withColumn("is_known", F.lit(True))
        orphan_id = F.when(F.col("is_known").isNull(), F.col("customer_id"))
        return sales_df.join(known_df, "customer_id", "left").withColumn(
            "customer_id", orphan_id
        )

    duplicates.deduplicate(CUSTOMERS, data.warehouse, store)
    deduped_df = store.read(CUSTOMERS)
    assert deduped_df.count() == data.customers.drop("customer_id").distinct().count()
    assert_same_rows(
        join_customers(store.read(SALES), deduped_df),
        join_customers(data.sales, data.customers),
    )


def test_reconciliation_detects_sales_missing_from_facts(data):
    incomplete_df = facts.rep_facts(data.warehouse).filter("sale_year != 2021")
    totals_df = reconcile_sales_with_facts(
        data.warehouse, incomplete_df, facts.product_facts(data.warehouse)
    )
    unbalanced_df = totals_df.filter("sales_amount != rep_facts_amount + no_rep_amount")
    assert {row.sale_year for row in unbalanced_df.collect()} == {2021}


def test_exported_year_partition_can_be_read_independently(spark, data, store):
    rep_facts_df = facts.rep_facts(data.warehouse)
    reports.export_by_year(rep_facts_df, facts.product_facts(data.warehouse), store)
    partition_dirs = store.snapshot().folders(reports.YEARLY_REP_SALES)
    (partition_dir,) = (
        path for path in partition_dirs if path.endswith("sale_year=2021")
    )
    expected_df = reports.filter_by_year(reports.rep_sales_by_year(rep_facts_df), 2021)
    assert_same_rows(spark.read.parquet(partition_dir), expected_df.drop("sale_year"))


def test_failed_ingest_resumes_from_ledger(spark, tmp_path, store, monkeypatch):
    def write_inbox_files(*counts):
        files = {
            f"pharmaSalesTxn-{n}.xml": build.txn_file(*[build.txn_xml()] * n)
            for n in counts
        }
        return Inbox(spark, build.write_files(tmp_path / "inbox", files))

    assert (
        next(
            ingest.ingest_in_commits(
                write_inbox_files(2, 4, 5), store, files_per_commit=2
            )
        )
        == 2
    )
    inbox = write_inbox_files(1, 3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        fail_on_append_to(patch, ingest.LEDGER)
        ingest.ingest_pending_files(inbox, store)
    assert ingest.ingest_pending_files(inbox, store, files_per_commit=2) == 3
    assert ingest.ingest_pending_files(inbox, store) == 0
    expected = [(f"pharmaSalesTxn-{n}.xml", "loaded", n, n) for n in range(1, 6)]
    assert_same_rows(ingest.ledger_report(store.snapshot()), expected)


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_resuming_ingest_after_any_commit_produces_same_ledger(
    spark, tmp_path, store, executed_plans, commits
):
    files = {
        f"pharmaSalesTxn-{n}.xml": build.txn_file(*[build.txn_xml()] * n)
        for n in range(5)
    }
    inbox = Inbox(spark, build.write_files(tmp_path / "inbox", files))
    num_ingested = sum(
        islice(ingest.ingest_in_commits(inbox, store, files_per_commit=2), commits)
    )
    assert len(executed_plans.having("list_files")) == 1
    assert not executed_plans.having("Limit|TakeOrdered")
    assert ingest.ingest_pending_files(inbox, store) == 5 - num_ingested
    expected = [(name, "loaded", n, n) for n, name in enumerate(files)]
    assert_same_rows(ingest.ledger_report(store.snapshot()), expected)


def test_deduplication_keeps_one_product_per_name(spark, tmp_path, store):
    products = [(7, "A"), (3, "A"), (4, "a"), (6, None), (5, None)]
    data = Dataset(spark, build.write_tables(tmp_path, wh_products=products))
    duplicates.deduplicate(PRODUCTS, data.warehouse, store)
    assert_same_rows(store.read(PRODUCTS), [(3, "A"), (4, "a"), (5, None)])


def test_txn_deduplication_preserves_all_fields_of_first_record(spark, tmp_path):
    first_record = build.txn_record("a.xml", product=["Alpha", "Beta"], currency="EUR")
    data = Dataset(
        spark,
        build.write_tables(
            tmp_path, txn_records=[build.txn_record("b.xml"), first_record]
        ),
    )
    expected_df = data.txn_records.filter("source_file = 'a.xml'").selectExpr(
        "*", "2 AS a", "2 AS b"
    )
    assert_same_rows(cleaning.first_deliveries(data.txn_records), expected_df)


def test_delivery_without_rep_or_product_changes_does_not_scan_historical_amounts(
    spark, tmp_path, executed_plans
):
    tables = {"wh_products": [(1, "Alpha")], "txn_records": [build.txn_record()]}
    data = Dataset(spark, build.write_tables(tmp_path, **tables))
    copy_to_scratch_store(data, *WAREHOUSE_TABLES).apply(
        MARCH, apply_delivery, data.txn_records, data.rep_records
    )
    assert not executed_plans.having(r"(?s)changed_rep_id.*sale_id#")
