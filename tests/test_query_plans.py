"""Test the physical plan properties that performance at scale depends on."""

import re
from dataclasses import replace

import pytest

from tallyhouse import stages
from tallyhouse.plans import facts, reports
from tallyhouse.plans.screening import REJECTED_FILES
from tallyhouse.queries import report_steps
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.records import parse_feed_sales
from tallyhouse.tables import REP_FACTS
from tests.helpers import build
from tests.helpers.compare import assert_same_rows, explain_plan
from tests.helpers.plans import UNSCALABLE_OPERATORS


@pytest.fixture
def warehouse(spark, odd_dir):
    return Dataset(spark, odd_dir).warehouse


def test_rep_facts_prunes_sales_scan_to_three_columns(warehouse):
    expected_schema = "struct<rep_id:bigint,sale_date:date,total_amount:decimal(18,2)>"
    assert f"ReadSchema: {expected_schema}" in explain_plan(facts.rep_facts(warehouse))


def test_feed_scan_prunes_unused_nested_fields(spark, odd_dir):
    plan = explain_plan(
        parse_feed_sales(Dataset(spark, odd_dir).txn_records).select("total_amount")
    )
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == ["sale", "qty", "total", "amount"]


def test_report_year_filter_prunes_partitions(warehouse, store):
    facts.build_facts(warehouse, store, [REP_FACTS])
    plan = explain_plan(
        reports.filter_by_year(reports.rep_sales_by_year(store.read(REP_FACTS)), 2021)
    )
    assert re.search(r"PartitionFilters: .*sale_year#\d+ = 2021", plan)


def test_top_reps_applies_partial_limit_before_shuffle(warehouse):
    plan = explain_plan(
        reports.top_reps(reports.rep_sales_by_year(facts.rep_facts(warehouse)))
    )
    assert "row_number(), 5, Partial" in plan


def test_large_dimensions_are_not_broadcast(configure, warehouse):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    plan = explain_plan(facts.product_facts(warehouse))
    assert "SortMergeJoin" in plan
    broadcast_keys = re.findall(r"BroadcastHashJoin.*\nLeft keys \[\d\]: \[(\w+)", plan)
    assert set(broadcast_keys) == {"_key_hash"}


def test_small_files_share_partitions_and_excluded_files_are_not_read(spark, tmp_path):
    files = {
        f"orders-{index}.xml": build.txn_file(build.txn_xml()) for index in range(3000)
    }
    inbox = Inbox(spark, build.write_files(tmp_path, files)).pinned()
    assert (
        inbox.txns().rdd.getNumPartitions()
        <= 2 * spark.sparkContext.defaultParallelism + 1
    )
    assert replace(inbox, folder=tmp_path / "nothing to open here").reps().count() == 0


def test_inbox_is_listed_on_executors_once_per_load(spark, tmp_path, executed_plans):
    files = {
        name: ""
        for name in ("a.xml", "_b.xml", ".c.xml", "1:2.xml", "sub.xml/d.xml", "e.txt")
    }
    loaded = stages.load(
        spark, build.write_files(tmp_path / "in", files), tmp_path / "out"
    )
    assert_same_rows(
        loaded.read(REJECTED_FILES).select("source_file"), zip(list(files)[:4])
    )
    assert len(executed_plans.having("list_files")) == 1
    assert not executed_plans.having(
        rf"{UNSCALABLE_OPERATORS}|LocalTableScan \[source_file"
    )


def test_sorted_reports_return_rows_in_order(spark, odd_dir):
    for sign, descending in ((-1, True), (1, False)):
        rows = report_steps.sort_year_sales(spark, odd_dir, descending).collect()
        assert rows == sorted(
            rows, key=lambda r: (r.sale_year, sign * r.total_sales, r.rep_name)
        )
    rows = report_steps.sort_rep_year(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda row: (row.rep_name, row.sale_year))
