"""Test that jobs shuffle each row at most once, even with hot keys. All records are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans import cleaning, product_analysis
from tallyhouse.queries.support import load_equivalent_sql
from tallyhouse.sources.dataset import Dataset
from tests.helpers import build
from tests.helpers.build import NOON, txn_record
from tests.helpers.compare import assert_same_rows, connect_duckdb
from tests.helpers.plans import count_shuffled_rows

# Large enough for sampling to distinguish hot keys from ordinary ones.
ROW_COUNT = 20_000
PRODUCTS = [(product_id, f"Product {product_id}") for product_id in range(10)]


@pytest.fixture
def dataset(spark, tmp_path):
    return lambda **tables: Dataset(
        spark, build.write_tables(tmp_path / "tables", **tables)
    )


def run_equivalent_sql(query_name, data):
    return (
        connect_duckdb(data.folder)
        .sql(load_equivalent_sql(query_name))
        .to_arrow_table()
    )


def build_sales_rows(sales):
    """Build sales table rows from (product ID, customer ID, day of 2021, units) tuples."""
    base_date = date(2020, 12, 31)
    return [
        (
            n,
            None,
            product_id,
            1,
            customer_id,
            day and base_date + timedelta(day),
            units,
            Decimal(1),
        )
        for n, (product_id, customer_id, day, units) in enumerate(sales)
    ]


def generate_random_sales(count):
    randint = random.Random(0).randint
    return [
        (randint(0, 9), randint(1, 500), randint(1, 90), randint(-2, 9))
        for _ in range(count)
    ]


def test_first_deliveries_shuffles_each_row_once(dataset):
    data = dataset(
        txn_records=[txn_record(position=n, txn_id=str(n)) for n in range(ROW_COUNT)]
    )
    assert count_shuffled_rows(cleaning.first_deliveries(data.txn_records)) == ROW_COUNT


def test_first_deliveries_aggregates_hot_key_before_shuffle(dataset):
    null_fields = dict.fromkeys(
        "txn_id rep_id customer country date product qty total".split()
    )
    hot_records = [
        txn_record(f"{n % 7}.xml", n, **null_fields) for n in range(ROW_COUNT // 2)
    ]
    unique_records = [
        txn_record(position=n, txn_id=str(n)) for n in range(ROW_COUNT // 2)
    ]
    data = dataset(txn_records=hot_records + unique_records)
    deduplicated_df = cleaning.first_deliveries(data.txn_records)
    assert 0.5 * ROW_COUNT <= count_shuffled_rows(deduplicated_df) < 0.51 * ROW_COUNT
    counts_df = deduplicated_df.select(
        "source_file", "record_no", "txn_id", "deliveries", "file_count"
    )
    assert_same_rows(counts_df, run_equivalent_sql("drop_resent_txns", data))


def test_first_deliveries_handles_nulls_duplicates_and_empty_input(dataset):
    data = dataset(
        txn_records=[
            *[txn_record("a.xml", 1, txn_id=None)] * 2,
            txn_record("b.xml", 1, NOON - timedelta(days=1), txn_id=None),
            txn_record("a.xml", 2, rep_id=None),
            txn_record("a.xml", 3, txn_id=""),
            txn_record("a.xml", 4, customer=None),
            txn_record("a.xml", 5, customer=[]),
            txn_record("c.xml", 1, customer=[None, "Birch"]),
            txn_record(None, None, None, txn_id="2"),
            txn_record("c.xml", 2, txn_id="2"),
        ]
    )
    deduplicated_df = cleaning.first_deliveries(data.txn_records)
    assert_same_rows(
        deduplicated_df.select("source_file", "record_no", "deliveries", "file_count"),
        [
            ("b.xml", 1, 3, 2),
            ("a.xml", 2, 1, 1),
            ("a.xml", 3, 1, 1),
            ("a.xml", 4, 3, 2),
            (None, None, 2, 2),
        ],
    )
    assert cleaning.first_deliveries(data.txn_records.limit(0)).isEmpty()


@pytest.mark.parametrize("hot_rows", [0, ROW_COUNT])
def test_trailing_demand_shuffles_sales_once_and_preaggregates_hot_key(
    dataset, hot_rows
):
    hot_sales = [(3, 7, 1 + n % 90, 1) for n in range(hot_rows)]
    data = dataset(
        wh_products=PRODUCTS,
        wh_sales=build_sales_rows(generate_random_sales(ROW_COUNT) + hot_sales),
    )
    demand_df = product_analysis.trailing_demand(data.warehouse)
    # Shuffled rows beyond ROW_COUNT are aggregates per product and day.
    assert ROW_COUNT <= count_shuffled_rows(demand_df) < 1.3 * ROW_COUNT
    assert_same_rows(demand_df, run_equivalent_sql("product_trailing_demand", data))


def test_trailing_demand_handles_nulls_duplicates_and_empty_input(dataset, as_if_large):
    duplicate_sales = [(1, 5, 1, 2), (1, 5, 29, 1), (1, 5, 58, -1)] * 3
    incomplete_sales = [
        (1, None, 57, 4),
        (2, None, 1, 0),
        (None, 5, 1, 1),
        (99, 5, 1, 1),
        (1, 6, None, 1),
    ]
    data = dataset(
        wh_products=PRODUCTS,
        wh_sales=build_sales_rows(duplicate_sales + incomplete_sales),
    )
    assert_same_rows(
        product_analysis.trailing_demand(data.warehouse),
        [
            (1, date(2021, 1, 1), 6, 6, 1),
            (1, date(2021, 1, 29), 3, 3, 1),
            (1, date(2021, 2, 26), 4, 4, 0),
            (1, date(2021, 2, 27), -3, 1, 1),
            (2, date(2021, 1, 1), 0, 0, 0),
        ],
    )
    warehouse_without_sales = data.warehouse._replace(sales=data.sales.limit(0))
    assert product_analysis.trailing_demand(warehouse_without_sales).isEmpty()
