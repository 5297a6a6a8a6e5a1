from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

from tallyhouse import cli, stages
from tallyhouse.plans.export import UNEXPORTED_RECORDS, export_warehouse
from tallyhouse.queries import loading
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.store import Store
from tallyhouse.tables import REPS, SALES
from tests.helpers import build
from tests.helpers.compare import assert_same_rows

DAY = date(2020, 2, 29)
AMOUNT = Decimal("-999999999.99")


def test_xml_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "a\r\nb\r",
        "\t<&amp;]]>'\"",
        "é",
        "é \N{HERB}\x85",
        "x" * 5000,
    ]
    rates = [0.0, 1e-9, -0.5, 999999999.5, 0.1, 1.25, 100.0, 0.07]
    reps = [(n, text, text, text, rates[n]) for n, text in enumerate(texts)]
    sales = [
        (10 * n, 10**18 - 1, n, n, n, DAY, -999_999_999, AMOUNT)
        for n in range(len(texts))
    ]
    data_dir = build.write_tables(
        tmp_path,
        wh_products=list(enumerate(texts)),
        wh_customers=[(n, text, text) for n, text in enumerate(texts)],
        wh_reps=reps,
        wh_sales=[*sales, (-1, None, 99, 99, None, None, 0, Decimal(0))],
    )
    expected = [
        (n + 2, 10**18 - 1, n, *[text] * 3, DAY, -999_999_999, AMOUNT, *reps[n][1:])
        for n, text in enumerate(texts)
    ]
    expected += [(1, None, 99, *[None] * 4, 0, 0, *[None] * 4)]
    assert_same_rows(loading.export_warehouse_xml(spark, data_dir), expected)


def test_export_overwrites_previous_output_and_quarantines_invalid_records(
    spark, tmp_path
):
    inbox = str(tmp_path / "inbox")

    def run_export(dir_name, **tables):
        data_dir = build.write_tables(tmp_path / dir_name, **tables)
        assert cli.main(["export", data_dir, inbox, "--records-per-file", "2"]) == 0

    run_export("first", wh_sales=[(n, n, 1, 1, 1, DAY, 1, AMOUNT) for n in range(5)])
    assert len(list((tmp_path / "inbox").glob("*.xml"))) == 3
    run_export(
        "second",
        wh_products=[(2, "bell\x07")],
        wh_reps=[(1, "Ada", None, None, 1e-10), (-2, "Bo", None, "￿", float("nan"))],
        wh_sales=[
            (1, 77, 1, 1, 1, date(1, 1, 1), 1, AMOUNT),
            (2, -1, 2, 10**18, 1, DAY, 10**9, Decimal(10**9)),
        ],
    )
    loaded = stages.load(spark, inbox, tmp_path / "warehouse", strict=True)
    assert_same_rows(loaded.read(SALES).select("sale_id", "txn_id"), [(1, 77)])
    assert loaded.read(REPS).isEmpty()
    assert_same_rows(
        Store(spark, f"{inbox}/quarantine").read(UNEXPORTED_RECORDS).drop("row"),
        [
            ("reps", 1, ["commission"]),
            ("reps", -2, ["rep_id", "commission", "territory"]),
            (
                "sales",
                2,
                ["txn_id", "rep_id", "quantity", "total_amount", "product_name"],
            ),
        ],
    )


def test_export_writes_ranges_in_order_without_shuffling_xml(
    spark, tmp_path, as_if_large, executed_plans
):
    sales = [
        (n, n if n % 5 else -1, 1, 1, 1, DAY, 1, AMOUNT) for n in reversed(range(60))
    ]
    data_dir = build.write_tables(tmp_path / "tables", wh_sales=sales)
    unexported_df = export_warehouse(
        Dataset(spark, data_dir).warehouse, tmp_path / "inbox", 7
    )
    files = sorted((tmp_path / "inbox").glob("*.xml"))
    ids = [
        [int(txn.get("txnID")) for txn in ElementTree.parse(file).getroot()]
        for file in files
    ]
    assert [n for file_txn_ids in ids for n in file_txn_ids] == [
        n for n in range(60) if n % 5
    ]
    assert all(1 <= len(file_txn_ids) <= 7 for file_txn_ids in ids)
    assert_same_rows(unexported_df.select("row_id"), zip(range(0, 60, 5)))
    write_plans = executed_plans.having("write_records")
    assert len(write_plans) == 2
    assert not any("xml#" in plan.partition("Exchange")[2] for plan in write_plans)
