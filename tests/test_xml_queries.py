"""Check the XML queries against a pure-Python reference implementation of the load."""

from collections import Counter
from functools import partial

import pytest

from tallyhouse.queries import load_steps, loading, reporting, streams
from tests.helpers import build
from tests.helpers.compare import assert_same_rows
from tests.helpers.plain_load import (
    ReferenceLoad,
    assign_surrogate_keys,
    raw_rep,
    raw_txn,
    records,
    text_of,
    typed_txn,
)


@pytest.fixture(scope="module")
def data_dir(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def plain(data_dir):
    return ReferenceLoad(data_dir)


def build_warehouse_sales(reference):
    return [
        (sale_id, txn_id, rep_id, product, customer, country, *measures)
        for sale_id, (
            _,
            _,
            txn_id,
            rep_id,
            customer,
            country,
            product,
            *measures,
        ) in enumerate(reference.sales(), 1)
    ]


def highest(data_dir, table, key):
    return max(row[key] for row in build.read_table(data_dir, table))


def test_file_validation_results(spark, data_dir, plain):
    expected = [(name, *result) for name, result in plain.verdicts.items()]
    assert {row[1] for row in expected} == {
        "ok",
        "ill_formed",
        "bad_value",
        "duplicate_key",
    }
    assert_same_rows(loading.validate_xml_files(spark, data_dir), expected)


def test_scan_raw_transactions(spark, data_dir, plain):
    expected = plain.rows(plain.txn_files, "txn", raw_txn)
    assert_same_rows(loading.scan_txns_xml(spark, data_dir), expected)
    expected_customers = [row[:2] + row[4:6] for row in expected]
    assert_same_rows(load_steps.scan_customers_xml(spark, data_dir), expected_customers)


def test_scan_raw_reps(spark, data_dir, plain):
    expected = plain.rows(plain.rep_files, "rep", raw_rep)
    assert_same_rows(loading.scan_reps_xml(spark, data_dir), expected)


def test_scan_product_tags(spark, data_dir, plain):
    expected = plain.rows(
        plain.txn_files, "product", lambda element: [text_of(element)]
    )
    assert_same_rows(load_steps.scan_products_xml(spark, data_dir), expected)


def test_scan_product_tags_at_any_depth(spark, tmp_path):
    nested_xml = build.txn_file(
        "<txn><sale><product>A</product></sale><product/></txn>",
        "<product> C</product>",
    )
    files = [
        ("a.xml", build.NOON, nested_xml),
        ("b.xml", build.NOON, build.txn_file(build.xml_tags("product", ["", "D"]))),
    ]
    actual = load_steps.scan_products_xml(
        spark, build.write_tables(tmp_path, xml_files=files)
    )
    expected = [("a.xml", 1, "A"), ("a.xml", 2, ""), ("a.xml", 3, " C")]
    assert_same_rows(actual, [*expected, ("b.xml", 1, ""), ("b.xml", 2, "D")])


def test_extract_attributes(spark, data_dir, plain):
    expected = [
        *plain.rows(
            plain.txn_files, "txn", lambda record: ("txnID", record.get("txnID"))
        ),
        *plain.rows(
            plain.txn_files, "txn", lambda record: ("repID", record.get("repID"))
        ),
        *plain.rows(plain.rep_files, "rep", lambda record: ("rID", record.get("rID"))),
    ]
    assert_same_rows(load_steps.xml_attributes(spark, data_dir), expected)


def test_extract_records_from_any_layout(spark, data_dir, plain):
    txns = plain.rows(
        plain.archive, "txn", lambda record: raw_txn(record, any_depth=True)[:-1]
    )
    assert_same_rows(loading.extract_txns_any_layout(spark, data_dir), txns)
    reps = plain.rows(plain.rep_files, "rep", partial(raw_rep, any_depth=True))
    assert_same_rows(load_steps.xml_first_text(spark, data_dir), reps)


def test_profile_layouts_of_full_archive(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    node_counts = Counter()
    empty_counts = Counter()

    def visit(element, parent_path):
        path = f"{parent_path}/{element.tag}"
        content_by_path = {
            f"{path}/@{name}": value for name, value in element.attrib.items()
        }
        content_by_path[path] = element.text or len(element)
        node_counts.update(content_by_path.keys())
        empty_counts.update(
            name for name, content in content_by_path.items() if not content
        )
        for child in element:
            visit(child, path)

    for document in ReferenceLoad(data_dir).archive.values():
        for root in (records(document, "*") or [])[:1]:
            visit(root, "")
    profile_df = loading.profile_xml_layouts(spark, data_dir)
    expected = [
        (path, count, empty_counts[path]) for path, count in node_counts.items()
    ]
    assert_same_rows(
        profile_df.select("node_path", "node_count", "empty_count"), expected
    )


def test_union_of_files_and_feed(spark, data_dir, plain):
    union_df = load_steps.union_files(spark, data_dir)
    expected_inbox_rows = plain.rows(plain.sales_files, "txn", typed_txn)
    assert_same_rows(
        union_df.filter("channel = 'inbox'").drop("channel"), expected_inbox_rows
    )
    assert union_df.filter("channel = 'feed'").count() == len(
        build.read_table(data_dir, "txn_records")
    )


def test_load_reps(spark, data_dir, plain):
    assert_same_rows(loading.load_reps(spark, data_dir), plain.reps.values())


def test_load_products(spark, data_dir, plain):
    expected = [
        (key, name)
        for name, key in assign_surrogate_keys(plain.staged_products()).items()
    ]
    assert_same_rows(loading.load_products(spark, data_dir), expected)


def test_load_customers(spark, data_dir, plain):
    expected = [
        (key, *customer)
        for customer, key in assign_surrogate_keys(plain.staged_customers()).items()
    ]
    assert_same_rows(loading.load_customers(spark, data_dir), expected)


def test_load_sales(spark, as_if_large, data_dir, plain):
    assert_same_rows(
        loading.load_warehouse(spark, data_dir), build_warehouse_sales(plain)
    )


def test_load_sales_directly_from_archive(spark, data_dir, plain):
    assert_same_rows(
        loading.load_warehouse_from_archive(spark, data_dir),
        build_warehouse_sales(plain),
    )


def test_load_sales_with_full_archive(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        loading.load_warehouse(spark, data_dir),
        build_warehouse_sales(ReferenceLoad(data_dir)),
    )


def test_strict_load_and_retry(spark, data_dir, plain):
    row_counts = {
        "products": len(set(plain.staged_products())),
        "customers": len(set(plain.staged_customers())),
        "reps": len(plain.reps),
        "sales": len(plain.sales()),
    }
    expected = [
        (1, name, False, len(build.read_table(data_dir, f"wh_{name}")))
        for name in row_counts
    ]
    expected += [(2, name, True, count) for name, count in row_counts.items()]
    assert_same_rows(loading.load_all_or_nothing(spark, data_dir), expected)


def test_strict_load_reads_only_reps_when_file_name_matches_both_patterns(
    spark, tmp_path
):
    file = (
        "pharmaReps-pharmaSalesTxn.xml",
        build.NOON,
        build.txn_file(build.rep_xml(), build.txn_xml()),
    )
    counts_df = loading.load_all_or_nothing(
        spark, build.write_tables(tmp_path, xml_files=[file])
    )
    assert_same_rows(
        counts_df.filter("row_count > 0"), [(1, "reps", True, 1), (2, "reps", True, 1)]
    )


def test_ledger_after_resuming_interrupted_load(spark, data_dir, plain):
    counts, amounts = Counter(), Counter()
    for name, *_, amount in plain.sales():
        counts[name] += 1
        amounts[name] += amount
    loaded_files = set(plain.accepted(plain.sales_files))
    expected = [
        (
            name,
            "loaded" if name in loaded_files else "rejected",
            counts[name],
            amounts[name],
        )
        for name in plain.sales_files
    ]
    assert_same_rows(loading.load_resume_after_stop(spark, data_dir), expected)


def test_streaming_xml_ingestion(spark, data_dir, plain):
    assert_same_rows(streams.stream_xml_ingest(spark, data_dir), plain.sales())


def test_top_reps_from_files(spark, data_dir, plain):
    totals = Counter()
    for _, _, _, rep_id, *_, sale_date, _, amount in plain.sales():
        if rep_id in plain.reps:
            name = " ".join(
                part for part in plain.reps[rep_id][1:3] if part is not None
            )
            totals[sale_date.year if sale_date else 0, name] += amount
    expected = []
    for year in {year for year, _ in totals}:
        ranked = sorted(
            (-total, name) for (y, name), total in totals.items() if y == year
        )
        expected += [
            (year, rank, name, -total)
            for rank, (total, name) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(reporting.xml_to_top_reps(spark, data_dir), expected)


def test_append_rep_files(spark, data_dir, plain):
    results = load_steps.write_reps(spark, data_dir).collect()
    expected = {
        name: plain.verdicts[name][0].replace("ok", "loaded")
        for name in plain.rep_files
    }
    assert {row.source_file: row.status for row in results} == expected
    assert sum(row.reps_added for row in results) == len(plain.reps)


def test_append_products(spark, data_dir, plain):
    next_id = highest(data_dir, "wh_products", "product_id") + 1
    expected = enumerate(plain.staged_products(), next_id)
    assert_same_rows(load_steps.write_products(spark, data_dir), expected)


def test_append_customers(spark, data_dir, plain):
    next_id = highest(data_dir, "wh_customers", "customer_id") + 1
    expected = [
        (key, *customer)
        for key, customer in enumerate(plain.staged_customers(), next_id)
    ]
    assert_same_rows(load_steps.write_customers(spark, data_dir), expected)


def test_append_sales(spark, data_dir, plain):
    ids = {}
    for table in ("wh_products", "wh_customers"):
        for key, *natural_key in sorted(
            tuple(row.values()) for row in build.read_table(data_dir, table)
        ):
            ids.setdefault(tuple(natural_key), key)
    ids.pop((None,), None)
    max_sale_id = highest(data_dir, "wh_sales", "sale_id")
    expected = [
        (
            max_sale_id + offset,
            txn_id,
            ids.get((product,)),
            rep_id,
            ids.get((customer, country)),
            *measures,
        )
        for offset, txn_id, rep_id, product, customer, country, *measures in build_warehouse_sales(
            plain
        )
    ]
    assert_same_rows(load_steps.write_sales(spark, data_dir), expected)
