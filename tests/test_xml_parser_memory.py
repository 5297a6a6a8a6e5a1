"""Test that the strict XML parser uses bounded memory. All malformed input is synthetic."""

import tracemalloc
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import xml
from tallyhouse.sources.records import xml_product_tags, xml_txns
from tests import test_xml_reader as samples
from tests.helpers import build, plain_load
from tests.helpers.compare import assert_same_rows


def test_peak_parser_memory_is_below_document_size():
    document = pa.py_buffer(build.txn_file(*[build.txn_xml()] * 30_000).encode())
    tracemalloc.start()
    try:
        assert sum(1 for _ in xml._iter_elements(document, "product")) == 30_000
        assert tracemalloc.get_traced_memory()[1] < len(document)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_preserves_order_and_text_of_nested_records(monkeypatch, step):
    monkeypatch.setattr(xml, "_PARSED_BYTES_AT_ONCE", step)
    text = (
        "<a><p>ä<p>2</p>3<b/>4</p>x<b><c/><p>5</p><c><p/></c></b><p>6</p></a>".encode()
    )
    actual = [
        "".join(element.itertext())
        for element in xml._iter_elements(pa.py_buffer(text), "p")
    ]
    assert actual == [
        "".join(p.itertext()) for p in ElementTree.fromstring(text).iter("p")
    ]


def test_truncated_large_document_is_rejected_entirely(spark):
    tags = "".join(f"<product>{n}</product>" for n in range(1, 10_001))
    rows = [
        ("cut", f"<txns>{tags}".encode()),
        ("whole", f"<txns><b>{tags}</b></txns>".encode()),
    ]
    documents_df = spark.createDataFrame(
        rows, "source_file string, content binary"
    ).coalesce(1)
    assert_same_rows(
        xml_product_tags(documents_df), [("whole", n, str(n)) for n in range(1, 10_001)]
    )


def test_large_document_is_parsed_incrementally(spark):
    content = build.txn_file("<batch/>", *[build.txn_xml()] * 30_000).encode()
    routed_df = xml._route_by_parser(
        samples.documents(spark, [content]), xml.TXN_LAYOUT, False
    )
    total_records, max_records_per_row = routed_df.selectExpr(
        "sum(size(parsed))", "max(size(parsed))"
    ).first()
    assert total_records == 30_000
    assert max_records_per_row < 3000


@pytest.mark.parametrize("spread", [False, True])
def test_parser_handles_arbitrary_slice_boundaries(
    spark, monkeypatch, configure, spread
):
    monkeypatch.setattr("tallyhouse.sources.slices.SLICE_BYTES", 7)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    contents = [
        *(build.txn_file(record).encode() for record in samples.EDGE_CASE_RECORDS),
        *samples.EDGE_CASE_DOCUMENTS,
        *samples.generate_mutations(samples.TYPICAL_DOCUMENT, 100),
        b"<txns><batch/></txns>",
    ]
    expected = []
    for index, content in enumerate(contents):
        records = plain_load.records(content, "txn")
        rows = [
            (n, *plain_load.raw_txn(r, False)) for n, r in enumerate(records or [], 1)
        ]
        expected += [
            (str(index), records is not None, *row) for row in rows or [[None] * 10]
        ]
    expected.append((str(len(contents)), False, *[None] * 10))
    parsed_df = xml_txns(samples.documents(spark, [*contents, None]), spread=spread)
    assert_same_rows(parsed_df.drop("product_names"), expected)


def test_unclosed_record_does_not_buffer_rest_of_document():
    unclosed_record = build.txn_xml().replace("</txn>", "")
    document = pa.py_buffer(
        build.txn_file(unclosed_record, *[build.txn_xml()] * 30_000).encode()
    )
    slices = [
        document[start : start + 65_536] for start in range(0, len(document), 65_536)
    ] * 2
    tracemalloc.start()
    try:
        results = list(xml._parse_slices(len(slices), iter(slices), "txn", str))
        assert tracemalloc.get_traced_memory()[1] < len(document)
    finally:
        tracemalloc.stop()
    assert len(results) == len(slices)
    assert [result for result in results if result != (None, None)] == [(0, None)]


def test_arrow_batch_size_is_bounded_for_large_document(spark, monkeypatch):
    def measure_slice_length(slice_count, slice_col, *_):
        return F.struct(F.length(slice_col).alias("before"), F.array().alias("parsed"))

    monkeypatch.setattr(xml, "_parse_strictly", measure_slice_length)
    content = build.txn_file("<batch/>", *[build.txn_xml()] * 3000).encode()
    routed_df = xml._route_by_parser(
        samples.documents(spark, [content]), xml.TXN_LAYOUT, False
    )
    total_bytes, max_slice_bytes = routed_df.selectExpr(
        "sum(before)", "max(before)"
    ).first()
    assert total_bytes == 2 * len(content)
    assert (
        max_slice_bytes
        * int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        < 16 << 20
    )


def test_slice_rows_do_not_duplicate_fast_path_prefix(spark, monkeypatch):
    def measure_extra_columns(*_):
        extra_columns_json = F.to_json(
            F.expr("struct(* EXCEPT (source_file, content, slices, slice))")
        )
        return F.struct(
            F.length(extra_columns_json).alias("before"), F.array().alias("parsed")
        )

    monkeypatch.setattr(xml, "_parse_strictly", measure_extra_columns)
    content = build.txn_file(*[build.txn_xml()] * 3000, "<batch/>").encode()
    routed_df = xml._route_by_parser(
        samples.documents(spark, [content]), xml.TXN_LAYOUT, False
    )
    assert routed_df.selectExpr("sum(before)").first()[0] < len(content)
