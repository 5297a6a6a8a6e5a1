"""Test that both XML parsing paths match a strict parser. All malformed input is synthetic."""

import random

import pytest
from pyspark.errors import PythonException

from tallyhouse.plans.salvage import salvage_txns
from tallyhouse.sources.archive import ArchivedInbox, pack, unpack
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.records import drop_placeholder_rows, xml_txns
from tallyhouse.sources.xml import TXN_LAYOUT, _route_by_parser
from tests.helpers import build, plain_load
from tests.helpers.compare import assert_same_rows, explain_plan

TYPICAL_DOCUMENT = build.txn_file(
    build.txn_xml(customer=["Cole & Co", "second"], country=""),
    f"<!-- withdrawn - {build.txn_xml()} -->",
    "<txn repID='2' txnID='3'>\n <customer><![CDATA[A <b> & c]]></customer><country/>\n"
    ' <sale><product>G&#228;mma </product><total currency="EUR">\t1.5 </total></sale>\n'
    " <remark>by phone</remark>\n</txn>",
)

EDGE_CASE_RECORDS = [
    "<txn/>",
    "<txn><customer>A <b>B</b> C</customer><country> </country></txn>",
    "<txn><Customer>other tag</Customer><customer>a\r\nb&#13;</customer></txn>",
    "<txn TXNID='1' repID=' a\tb '><sale><total currency=''/></sale></txn>",
    "<txn><sale><total> </total></sale></txn>",
    "<txn><sale><total>1<!-- note -->2</total></sale></txn>",
    "<txn><sale><qty>1</qty></sale><sale><qty>2</qty><date>d</date></sale></txn>",
    "<txn><note><customer>hidden</customer></note><qty>1</qty></txn>",
    "<txn><customer>X<country>Y</country></customer></txn>",
    "<txn txnID='1'><txn txnID='2'><qty>1</qty></txn></txn>",
    "<txn><txn>inner</txn></txn>",
    "<txn><customer><![CDATA[</customer></txn><txn>]]></customer></txn>",
    "<batch><txn repID='1'/></batch><?note <txn/> ?><txnote/>",
    "<txn txnID='1' txnID='2'></txn>",
    "<txn><customer>&#0;</customer></txn>",
    "<txn><customer>&#55296;</customer></txn>",
    "<txn><customer>&nbsp;</customer></txn>",
    "<txn><customer>\x01</customer></txn>",
    "<txn><customer>]]></customer></txn>",
    "<txn><remark>a</note></txn>",
    "<!-- a -- b --><txn></txn>",
]

EDGE_CASE_DOCUMENTS = [
    b"",
    b" \n",
    b"<txns></txns>",
    b"<txns></txns></txns>",
    TYPICAL_DOCUMENT.encode() + b"junk",
    b"\n" + TYPICAL_DOCUMENT.encode(),
    TYPICAL_DOCUMENT.encode("utf-8-sig"),
    TYPICAL_DOCUMENT.replace("?>", " standalone='yes' ?><!-- export -->").encode(),
    TYPICAL_DOCUMENT.replace("UTF-8", "UTF-16").encode("utf-16"),
    TYPICAL_DOCUMENT.replace("UTF-8", "ISO-8859-1")
    .replace("phone", "télé")
    .encode("latin-1"),
    TYPICAL_DOCUMENT.replace("phone", "télé").encode("latin-1"),
    b'<!DOCTYPE txns [<!ENTITY a "Acme">]><txns><txn><customer>&a;</customer></txn></txns>',
]


def generate_mutations(text, count):
    rng = random.Random(1)
    for _ in range(count):
        pos = rng.randrange(len(text))
        inserted = rng.choice(
            ["", "", *"<>&\"'/ -]x", "</txn>", "<sale>", "<a/>", "<!---->"]
        )
        yield (
            text[:pos] + inserted + text[pos + rng.choice([0, 1, 1, 7, 10_000]) :]
        ).encode()


def generate_rearranged_records(count):
    """Generate well-formed, single-record documents with random text and some misplaced tags."""
    rng = random.Random(2)
    texts = [
        "a",
        " ",
        "\r\n",
        "&amp;",
        "&#133;",
        "<![CDATA[ ]]>",
        "\N{HERB}",
        "null",
        "b" * 9000,
    ]
    child_tags = {
        "txn": ["customer", "country", "sale"],
        "sale": ["date", "product", "qty", "total"],
    }
    all_tags = [*child_tags["txn"], *child_tags["sale"], "txn", "remark"]

    def generate_text():
        return "".join(rng.choices(texts, weights=[9] * 8 + [1], k=rng.randrange(4)))

    def generate_element(tag):
        attr_names = {"txn": ["txnID", "repID"], "total": ["currency"]}.get(tag, [])
        attr_values = ["", "1", " \t", "\N{HERB}\N{HERB}", None]
        attributes = build.format_attributes(
            **{name: rng.choice(attr_values) for name in attr_names}
        )
        tags = (
            rng.choices(child_tags[tag] * 9 + all_tags, k=rng.randrange(5))
            if tag in child_tags
            else []
        )
        content = (
            "".join(map(generate_element, tags))
            if tag in child_tags
            else generate_text()
        )
        return f"<{tag}{attributes.replace('&#9;', chr(9))}>{content}</{tag}>"

    return [build.txn_file(generate_element("txn")).encode() for _ in range(count)]


def documents(spark, contents):
    rows = [(str(index), content) for index, content in enumerate(contents)]
    return spark.createDataFrame(rows, "source_file string, content binary")


@pytest.mark.parametrize("any_depth", [False, True])
def test_matches_strict_parser(spark, any_depth):
    contents = [
        *(build.txn_file(record).encode() for record in EDGE_CASE_RECORDS),
        *EDGE_CASE_DOCUMENTS,
        *generate_mutations(TYPICAL_DOCUMENT, 3000),
        *generate_rearranged_records(3000),
    ]
    expected = []
    for index, content in enumerate(contents):
        records = plain_load.records(content, "txn")
        rows = [
            (n, *plain_load.raw_txn(r, any_depth))
            for n, r in enumerate(records or [], 1)
        ]
        expected += [
            (str(index), records is not None, *row) for row in rows or [[None] * 10]
        ]
    parsed_df = xml_txns(documents(spark, contents), any_depth=any_depth)
    assert_same_rows(parsed_df.drop("product_names"), expected)


def test_typical_documents_are_parsed_in_jvm(spark):
    large_document = build.txn_file(*[build.txn_xml(customer="x & y " * 5)] * 20_000)
    routed_df = _route_by_parser(
        documents(spark, [TYPICAL_DOCUMENT.encode(), large_document.encode()]),
        TXN_LAYOUT,
        False,
    )
    assert_same_rows(
        routed_df.selectExpr("size(text)", "parsed IS NULL"),
        [(2, True), (20_000, True)],
    )


@pytest.mark.parametrize("archived", [False, True])
def test_oversized_file_is_repartitioned_and_preserves_record_order(
    spark, tmp_path, monkeypatch, archived
):
    monkeypatch.setattr("tallyhouse.sources.xml._SPREAD_FROM_BYTES", 1000)
    files = {
        "large.xml": build.txn_file(
            *(build.txn_xml(txn_id) for txn_id in range(1, 201))
        ),
        "small.xml": build.txn_file(build.txn_xml(1)),
    }
    inbox = Inbox(spark, build.write_files(tmp_path, files))
    txns_df = drop_placeholder_rows(
        (ArchivedInbox(pack(inbox)) if archived else inbox).txns()
    )
    expected = [("large.xml", record_no, str(record_no)) for record_no in range(1, 201)]
    assert "Exchange" in explain_plan(txns_df)
    assert_same_rows(
        txns_df.select("source_file", "record_no", "txn_id"),
        [*expected, ("small.xml", 1, "1")],
    )


def test_inbox_path_allows_special_characters(spark, tmp_path):
    inbox_dir = build.write_files(
        tmp_path / "in [2024] 5%", {"a.xml": build.txn_file(build.txn_xml())}
    )
    assert Inbox(spark, inbox_dir + "/").txns().count() == 1


def test_pack_unpack_round_trip_preserves_bytes(spark, tmp_path):
    files = {
        f"{index} ü.xml": content for index, content in enumerate(EDGE_CASE_DOCUMENTS)
    }
    files |= {"_first.xml": b"<a/>", ".second.xml": b"<b/>", "10:30.xml": b"<c/>"}
    archive_df = pack(Inbox(spark, build.write_files(tmp_path / "inbox", files)))
    assert unpack(archive_df, tmp_path / "copy") == len(files)
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "copy").iterdir()
    } == files


def test_unpack_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    archive_df = spark.range(100, numPartitions=1).selectExpr(
        "id || '.xml' AS file_path", "repeat(id, 100000) AS xml_text"
    )
    original_map_in_arrow = type(archive_df).mapInArrow

    def map_with_size_check(df, write, schema):
        def check_batch_size(batch):
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df, lambda batches: write(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(archive_df), "mapInArrow", map_with_size_check)
    assert unpack(archive_df, tmp_path) == 100


def test_unpack_splits_large_document_across_batches(spark, tmp_path, monkeypatch):
    files = {
        "before.xml": "<a/>",
        "long.xml": "ä€b" * 1_000_000,
        "empty.xml": "",
        "after.xml": "c",
    }
    archive_df = spark.createDataFrame(
        list(files.items()), "file_path string, xml_text string"
    )
    original_map_in_arrow = type(archive_df).mapInArrow

    def map_with_size_check(df, write, schema):
        def check_batch_size(batch):
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df, lambda batches: write(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(archive_df), "mapInArrow", map_with_size_check)
    assert unpack(archive_df.coalesce(1), tmp_path) == len(files)
    assert {
        file.name: file.read_bytes().decode() for file in tmp_path.iterdir()
    } == files


def test_unpack_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../out.xml", "<a/>")], "file_path string, xml_text string"
    )
    with pytest.raises(PythonException, match="outside the folder"):
        unpack(archive_df, tmp_path / "inbox")
    assert not (tmp_path / "out.xml").exists()


@pytest.mark.parametrize("spread", [False, True])
def test_salvage_recovers_records_from_malformed_documents(spark, spread):
    txn1, txn2, txn3 = (build.txn_xml(txn_id) for txn_id in (1, 2, 3))
    valid_document = build.txn_file(txn1, txn2, txn3)
    txn_with_ampersands = txn2.replace("Birch", "R & D &amp; <![CDATA[& ]]>Q&A")
    contents = [
        valid_document,
        valid_document.removesuffix("</txns>\n"),
        valid_document[:-30],
        build.txn_file(txn1, txn2.replace("</txn>", "</entry>"), txn3),
        build.txn_file(f"<!-- {txn1} -->", txn_with_ampersands),
        f"<txns>{txn1}<!-- {txn2}",
        "",
    ]
    salvaged_df = salvage_txns(
        documents(spark, [text.encode() for text in contents]), spread=spread
    )
    intact_ids_by_file = {"1": [1, 2, 3], "2": [1, 2], "3": [1, 3], "5": [1]}
    expected = [
        (file, n, n, "Birch", False)
        for file, txn_ids in intact_ids_by_file.items()
        for n in txn_ids
    ]
    assert_same_rows(
        salvaged_df.select(
            "source_file", "record_no", "txn_id", "customer_name", "repaired"
        ),
        [*expected, ("4", 1, 2, "R & D & & Q&A", True)],
    )
