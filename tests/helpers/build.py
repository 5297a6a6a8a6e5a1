"""Builders for small test inputs: XML documents, feed records and Parquet tables."""

from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

STRING_LIST = pa.list_(pa.string())
TIMESTAMP = pa.timestamp("us", "UTC")
LINEAGE_COLUMNS = {
    "source_file": pa.string(),
    "record_no": pa.int64(),
    "arrived_at": TIMESTAMP,
}
TOTALS_TYPE = pa.list_(pa.struct({"amount": pa.string(), "currency": pa.string()}))
SCHEMAS = {
    "xml_files": {
        "file_path": pa.string(),
        "arrived_at": TIMESTAMP,
        "xml_text": pa.string(),
    },
    "txn_records": {
        **LINEAGE_COLUMNS,
        "txn_id": pa.string(),
        "rep_id": pa.string(),
        "customer_name": STRING_LIST,
        "country": STRING_LIST,
        "sale": pa.struct(
            {
                "sale_date": STRING_LIST,
                "product_name": STRING_LIST,
                "qty": STRING_LIST,
                "total": TOTALS_TYPE,
            }
        ),
    },
    "rep_records": {
        **LINEAGE_COLUMNS,
        "rid": pa.string(),
        "person": pa.struct({"first_name": STRING_LIST, "last_name": STRING_LIST}),
        "territory": STRING_LIST,
        "commission": STRING_LIST,
    },
    "wh_products": {"product_id": pa.int64(), "product_name": pa.string()},
    "wh_customers": {
        "customer_id": pa.int64(),
        "customer_name": pa.string(),
        "country": pa.string(),
    },
    "wh_reps": {
        "rep_id": pa.int64(),
        **dict.fromkeys(["first_name", "last_name", "territory"], pa.string()),
        "commission": pa.float64(),
    },
    "wh_sales": {
        **dict.fromkeys(
            ["sale_id", "txn_id", "product_id", "rep_id", "customer_id"], pa.int64()
        ),
        "sale_date": pa.date32(),
        "quantity": pa.int32(),
        "total_amount": pa.decimal128(18, 2),
    },
}

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def write_tables(folder, **rows_by_table):
    """Write all input tables from lists of tuples. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def xml_tags(name, value):
    """Render a value or list of values as one XML element each, skipping None."""
    texts = value if isinstance(value, list) else [value]
    return "".join(
        f"<{name}>{escape(str(text))}</{name}>" for text in texts if text is not None
    )


def format_attributes(**values):
    attributes = {name: value for name, value in values.items() if value is not None}
    return "".join(
        f" {name}={quoteattr(str(value))}" for name, value in attributes.items()
    )


def txn_xml(
    txn_id=1,
    rep_id=1,
    customer="Birch",
    country="Peru",
    date="1/2/2021",
    product="Alpha",
    qty=1,
    total="1.00",
):
    customer_xml = xml_tags("customer", customer) + xml_tags("country", country)
    sale_xml = (
        xml_tags("date", date)
        + xml_tags("product", product)
        + xml_tags("qty", qty)
        + xml_tags("total", total)
    )
    return f"<txn{format_attributes(txnID=txn_id, repID=rep_id)}>{customer_xml}<sale>{sale_xml}</sale></txn>"


def rep_xml(rid="r1", first="Ada", last="Stone", territory="North", commission="0.1"):
    name_xml = f"<name>{xml_tags('first', first)}{xml_tags('sur', last)}</name>"
    details_xml = xml_tags("territory", territory) + xml_tags("commission", commission)
    return f"<rep{format_attributes(rID=rid)}>{name_xml}{details_xml}</rep>"


def txn_file(*records):
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<txns>\n'
        + "\n".join(records)
        + "\n</txns>\n"
    )


def rep_file(*records):
    return "<salesteam>" + "".join(records) + "</salesteam>"


def _as_list(value):
    return value if value is None or isinstance(value, list) else [value]


def txn_record(
    file="a.xml",
    position=1,
    arrived=NOON,
    *,
    txn_id="1",
    rep_id="1",
    customer="Birch",
    country="Peru",
    date="3/1/2025",
    product="Alpha",
    qty="1",
    total="1.00",
    currency="USD",
):
    amounts = _as_list(total)
    sale = {
        "sale_date": _as_list(date),
        "product_name": _as_list(product),
        "qty": _as_list(qty),
        "total": amounts
        and [{"amount": amount, "currency": currency} for amount in amounts],
    }
    return (
        file,
        position,
        arrived,
        txn_id,
        rep_id,
        _as_list(customer),
        _as_list(country),
        sale,
    )


def rep_record(
    file="a.xml",
    position=1,
    arrived=NOON,
    *,
    rid="r1",
    first="Ada",
    last="Stone",
    territory="North",
    commission="0.1",
):
    person = {"first_name": _as_list(first), "last_name": _as_list(last)}
    return (
        file,
        position,
        arrived,
        rid,
        person,
        _as_list(territory),
        _as_list(commission),
    )
