"""Export the warehouse as inbox XML files so that a full refresh preserves its history."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.filesystem import Folder, arrow_location
from tallyhouse.functions import parsing
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import unpack
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.store import Store
from tallyhouse.sources.xml import REP_LAYOUT, TXN_LAYOUT
from tallyhouse.tables import Table, Warehouse

UNEXPORTED_RECORDS = Table(
    "unexported_records",
    {
        "table_name": "string",
        "row_id": "bigint",
        "unwritable": "array<string>",
        "row": "string",
    },
    key=("table_name", "row_id"),
)

# Characters that XML 1.0 does not allow, even when escaped.
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# XML parsers normalize an unescaped carriage return to a line feed.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

_FILE_NUMBERS_PER_TASK = 10**9


def export_warehouse(
    warehouse: Warehouse, folder: str | os.PathLike, records_per_file: int = 10_000
) -> DataFrame:
    """Export all reps and sales as XML files that can be reloaded in the same order.

    Records that would not round-trip exactly are written to a store in the ``quarantine``
    subfolder instead, with the failing fields listed in ``unwritable``, and are returned.
    Any previous export is overwritten, and its stale files are truncated to zero records. Do not
    load the folder while the export is running.
    """
    if records_per_file < 1:
        raise ValueError("A file must hold at least one record")
    inbox = Inbox(warehouse.sales.sparkSession, folder)

    def export_records(records: DataFrame, marker: str, root_tag: str) -> DataFrame:
        prefix = f"{marker}-export-"
        result = materialize(
            _write_files(records, inbox, prefix, root_tag, records_per_file)
        )
        _truncate_stale_files(
            result.select("source_file").dropna(), inbox, prefix, root_tag
        )
        return result.where(F.isnull("source_file"))

    invalid_reps, invalid_sales = run_concurrently(
        inbox.spark,
        lambda: export_records(
            _serialize_reps(warehouse.reps), inbox.rep_marker, REP_LAYOUT.root
        ),
        lambda: export_records(
            _serialize_txns(warehouse), inbox.sales_marker, TXN_LAYOUT.root
        ),
    )
    quarantine = Store(inbox.spark, f"{os.fspath(folder)}/quarantine")
    quarantine.publish({UNEXPORTED_RECORDS: invalid_reps.unionByName(invalid_sales)})
    return quarantine.read(UNEXPORTED_RECORDS)


def _serialize_reps(reps: DataFrame) -> DataFrame:
    rate_text = F.format_string("%.9f", "commission")
    name = _xml_element(
        "name",
        _xml_text_element("first", "first_name"),
        _xml_text_element("sur", "last_name"),
    )
    fields = (
        name,
        _xml_text_element("territory", "territory"),
        _xml_element("commission", rate_text),
    )
    xml = _xml_element(
        "rep", *fields, rID=F.concat(F.lit("r"), _cast_to_string("rep_id"))
    )
    round_trip_values = {
        "rep_id": parsing.parse_id(_cast_to_string("rep_id")),
        "commission": parsing.parse_rate(rate_text),
    }
    return _validate_and_serialize(reps, "reps", "rep_id", xml, round_trip_values)


def _serialize_txns(warehouse: Warehouse) -> DataFrame:
    sales = lookup(warehouse.sales, warehouse.customers, "customer_id", "left")
    sales = lookup(
        sales, warehouse.products, "product_id", "left", sample_from=warehouse.sales
    )
    id_columns = ["customer_id", "product_id"]
    name_columns = ["product_name", "customer_name", "country"]
    sales = sales.select(
        *id_columns, *warehouse.sales.drop(*id_columns).columns, *name_columns
    )
    date_text = F.date_format("sale_date", "M/d/yyyy")
    sale = _xml_element(
        "sale",
        F.when(F.isnotnull("sale_date"), _xml_element("date", date_text)),
        _xml_text_element("product", "product_name"),
        _xml_element("qty", _cast_to_string("quantity")),
        _xml_element("total", _cast_to_string("total_amount")),
    )
    fields = (
        _xml_text_element("customer", "customer_name"),
        _xml_text_element("country", "country"),
        sale,
    )
    xml = _xml_element(
        "txn", *fields, txnID=_cast_to_string("txn_id"), repID=_cast_to_string("rep_id")
    )
    round_trip_values = {
        "txn_id": parsing.parse_id(_cast_to_string("txn_id")),
        "rep_id": parsing.parse_id(_cast_to_string("rep_id")),
        "sale_date": parsing.parse_date(date_text),
        "quantity": parsing.parse_units(_cast_to_string("quantity")),
        "total_amount": parsing.parse_money(_cast_to_string("total_amount")),
    }
    return _validate_and_serialize(sales, "sales", "sale_id", xml, round_trip_values)


def _validate_and_serialize(
    df: DataFrame,
    table_name: str,
    key: str,
    xml: Column,
    round_trip_values: dict[str, Column],
) -> DataFrame:
    """Serialize each row as XML, or as JSON if it has invalid text or fails a round-trip check.

    Rows are range-partitioned and sorted by ``key``. Serialization happens after that shuffle.
    """
    checks = {
        name: value.eqNullSafe(F.col(name)) for name, value in round_trip_values.items()
    }
    for name in (name for name, dtype in df.dtypes if dtype == "string"):
        checks[name] = F.is_valid_utf8(name) & ~F.col(name).rlike(
            _INVALID_XML_CHAR_PATTERN
        )
    invalid_fields = F.array_compact(
        F.array(*(F.when(~ok, name) for name, ok in checks.items()))
    )
    is_valid = F.size("unwritable") == 0
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    return sorted_df.withColumn("unwritable", invalid_fields).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("row_id"),
        "unwritable",
        F.when(is_valid, xml).alias("xml"),
        F.when(~is_valid, F.to_json(F.struct(*df.columns))).alias("row"),
    )


def _write_files(
    records: DataFrame, inbox: Inbox, prefix: str, root_tag: str, records_per_file: int
) -> DataFrame:
    """Stream each partition of ``records`` to files whose names preserve the sort order.

    Returns one row per written ``source_file``, plus the records whose ``xml`` is null. Files
    are written atomically, and a retried task rewrites the same files.
    """
    folder = Folder(inbox.spark, inbox.folder)
    folder.create()
    location, (header, footer) = folder.location, _xml_header_and_footer(root_tag)
    records = records.withColumn("source_file", F.lit(None).cast("string"))
    spark_schema = records.drop("xml").schema.toNullable()
    schema = to_arrow_schema(spark_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = arrow_location(location)
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        for file_no, chunks in groupby(
            _split_batches_by_file(batches, records_per_file), key=itemgetter(0)
        ):
            if file_no is None:
                yield from (
                    chunk.select(schema.names).cast(schema) for _, chunk in chunks
                )
                continue
            with filesystem.open_output_stream(temp_path) as file:
                file.write(header.encode())
                for _, chunk in chunks:
                    file.write(
                        "\n".join([*chunk["xml"].drop_null().to_pylist(), ""]).encode()
                    )
                    yield chunk.filter(chunk["xml"].is_null()).select(
                        schema.names
                    ).cast(schema)
                file.write(footer.encode())
            file_name = f"{prefix}{file_no:015d}.xml"
            filesystem.move(temp_path, f"{path}/{file_name}")
            yield pa.RecordBatch.from_pylist([{"source_file": file_name}], schema)

    return records.withColumn("task", F.spark_partition_id()).mapInArrow(
        write_partition, spark_schema
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], records_per_file: int
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Split batches at file boundaries. Rows before the first ``xml`` value get no file number."""
    records_written = 0
    for batch in filter(len, batches):
        running_count = records_written + np.cumsum(
            batch["xml"].is_valid().to_numpy(zero_copy_only=False)
        )
        file_indices, starts = np.unique(
            (running_count - 1) // records_per_file, return_index=True
        )
        base_file_no = batch["task"][0].as_py() * _FILE_NUMBERS_PER_TASK
        for index, (start, end) in zip(
            file_indices.tolist(), pairwise([*starts, len(batch)]), strict=True
        ):
            yield base_file_no + index if index >= 0 else None, batch[start:end]
        records_written = running_count[-1]


def _truncate_stale_files(
    written_files: DataFrame, inbox: Inbox, prefix: str, root_tag: str
) -> None:
    """Overwrite previously exported files not in ``written_files`` with empty XML documents."""
    exported_files = inbox.listing().where(
        F.col("source_file").rlike(rf"^{prefix}\d{{15}}\.xml$")
    )
    stale_files = materialize(
        exported_files.join(written_files, "source_file", "left_anti")
    )
    empty_xml = F.lit("".join(_xml_header_and_footer(root_tag))).alias("xml_text")
    unpack(
        stale_files.select(F.col("source_file").alias("file_path"), empty_xml),
        inbox.folder,
    )


def _xml_header_and_footer(root_tag: str) -> tuple[str, str]:
    """Return the XML header and footer that enclose a document's records."""
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag}>', f"</{root_tag}>\n"


def _xml_element(tag: str, *content: Column, **attributes: Column) -> Column:
    """Build an XML element, omitting null attributes and null content."""
    attrs = (
        F.concat(F.lit(f' {name}="'), value, F.lit('"'))
        for name, value in attributes.items()
    )
    return F.concat_ws(
        "", F.lit(f"<{tag}"), *attrs, F.lit(">"), *content, F.lit(f"</{tag}>")
    )


def _xml_text_element(tag: str, column: str) -> Column:
    """Build an escaped text element. Null yields null; an empty string yields an empty element."""
    text = F.col(column)
    for character, entity in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.when(F.isnotnull(column), _xml_element(tag, text))


def _cast_to_string(column: str) -> Column:
    return F.col(column).cast("string")
