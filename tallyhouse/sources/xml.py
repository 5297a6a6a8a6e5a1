"""Parse records from XML documents.

A load must accept or reject each file as a whole and know each record's position in it. Spark's
XML file source supports neither, and it accepts files truncated after a record. Documents are
therefore handled as rows, and each is routed to one of two parsers:

* A *plain* document (nearly all of them) matches a regex that proves it is well-formed and
  splits it into records in one pass. ``from_xml`` parses those entirely inside the JVM.
* Any other document (malformed, nested differently, in another encoding, with markup inside a
  field) falls back to a strict parser in an Arrow UDF that returns the same schema. It receives
  the document in slices and emits each slice's records incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from tallyhouse.operators.spreading import across_tasks
from tallyhouse.sources.plain_xml import build_plain_xml_pattern
from tallyhouse.sources.slices import group_slices_by_document, slice_content

# Below this document size, redistributing the records is not worth the shuffle.
_SPREAD_FROM_BYTES = 2 << 20

# Spark sends a worker 10,000 rows per batch, so slices must be small to limit batch memory.
_PARSE_CHUNK_BYTES = 1 << 10

_PARSED_BYTES_AT_ONCE = 128 << 10
_RECORDS_PER_BATCH = 1000

# Not a valid XML name, so a parser searching for it retains no elements.
_NO_TAG = "no such tag"


@dataclass(frozen=True)
class Layout:
    """The root tag, record tag and ``from_xml`` record schema of a document type.

    Fields are arrays because a tag may repeat; a bare struct is an element that groups fields.
    """

    root: str
    tag: str
    schema: str


TXN_LAYOUT = Layout(
    root="txns",
    tag="txn",
    schema="_txnID string, _repID string, customer array<string>, country array<string>,"
    " sale struct<date: array<string>, product: array<string>, qty: array<string>,"
    " total: array<struct<_VALUE: string, _currency: string>>>",
)

REP_LAYOUT = Layout(
    root="salesteam",
    tag="rep",
    schema="_rID string, name struct<first: array<string>, sur: array<string>>,"
    " territory array<string>, commission array<string>",
)

PRODUCT_LAYOUT = Layout(root="txns", tag="product", schema="_VALUE string")


def read_records(
    documents: DataFrame,
    layout: Layout,
    *,
    any_depth: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Parse ``documents`` (``source_file``, binary ``content``) into one row per record.

    Replaces ``content`` with ``well_formed``, a 1-based ``record_no`` and the ``record`` struct.
    A document that is malformed or has no records produces one row with a null ``record_no``.
    Records are matched at any depth. With ``any_depth`` their fields are too, rather than only
    at the paths in the layout. ``spread`` repartitions the records before parsing their fields,
    for documents too large for a single task.
    """
    zipped = F.arrays_zip(
        *(F.coalesce(name, F.array()).alias(name) for name in ("text", "parsed"))
    )
    doc_cols = [*documents.drop("content").columns, "well_formed"]
    df = _route_by_parser(documents, layout, any_depth).select(
        *doc_cols, "before", F.posexplode_outer(zipped).alias("position", "item")
    )
    df = df.select(
        *doc_cols, (F.col("before") + F.col("position")).alias("position"), "item"
    )
    if spread:
        df = across_tasks(df, "position")
    parsed_text = F.from_xml(
        "item.text", layout.schema, {"ignoreSurroundingSpaces": "false"}
    )
    return df.select(
        *doc_cols,
        (F.col("position") + 1).alias("record_no"),
        F.coalesce("item.parsed", parsed_text).alias("record"),
    )


def read_balanced(
    reader: Callable[..., DataFrame],
    documents: DataFrame,
    total_bytes: int,
    largest_bytes: int,
) -> DataFrame:
    """Apply ``reader``, repartitioning the records of oversized documents to avoid skew.

    A document is oversized if its ``size_bytes`` exceeds one core's share of the total.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = max(total_bytes // cores, _SPREAD_FROM_BYTES)
    if largest_bytes <= threshold_bytes:
        return reader(documents.drop("size_bytes"))
    is_oversized = F.col("size_bytes") > threshold_bytes
    oversized_df = reader(documents.where(is_oversized).drop("size_bytes"), spread=True)
    return oversized_df.unionByName(
        reader(documents.where(~is_oversized).drop("size_bytes"))
    )


def ill_formed(documents: DataFrame) -> DataFrame:
    """Return the malformed XML documents. Plain transaction and rep documents skip parsing."""
    is_plain = _is_plain(_extract_fragments(TXN_LAYOUT), TXN_LAYOUT) | _is_plain(
        _extract_fragments(REP_LAYOUT), REP_LAYOUT
    )

    @F.arrow_udf("boolean")
    def is_malformed(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_is_ill_formed(content.as_buffer()) for content in contents], pa.bool_()
        )

    return documents.where(~is_plain).where(is_malformed("content"))


def _route_by_parser(
    documents: DataFrame, layout: Layout, any_depth: bool
) -> DataFrame:
    """Return records as XML ``text`` for plain documents and as ``parsed`` structs for the rest.

    A parsed document may span several rows, each with its record offset in ``before``.
    """
    # Drop an irregular document's fragments first, or they would be copied to each of its slices.
    text = F.when(
        _is_plain(F.col("pieces"), layout), F.slice("pieces", 1, F.size("pieces") - 1)
    )
    split_df = (
        documents.withColumn("pieces", _extract_fragments(layout))
        .withColumn("text", text)
        .drop("pieces")
    )
    schema = StructType.fromDDL(layout.schema)
    is_plain = F.col("text").isNotNull()
    slices = F.when(
        ~is_plain, slice_content(F.col("content"), passes=2, width=_PARSE_CHUNK_BYTES)
    )
    slices_df = split_df.select("*", F.inline_outer(slices))
    strict_result = _parse_strictly(
        F.col("slices"), F.col("slice"), layout.tag, schema, any_depth
    )
    routed_df = slices_df.withColumn("strictly", strict_result).select(
        *documents.drop("content").columns,
        "text",
        "strictly.*",
        (is_plain | F.col("strictly.parsed").isNotNull()).alias("well_formed"),
    )
    return routed_df.where(F.col("before").isNotNull())


def _extract_fragments(layout: Layout) -> Column:
    pattern = build_plain_xml_pattern(
        layout.root, layout.tag, StructType.fromDDL(layout.schema)
    )
    return F.regexp_extract_all(F.col("content").cast("string"), F.lit(pattern))


def _is_plain(fragments: Column, layout: Layout) -> Column:
    return F.try_element_at(fragments, F.lit(-1)).eqNullSafe(f"</{layout.root}>")


def _parse_strictly(
    count: Column, chunk: Column, tag: str, schema: StructType, any_depth: bool
) -> Column:
    """Run ``_parse_slices`` in an Arrow UDF, returning one result struct per slice."""
    result_schema = (
        StructType().add("before", LongType()).add("parsed", ArrayType(schema))
    )
    arrow_type = to_arrow_type(result_schema)
    convert = partial(_convert_element, kind=schema, any_depth=any_depth)

    @F.arrow_udf(result_schema)
    def parse_irregular_xml(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        rows = (
            row
            for counts, chunks in batches
            for row in zip(counts.fill_null(1).to_pylist(), chunks, strict=True)
        )
        buffer, buffer_size = [], 0
        for slice_count, chunks in group_slices_by_document(rows):
            for offset, records in _parse_slices(slice_count, chunks, tag, convert):
                buffer.append((offset, records))
                buffer_size += 1 + len(records or ())
                if buffer_size >= _RECORDS_PER_BATCH:
                    yield pa.array(buffer, arrow_type)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.array(buffer, arrow_type)

    # The UDF is stateful across slices, so the optimizer must not reorder or duplicate the call.
    return parse_irregular_xml.asNondeterministic()(count, chunk)


def _parse_slices(
    count: int, chunks: Iterator[pa.Buffer | None], tag: str, convert: Callable
) -> Iterator[tuple[int | None, list | None]]:
    """Yield ``(record offset, records)`` per slice, or ``(None, None)`` if it adds nothing.

    A multi-slice document is sent twice. The first pass only validates, so no records are emitted
    from a malformed document. A malformed or null document yields null for its records.
    Validation retains no records, since an unclosed one would buffer the rest of the document.
    """
    validation_slices = count // 2
    offset = 0
    parser = None
    for slice_no, chunk in enumerate(chunks, 1):
        try:
            if chunk is None:
                raise _IllFormedError
            if slice_no in (1, validation_slices + 1):
                parser = _Parser(tag if slice_no > validation_slices else _NO_TAG)
            elements = parser.read(
                chunk, is_last=slice_no in (validation_slices, count)
            )
            records = [convert(element) for element in elements]
        except _IllFormedError:
            yield 0, None
            yield from ((None, None) for _ in chunks)
            return
        is_empty_document = slice_no == count and not offset
        yield (offset, records) if records or is_empty_document else (None, None)
        offset += len(records)


class _IllFormedError(Exception):
    """Raised when a document is not well-formed XML or uses an unsupported encoding."""


class _Parser:
    """Incremental parser that yields ``tag`` elements in document order and raises errors lazily.

    A tree uses many times the memory of its text, so completed subtrees are pruned while parsing.
    """

    def __init__(self, tag: str):
        builder = ElementTree.TreeBuilder()
        self._tag = tag
        self._above_root = builder.start("", {})
        self._parser = ElementTree.XMLParser(target=builder)

    def read(self, chunk: pa.Buffer, is_last: bool) -> Iterator[ElementTree.Element]:
        """Parse the document's next chunk and yield the elements known to be complete."""
        try:
            for start in range(0, len(chunk), _PARSED_BYTES_AT_ONCE):
                self._parser.feed(chunk[start : start + _PARSED_BYTES_AT_ONCE])
                node = self._above_root
                # Only an element's last child can still be open.
                while node.tag != self._tag and len(node):
                    for closed_child in node[:-1]:
                        yield from closed_child.iter(self._tag)
                    del node[:-1]
                    node = node[0]
            if is_last:
                self._parser.close()
                yield from self._above_root.iter(self._tag)
        except (ElementTree.ParseError, LookupError, ValueError) as error:
            raise _IllFormedError from error


def _iter_elements(document: pa.Buffer, tag: str) -> Iterator[ElementTree.Element]:
    return _Parser(tag).read(document, is_last=True)


def _is_ill_formed(document: pa.Buffer | None) -> bool:
    try:
        list(_iter_elements(document or pa.py_buffer(b""), _NO_TAG))
    except _IllFormedError:
        return True
    return False


def _convert_element(
    element: ElementTree.Element, kind: DataType, any_depth: bool, group: str = ""
):
    """Convert an element to a value of Spark type ``kind``, matching ``from_xml`` output."""
    if not isinstance(kind, StructType):
        return "".join(element.itertext())
    record = {}
    for field in kind:
        name, dtype = field.name, field.dataType
        if name == "_VALUE":
            record[name] = "".join(element.itertext())
        elif name.startswith("_"):
            record[name] = element.get(name[1:])
        elif isinstance(dtype, StructType):
            record[name] = _convert_element(
                element, dtype, any_depth, f"{group}{name}/"
            )
        else:
            matches = (
                element.iter(name) if any_depth else element.iterfind(group + name)
            )
            values = [
                _convert_element(child, dtype.elementType, any_depth)
                for child in matches
            ]
            record[name] = values or None
    return record
