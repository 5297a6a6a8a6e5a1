"""Profile the structure of the source XML, independently of the schema the loader expects."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_columns

_COUNT_COLUMNS = ("node_count", "repeated_count", "empty_count")
_PATH_COUNTS_TYPE = pa.list_(
    pa.struct({"node_path": pa.string(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64())})
)


def profile_layouts(archive: DataFrame) -> DataFrame:
    """Return one row per element or explicit attribute path in the well-formed ``.xml`` files.

    Each row has node and file counts, counts of repeated nodes (same name as an earlier sibling)
    and empty nodes, the first and last arrival times, and the first file containing the path.
    """

    @F.arrow_udf(
        f"array<struct<node_path string, {', '.join(f'{n} bigint' for n in _COUNT_COLUMNS)}>>"
    )
    def count_paths_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [list(_count_paths(document.as_py())) for document in documents],
            _PATH_COUNTS_TYPE,
        )

    documents = archive.filter(F.col("file_path").endswith(".xml"))
    path_counts = F.inline(count_paths_udf(F.col("xml_text").cast("binary")))
    by_path = documents.select("file_path", "arrived_at", path_counts).groupBy(
        "node_path"
    )
    return by_path.agg(
        *sum_columns("node_count"),
        F.count("*").alias("file_count"),
        *sum_columns("repeated_count", "empty_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.min_by("file_path", F.struct("arrived_at", "file_path")).alias("first_file"),
    )


@dataclass
class _OpenElement:
    path: str
    children: set[str] = field(default_factory=set)
    has_text: bool = False


def _count_paths(document: bytes) -> Iterator[dict]:
    """Yield the counts for each path in a document, or nothing if the XML is malformed."""
    counts: dict[str, Counter] = defaultdict(Counter)
    stack = [_OpenElement("")]

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        parent = stack[-1]
        path = f"{stack[-1].path}/{name}"
        counts[path]["node_count"] += 1
        counts[path]["repeated_count"] += name in parent.children
        parent.children.add(name)
        stack.append(_OpenElement(path))
        for attribute, value in attributes.items():
            if attribute.partition(":")[0] != "xmlns":
                counts[f"{path}/@{attribute}"].update(
                    node_count=1, empty_count=int(not value)
                )

    def handle_text(content: str) -> None:
        stack[-1].has_text |= bool(content)

    def handle_end(_: str) -> None:
        element = stack.pop()
        counts[element.path]["empty_count"] += not (
            element.children or element.has_text
        )

    parser = expat.ParserCreate()
    parser.specified_attributes = True
    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler = handle_text
    try:
        parser.Parse(document, True)
    except (expat.ExpatError, LookupError, ValueError):
        return
    for path, path_counts in counts.items():
        yield {
            "node_path": path,
            **{name: path_counts[name] for name in _COUNT_COLUMNS},
        }
