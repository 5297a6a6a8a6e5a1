"""Recover transactions from malformed XML files for review, without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.spreading import across_tasks
from tallyhouse.plans.ingest import INGESTED_SALES
from tallyhouse.sources.records import drop_placeholder_rows, parse_txns, xml_txns
from tallyhouse.sources.xml import ill_formed

# Matches a comment or CDATA section, which may extend to the end of a truncated file.
_COMMENT_OR_CDATA = r"<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
_TXN_TAG_NAME = r"txn(?![\w:.-])"
_TXN_CONTENT = rf"(?:[^<]++|{_COMMENT_OR_CDATA}|<(?!/?{_TXN_TAG_NAME}))*+"

# A transaction ends at its closing tag or, if that is missing, at the next transaction or EOF.
_TXN_FRAGMENT = rf"(?s){_COMMENT_OR_CDATA}|(<{_TXN_TAG_NAME}(?:[^<>]*/>|{_TXN_CONTENT}(?:</txn\s*>)?))"

# Matches an ampersand that does not start an entity, capturing the text since the previous match.
_BARE_AMPERSAND = rf"(?s)\G((?:[^&<]++|{_COMMENT_OR_CDATA}|<|&#?\w+;)*+)&"


def salvage_txns(documents: DataFrame, *, spread: bool = False) -> DataFrame:
    """Return one typed row for each recoverable transaction in a malformed document.

    Each file is split on ``txn`` tags and the fragments are parsed independently, so corruption
    affects only the transaction containing it. ``record_no`` also counts unrecoverable ones.
    Truncated or incorrectly closed transactions are dropped; if a bare ``&`` is the only error, it
    is escaped and the row is flagged ``repaired``. ``spread`` shuffles the fragments before parsing.
    """
    matches = F.regexp_extract_all(
        F.col("content").cast("string"), F.lit(_TXN_FRAGMENT)
    )
    fragments = ill_formed(documents).select(
        "source_file",
        F.posexplode(F.array_remove(matches, "")).alias("index", "fragment"),
    )
    if spread:
        fragments = across_tasks(fragments, "index")
    escaped = F.regexp_replace("fragment", _BARE_AMPERSAND, "$1&amp;")
    single_txn_docs = fragments.select(
        "source_file",
        "index",
        (escaped != F.col("fragment")).alias("repaired"),
        F.concat(F.lit("<txns>"), escaped, F.lit("</txns>"))
        .cast("binary")
        .alias("content"),
    )
    parsed_txns = parse_txns(
        drop_placeholder_rows(xml_txns(single_txn_docs, any_depth=True))
    )
    numbered_txns = parsed_txns.withColumn(
        "record_no", (F.col("index") + 1).cast("bigint")
    )
    return numbered_txns.select(
        *INGESTED_SALES.columns, "currency", "loadable", "repaired"
    )
