"""Flatten transactions and reps from XML documents or record feeds into rows.

*Raw* rows hold the first occurrence of each field verbatim: untrimmed, null if absent and
empty if the tag was empty. *Typed* rows hold the parsed values that the warehouse stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.sources.xml import PRODUCT_LAYOUT, REP_LAYOUT, TXN_LAYOUT, read_records

# Sort keys for ordering records within a load and across deliveries.
LOAD_ORDER = ("source_file", "record_no")
ARRIVAL_ORDER = ("arrived_at", "source_file", "record_no")


def _first_element(array_col: str) -> Column:
    return F.get(array_col, 0)


def _alias_fields(fields: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in fields.items()]


def xml_txns(documents: DataFrame, **options: bool) -> DataFrame:
    """Extract raw transactions from XML documents. See ``read_records`` for the options."""
    total = _first_element("record.sale.total")
    fields = {
        "txn_id": F.col("record._txnID"),
        "rep_id": F.col("record._repID"),
        "customer_name": _first_element("record.customer"),
        "country": _first_element("record.country"),
        "date_text": _first_element("record.sale.date"),
        "product_name": _first_element("record.sale.product"),
        "qty_text": _first_element("record.sale.qty"),
        "total_text": F.when(total.isNotNull(), F.coalesce(total["_VALUE"], F.lit(""))),
        "currency": total["_currency"],
        "product_names": F.col("record.sale.product"),
    }
    return (
        read_records(documents, TXN_LAYOUT, **options)
        .withColumns(fields)
        .drop("record")
    )


def xml_reps(documents: DataFrame, **options: bool) -> DataFrame:
    """Extract raw reps from XML documents. See ``read_records`` for the options."""
    fields = {
        "rid": F.col("record._rID"),
        "first_name": _first_element("record.name.first"),
        "last_name": _first_element("record.name.sur"),
        "territory": _first_element("record.territory"),
        "commission_text": _first_element("record.commission"),
    }
    return (
        read_records(documents, REP_LAYOUT, **options)
        .withColumns(fields)
        .drop("record")
    )


def xml_product_tags(documents: DataFrame, **options: bool) -> DataFrame:
    """Extract product tags from well-formed documents, numbered per file by ``tag_no``."""
    return drop_placeholder_rows(
        read_records(documents, PRODUCT_LAYOUT, **options)
    ).select(
        "source_file",
        F.col("record_no").alias("tag_no"),
        F.coalesce("record._VALUE", F.lit("")).alias("product_name"),
    )


def drop_placeholder_rows(records_df: DataFrame) -> DataFrame:
    """Drop the placeholder rows emitted for documents without records."""
    return records_df.filter(F.col("record_no").isNotNull()).drop("well_formed")


def feed_txn_fields() -> dict[str, Column]:
    """Map each raw field name to its column expression on the transaction feed."""
    return {
        "txn_id": F.col("txn_id"),
        "rep_id": F.col("rep_id"),
        "customer_name": _first_element("customer_name"),
        "country": _first_element("country"),
        "date_text": _first_element("sale.sale_date"),
        "product_name": _first_element("sale.product_name"),
        "qty_text": _first_element("sale.qty"),
        "total_text": _first_element("sale.total")["amount"],
        "currency": _first_element("sale.total")["currency"],
        "product_names": F.col("sale.product_name"),
    }


def feed_rep_fields() -> dict[str, Column]:
    """Map each raw field name to its column expression on the rep feed."""
    return {
        "rid": F.col("rid"),
        "first_name": _first_element("person.first_name"),
        "last_name": _first_element("person.last_name"),
        "territory": _first_element("territory"),
        "commission_text": _first_element("commission"),
    }


def feed_txn_dedup_key() -> Column:
    """Build the deduplication key from the first raw value of every field except currency."""
    fields = feed_txn_fields()
    del fields["currency"], fields["product_names"]
    return F.struct(*_alias_fields(fields))


def raw_feed_txns(txn_records: DataFrame, *extra_cols: Column) -> DataFrame:
    return txn_records.select(
        *ARRIVAL_ORDER, *_alias_fields(feed_txn_fields()), *extra_cols
    )


def raw_feed_reps(rep_records: DataFrame) -> DataFrame:
    return rep_records.select(*ARRIVAL_ORDER, *_alias_fields(feed_rep_fields()))


def parse_txns(raw_df: DataFrame) -> DataFrame:
    """Parse raw transactions. A row is ``loadable`` if its quantity and total both parse."""
    typed_df = raw_df.withColumns(
        {
            "txn_id": parsing.parse_id("txn_id"),
            "rep_id": parsing.parse_id("rep_id"),
            "sale_date": parsing.parse_date("date_text"),
            "quantity": parsing.parse_units("qty_text"),
            "total_amount": parsing.parse_money("total_text"),
        }
    )
    loadable = F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()
    return typed_df.withColumn("loadable", loadable).drop(
        "date_text", "qty_text", "total_text"
    )


def parse_reps(raw_df: DataFrame) -> DataFrame:
    """Parse raw reps. A row is ``loadable`` if its ID and commission both parse."""
    typed_df = raw_df.withColumns(
        {
            "rep_id": parsing.parse_rep_id("rid"),
            "commission": parsing.parse_rate("commission_text"),
        }
    )
    loadable = F.col("rep_id").isNotNull() & F.col("commission").isNotNull()
    return typed_df.withColumn("loadable", loadable).drop("rid", "commission_text")


def parse_feed_txns(txn_records: DataFrame) -> DataFrame:
    """Parse every row of the transaction feed into typed columns."""
    return parse_txns(raw_feed_txns(txn_records))


def parse_feed_sales(txn_records: DataFrame) -> DataFrame:
    """Parse the transaction feed and return the loadable rows as sales."""
    return parse_feed_txns(txn_records).filter("loadable").drop("loadable")


def parse_feed_reps(rep_records: DataFrame) -> DataFrame:
    """Parse every row of the rep feed into typed columns."""
    return parse_reps(raw_feed_reps(rep_records))
