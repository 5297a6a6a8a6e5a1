"""Build the rep, product and customer dimensions and resolve the foreign keys of sales.

Products and customers are staged in load order and assigned surrogate ids before deduplication.
The surviving ids have gaps but are deterministic for the same input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import get_latest_rows, number_rows
from tallyhouse.sources.records import LOAD_ORDER
from tallyhouse.tables import CUSTOMERS, PRODUCTS, Table


def natural_key(table: Table) -> list[str]:
    """Return the natural key columns of the product or customer dimension."""
    return [name for name in table.columns if name not in table.key]


def get_last_rep_per_file(reps: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each rep's last record per file, without merging fields from earlier records."""
    reps_with_id = reps.filter(F.col("rep_id").isNotNull())
    return get_latest_rows(
        reps_with_id, ["source_file", "rep_id"], ["record_no"], *aggregates
    )


def explode_product_mentions(txns: DataFrame) -> DataFrame:
    """Return one row per product tag, with its position in the transaction as ``tag_no``."""
    tags = F.posexplode("product_names").alias("tag_no", "product_name")
    exploded = txns.select(*LOAD_ORDER, tags)
    non_null_tags = exploded.filter(F.col("product_name").isNotNull())
    return non_null_tags.withColumn("tag_no", F.col("tag_no") + 1)


def products_per_file(txns: DataFrame) -> DataFrame:
    """Return the first occurrence of each product name in each file."""
    first_position = F.min(F.struct("record_no", "tag_no")).alias("first")
    products = (
        explode_product_mentions(txns)
        .groupBy("source_file", "product_name")
        .agg(first_position)
    )
    return products.select("source_file", "first.*", "product_name")


def stage_dimension(table: Table, txns: DataFrame, after: int = 0) -> DataFrame:
    """Assign surrogate ids to the transactions' products or customers in load order.

    Allocates one customer id per transaction, and one product id per distinct name per file.
    """
    (id_column,) = table.key
    if table is PRODUCTS:
        staged = products_per_file(txns)
        order_by = [*LOAD_ORDER, "tag_no"]
    else:
        staged = txns.select(*LOAD_ORDER, *natural_key(table))
        order_by = LOAD_ORDER
    return table.conform(number_rows(staged, id_column, order_by, after=after))


def deduplicate_by_natural_key(table: Table, df: DataFrame) -> DataFrame:
    """Keep the lowest id per natural key. Strings must match exactly, and nulls compare equal."""
    (id_column,) = table.key
    return table.conform(
        df.groupBy(natural_key(table)).agg(F.min(id_column).alias(id_column))
    )


def with_survivor_id(table: Table, df: DataFrame) -> DataFrame:
    """Add ``kept_id``, each row's id after deduplication, and a ``removed`` flag for duplicates."""
    (id_column,) = table.key
    survivors = deduplicate_by_natural_key(table, df).withColumnRenamed(
        id_column, "kept_id"
    )
    mapped = lookup(df, survivors, natural_key(table), null_safe=True)
    return mapped.withColumn("removed", F.col("kept_id") != F.col(id_column))


def with_product_id(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Look up ``product_id`` in deduplicated ``products``. Missing or unmatched names get null."""
    return lookup(txns, products, "product_name", "left")


def with_customer_id(
    txns: DataFrame, customers: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Look up ``customer_id`` in deduplicated ``customers`` by name and country (null-safe)."""
    join_keys = natural_key(CUSTOMERS)
    return lookup(
        txns, customers, join_keys, "left", null_safe=True, sample_from=sample_from
    )
