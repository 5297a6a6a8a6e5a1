"""Detect and remove duplicates in the warehouse and the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import rep_name
from tallyhouse.functions.measures import coalesce_zero, sum_where
from tallyhouse.operators.components import with_connected_component
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.similarity import (
    digest,
    find_one_edit_pairs,
    find_similar_sets,
)
from tallyhouse.plans import dimensions
from tallyhouse.scratch import materialize
from tallyhouse.sources.records import feed_txn_dedup_key
from tallyhouse.sources.store import Store
from tallyhouse.tables import SALES, Table, Warehouse


def deduplicate(table: Table, warehouse: Warehouse, store: Store) -> DataFrame:
    """Deduplicate products or customers, keeping the lowest id and remapping sales to it.

    The deduplicated dimension and the sales are published in one commit. Returns each original
    row with its ``kept_id``, a ``removed`` flag and its ``sale_count`` before remapping.
    """
    (id_column,) = table.key
    mapped = materialize(
        dimensions.with_survivor_id(table, warehouse.dimensions()[table])
    )
    id_mapping = materialize(mapped.filter("removed").select(id_column, "kept_id"))
    joined_sales = lookup(warehouse.sales, id_mapping, id_column, "left")
    store.publish(
        {
            table: mapped.filter(~F.col("removed")),
            SALES: joined_sales.withColumn(id_column, F.coalesce("kept_id", id_column)),
        }
    )
    counts = warehouse.sales.groupBy(id_column).agg(F.count("*").alias("sale_count"))
    return mapped.join(counts, id_column, "left").select(
        *mapped.columns, coalesce_zero("sale_count")
    )


def summarize_by_survivor(table: Table, dedup_result: DataFrame) -> DataFrame:
    """Summarize ``deduplicate`` output per survivor: removed rows, total and remapped sales."""
    (id_column,) = table.key
    group_columns = [F.col("kept_id").alias(id_column), *dimensions.natural_key(table)]
    return dedup_result.groupBy(group_columns).agg(
        F.count_if("removed").alias("removed_rows"),
        F.sum("sale_count").alias("sale_count"),
        sum_where(F.col("removed"), "sale_count").alias("moved_sales"),
    )


def reused_txn_ids(sales: DataFrame) -> DataFrame:
    """Find repeated transaction ids, counting resent duplicates and distinct sales separately."""
    dedup_columns = [name for name in SALES.columns if name != "sale_id"]
    distinct_sales = (
        sales.filter(F.col("txn_id").isNotNull()).groupBy(dedup_columns).count()
    )
    resend_count = F.col("count") - 1
    per_txn_id = distinct_sales.groupBy("txn_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_sales"),
        F.sum(resend_count).alias("resent_rows"),
        sum_where(resend_count > 0, resend_count * F.col("total_amount")).alias(
            "resent_amount"
        ),
    )
    return per_txn_id.filter(F.col("row_count") > 1)


def find_reps_sharing_name(warehouse: Warehouse) -> DataFrame:
    """Find reps that the fact tables merge by name, with their individual and combined sales."""
    rep_totals = warehouse.sales.groupBy("rep_id").agg(
        F.sum("total_amount").alias("own_sales")
    )
    reps = warehouse.reps.join(rep_totals, "rep_id", "left")
    reps = materialize(
        reps.select("rep_id", rep_name(), "territory", coalesce_zero("own_sales"))
    )
    name_totals = reps.groupBy("rep_name").agg(
        F.count("*").alias("namesakes"), F.sum("own_sales").alias("merged_sales")
    )
    return lookup(reps, name_totals.filter(F.col("namesakes") > 1), "rep_name").select(
        "rep_id", "rep_name", "territory", "namesakes", "own_sales", "merged_sales"
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, then collapse and trim whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def customer_groups(customers: DataFrame) -> DataFrame:
    """Cluster each country's customers into connected components by fuzzy name matching.

    Normalized names match within Levenshtein distance 1. Unnamed customers form singleton groups.
    Returns each customer's ``group_id`` (the lowest id in the group) and ``group_size``.
    """
    normalized = customers.withColumn("name", normalize_name("customer_name")).drop(
        "customer_name"
    )
    normalized = normalized.filter(F.col("name") != "")
    unique_names = normalized.groupBy("country", "name").agg(
        F.min("customer_id").alias("first_id")
    )
    exact_matches = lookup(
        normalized, unique_names, ["country", "name"], null_safe=True
    )
    fuzzy_matches = find_one_edit_pairs(
        unique_names, "first_id", "name", within=["country"]
    )
    edges = exact_matches.select("customer_id", "first_id").union(fuzzy_matches)

    vertices = customers.select("customer_id")
    grouped = materialize(
        with_connected_component(vertices, "customer_id", edges, "group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(grouped, sizes, "group_id").select(
        "customer_id", "group_id", "group_size"
    )


def resent_files(txn_records: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of files that share at least ``threshold`` of their distinct transactions."""
    file_txns = txn_records.select(
        F.col("source_file").alias("set_id"), digest(feed_txn_dedup_key()).alias("item")
    )
    return find_similar_sets(file_txns, threshold).toDF(
        "file_a", "file_b", "shared_txns", "similarity"
    )
