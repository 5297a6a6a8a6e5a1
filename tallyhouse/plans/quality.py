"""Read-only data quality checks for the warehouse and the feeds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.measures import (
    coalesce_zero,
    safe_divide,
    sum_where,
    sum_columns,
    unit_price,
)
from tallyhouse.functions.periods import sale_quarter, sale_year, utc_date
from tallyhouse.operators.joins import join_null_safe, lookup
from tallyhouse.operators.keys import find_key_violations, find_orphan_rows
from tallyhouse.operators.ordering import get_top_n_rows
from tallyhouse.operators.statistics import lower_median
from tallyhouse.plans.facts import join_totals_to_reps, join_reps
from tallyhouse.sources.records import (
    parse_feed_reps,
    parse_feed_sales,
    feed_txn_fields,
)
from tallyhouse.sources.store import Snapshot
from tallyhouse.tables import Table, Warehouse


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_key_problems(warehouse: Warehouse, rep_records: DataFrame) -> DataFrame:
    """Find duplicates and nulls in product names, customer (name, country) keys and rep ids.

    Rep ids are checked as if every file in the feed had been appended to the warehouse.
    """
    incoming_reps = (
        parse_feed_reps(rep_records).select("source_file", "rep_id").distinct()
    )
    rep_ids = warehouse.reps.select("rep_id").union(incoming_reps.select("rep_id"))
    checks = {
        "products": (warehouse.products, ["product_name"]),
        "customers": (warehouse.customers, ["customer_name", "country"]),
        "reps": (rep_ids, ["rep_id"]),
    }
    return _union_all(
        find_key_violations(df, key_cols).select(
            F.lit(name).alias("check_name"),
            F.col(key_cols[0]).cast("string").alias("key_1"),
            (F.col(key_cols[1]) if len(key_cols) > 1 else F.lit(None))
            .cast("string")
            .alias("key_2"),
            "row_count",
            "has_null",
        )
        for name, (df, key_cols) in checks.items()
    )


def find_foreign_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row for each null or unmatched product, customer or rep id in the sales."""

    def find_violations(key: str, dimension: DataFrame) -> DataFrame:
        return find_orphan_rows(
            warehouse.sales.select("sale_id", key), dimension, key
        ).select(
            "sale_id",
            F.lit(key).alias("key_column"),
            F.col(key).alias("key_value"),
            F.when(F.col(key).isNull(), "missing")
            .otherwise("unknown")
            .alias("problem"),
        )

    return _union_all(
        find_violations(*table.key, df) for table, df in warehouse.dimensions().items()
    )


def find_inactive_dimension_rows(warehouse: Warehouse) -> DataFrame:
    """Find products, customers and reps with no sales in the latest sales year."""
    latest_year = warehouse.sales.agg(F.year(F.max("sale_date"))).first()[0]
    is_active = F.coalesce(F.year("last_sale_date") == F.lit(latest_year), F.lit(False))

    def find_inactive(name: str, key: str, dimension: DataFrame) -> DataFrame:
        activity = warehouse.sales.groupBy(key).agg(
            F.max("sale_date").alias("last_sale_date"), F.count("*").alias("sale_count")
        )
        return (
            dimension.join(activity, key, "left")
            .filter(~is_active)
            .select(
                F.lit(name).alias("dimension_name"),
                F.col(key).alias("row_id"),
                "last_sale_date",
                coalesce_zero("sale_count"),
            )
        )

    dimensions = warehouse.dimensions()
    return _union_all(
        find_inactive(table.name, *table.key, df) for table, df in dimensions.items()
    )


def reconcile_sales_with_facts(
    warehouse: Warehouse, rep_facts: DataFrame, product_facts: DataFrame
) -> DataFrame:
    """Reconcile quarterly sales with both fact tables and the unmatched amounts they exclude.

    Unmatched amounts are computed from the sales, not from the facts, so correct facts satisfy
    ``sales = rep_facts + no_rep`` and ``rep_facts = product_facts + no_product``.
    """
    period_cols = ["sale_year", "quarter"]
    sales = warehouse.sales.select("product_id", "rep_id", "sale_date", "total_amount")
    for key, dimension in (
        ("product_id", warehouse.products),
        ("rep_id", warehouse.reps),
    ):
        sales = lookup(
            sales, dimension.select(key, F.lit(True).alias(f"known_{key}")), key, "left"
        )
    no_rep = F.col("known_rep_id").isNull()
    no_product = F.col("known_product_id").isNull()
    totals = sales.groupBy(sale_year(), sale_quarter()).agg(
        F.count("*").alias("sale_count"),
        F.sum("total_amount").alias("sales_amount"),
        sum_where(no_rep, "total_amount").alias("no_rep_amount"),
        sum_where(~no_rep & no_product, "total_amount").alias("no_product_amount"),
    )
    for name, facts in (
        ("rep_facts_amount", rep_facts),
        ("product_facts_amount", product_facts),
    ):
        fact_totals = facts.groupBy(period_cols).agg(
            F.sum("total_amount_sold").alias(name)
        )
        totals = totals.join(fact_totals, period_cols, "full")
    amount_prefixes = ["sales", "rep_facts", "product_facts", "no_rep", "no_product"]
    return totals.select(
        *period_cols,
        coalesce_zero("sale_count"),
        *(coalesce_zero(f"{name}_amount") for name in amount_prefixes),
    )


def count_table_rows(snapshot: Snapshot, tables: Iterable[Table]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each given table in a snapshot."""
    return _union_all(
        snapshot.read(table)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(table.name).alias("table_name"), "row_count")
        for table in tables
    )


def compare_row_counts(
    before: Snapshot, after: Snapshot, tables: Sequence[Table]
) -> DataFrame:
    """Return each table's row count in two snapshots, as ``rows_before`` and ``rows_after``."""
    counts_before = count_table_rows(before, tables).withColumnRenamed(
        "row_count", "rows_before"
    )
    counts_after = count_table_rows(after, tables).withColumnRenamed(
        "row_count", "rows_after"
    )
    combined = counts_before.unionByName(counts_after, allowMissingColumns=True)
    return combined.groupBy("table_name").agg(*sum_columns("rows_before", "rows_after"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("counts")).select(F.inline("counts"))


def profile_feed(txn_records: DataFrame) -> DataFrame:
    """Count missing, empty, unparseable and repeated values per field and arrival month."""
    raw = feed_txn_fields()

    def profile_field(
        name: str, value: Column, array_col: str | None = None, parser=None
    ) -> Column:
        is_unparseable = (
            (value != "") & parser(value).isNull() if parser else F.lit(False)
        )
        is_repeated = F.array_size(array_col) > 1 if array_col else F.lit(False)
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.count_if(value == "").alias("empty_count"),
            F.count_if(is_unparseable).alias("unreadable_count"),
            F.count_if(is_repeated).alias("repeated_count"),
        )

    field_stats = F.array(
        profile_field("txn_id", raw["txn_id"], parser=parsing.parse_id),
        profile_field("rep_id", raw["rep_id"], parser=parsing.parse_id),
        profile_field("customer_name", raw["customer_name"], "customer_name"),
        profile_field("country", raw["country"], "country"),
        profile_field(
            "sale_date", raw["date_text"], "sale.sale_date", parsing.parse_date
        ),
        profile_field("product_name", raw["product_name"], "sale.product_name"),
        profile_field("qty", raw["qty_text"], "sale.qty", parsing.parse_units),
        profile_field("total", raw["total_text"], "sale.total", parsing.parse_money),
    )
    arrival_month = F.trunc(utc_date("arrived_at"), "month").alias("arrival_month")
    monthly_stats = txn_records.groupBy(arrival_month).agg(field_stats.alias("fields"))
    return monthly_stats.select("arrival_month", F.inline("fields"))


def currency_mix(txn_records: DataFrame) -> DataFrame:
    """Aggregate sales by year and stated currency. Loads sum amounts without conversion."""
    currency_totals = (
        parse_feed_sales(txn_records)
        .groupBy(sale_year(), "currency")
        .agg(F.count("*").alias("sale_count"), *sum_columns("total_amount"))
    )
    yearly_sale_count = F.sum("sale_count").over(Window.partitionBy("sale_year"))
    return currency_totals.withColumn(
        "sale_share", safe_divide("sale_count", yearly_sale_count)
    )


def find_price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below the product's yearly median."""
    group_cols = ["product_id", "sale_year"]
    unit_prices = (
        sales.filter(F.col("quantity") > 0)
        .filter(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("sale_id", "product_id", sale_year(), unit_price())
    )
    medians = lower_median(unit_prices, "unit_price", "median_price", within=group_cols)
    price = F.col("unit_price")
    median = F.col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    outliers = lookup(unit_prices, medians.filter(median > 0), group_cols).filter(
        is_outlier
    )
    return outliers.select(*unit_prices.columns, "median_price")


def sample_sales_for_audit(
    warehouse: Warehouse, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Return a random sample of sales stratified by territory and year, with sampling weights.

    Sales are selected by a hash of their id, so the sample is deterministic for a given ``seed``.
    """
    strata_cols = ["territory", "sale_year"]
    sizes = warehouse.sales.groupBy("rep_id", sale_year()).agg(
        F.count("*").alias("stratum_size")
    )
    sizes = join_totals_to_reps(sizes, warehouse.reps, "territory")
    sizes = sizes.groupBy(strata_cols).agg(*sum_columns("stratum_size"))
    sales = warehouse.sales.select("sale_id", "rep_id", sale_year(), "total_amount")
    sales = join_reps(sales, warehouse.reps, "territory").select(
        "sale_id", *strata_cols, "total_amount"
    )
    sample_hash = F.xxhash64(F.lit(seed), "sale_id")
    sample = get_top_n_rows(
        sales, per_stratum, "draw_no", [sample_hash, "sale_id"], within=strata_cols
    )
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(per_stratum)))
    sample_with_sizes = join_null_safe(sample, sizes, strata_cols, "inner")
    return sample_with_sizes.select(
        *sales.columns, "stratum_size", weight.alias("weight")
    )
