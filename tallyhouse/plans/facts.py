"""Stage two: aggregate sales by quarter into the product and rep fact tables.

Sales with no matching rep are excluded from both tables. Sales with no matching product are
excluded only from the product facts, so the two tables are built separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import rep_name
from tallyhouse.functions.measures import safe_divide, sum_columns
from tallyhouse.functions.periods import sale_quarter, sale_year
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keys import require_unique_key
from tallyhouse.operators.merging import added_up
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import Snapshot, Store, Update
from tallyhouse.tables import FACT_TABLES, PRODUCT_FACTS, REP_FACTS, Table, Warehouse

PRODUCT_MEASURES = ("total_amount_sold", "total_units_sold_per_region", "sale_count")
REP_MEASURES = ("total_amount_sold", "sale_count")


def join_reps(sales: DataFrame, reps: DataFrame, attribute: Column | str) -> DataFrame:
    """Inner join sales to reps, adding the given rep attribute."""
    return lookup(sales, reps.select("rep_id", attribute), "rep_id")


def join_totals_to_reps(
    totals: DataFrame, reps: DataFrame, attribute: Column | str
) -> DataFrame:
    """Inner join totals by rep and period to reps. Aggregation has already removed key skew."""
    return totals.join(reps.select("rep_id", attribute), "rep_id")


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join sales to products, adding the product name."""
    return lookup(sales, products, "product_id")


def regional_totals(
    sales: DataFrame, reps: DataFrame, product_column: str
) -> DataFrame:
    """Aggregate amount, units and sale count by ``product_column``, quarter and rep territory."""
    projected = sales.select(
        product_column, "rep_id", "sale_date", "quantity", "total_amount"
    )
    return (
        join_reps(
            projected.filter(F.col(product_column).isNotNull()), reps, "territory"
        )
        .groupBy(product_column, sale_year(), sale_quarter(), "territory")
        .agg(
            F.sum("total_amount").alias("total_amount_sold"),
            F.sum("quantity").alias("total_units_sold_per_region"),
            F.count("*").alias("sale_count"),
        )
    )


def product_facts(warehouse: Warehouse) -> DataFrame:
    """Aggregate product sales by rep territory (not customer country), then join product names."""
    totals = regional_totals(warehouse.sales, warehouse.reps, "product_id")
    return PRODUCT_FACTS.conform(totals.join(warehouse.products, "product_id"))


def rep_quarter_totals(sales: DataFrame) -> DataFrame:
    """Aggregate amount and sale count by ``rep_id`` and quarter."""
    return sales.groupBy("rep_id", sale_year(), sale_quarter()).agg(
        F.sum("total_amount").alias("total_amount_sold"),
        F.count("*").alias("sale_count"),
    )


def rep_facts(warehouse: Warehouse) -> DataFrame:
    """Compute total and average sale amount by rep name and quarter, merging same-named reps."""
    totals = join_totals_to_reps(
        rep_quarter_totals(warehouse.sales), warehouse.reps, rep_name()
    )
    return _with_average(
        totals.groupBy(*REP_FACTS.key).agg(*sum_columns(*REP_MEASURES))
    )


def _with_average(totals: DataFrame) -> DataFrame:
    average = safe_divide("total_amount_sold", "sale_count")
    return REP_FACTS.conform(totals.withColumn("average_amount_sold", average))


_FACT_BUILDERS = {PRODUCT_FACTS: product_facts, REP_FACTS: rep_facts}
_FACT_MEASURES = {PRODUCT_FACTS: PRODUCT_MEASURES, REP_FACTS: REP_MEASURES}


def build_facts(
    warehouse: Warehouse, store: Store, tables: Sequence[Table] = FACT_TABLES
) -> None:
    """Rebuild the fact tables, validate key uniqueness and publish them in one commit."""
    with store.update() as update:

        def rebuild(table: Table) -> None:
            require_unique_key(
                table, update.replace(table, _FACT_BUILDERS[table](warehouse))
            )

        run_concurrently(store.spark, *(partial(rebuild, table) for table in tables))


def revise_facts(
    update: Update, table: Table, entered: Warehouse, withdrawn: Warehouse | None = None
) -> None:
    """Incrementally update a fact table, adding ``entered`` sales and subtracting ``withdrawn``.

    Only the affected years are rewritten. Rows whose sale count drops to zero are deleted.
    """
    measures = _FACT_MEASURES[table]
    deltas = _FACT_BUILDERS[table](entered)
    if withdrawn is not None:
        negated = {name: -F.col(name) for name in measures}
        deltas = deltas.unionByName(
            _FACT_BUILDERS[table](withdrawn).withColumns(negated)
        )

    def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        additive_facts = (df.drop("average_amount_sold") for df in (existing, deltas))
        totals = added_up(*additive_facts, measures=measures).filter(
            F.col("sale_count") > 0
        )
        return _with_average(totals) if table is REP_FACTS else totals

    update.merge(table, deltas, apply_deltas)


def publish_facts(facts: Snapshot, database: Database) -> None:
    """Drop and recreate both fact tables, with their keys, in a reporting database."""
    for table in FACT_TABLES:
        database.publish_with_key(table, facts.read(table))


def published_totals(database: Database) -> DataFrame:
    """Return the row count and total amount per fact table and year, computed in the database."""
    year = database.quote("sale_year")
    amount = database.quote("total_amount_sold")

    def query_totals(table: Table) -> DataFrame:
        totals = database.query(
            f"SELECT {year}, COUNT(*) AS row_total, SUM({amount}) AS amount_total"
            f" FROM {table.name} GROUP BY {year}"
        ).toDF("sale_year", "row_count", "total_amount")
        return totals.select(
            F.lit(table.name).alias("fact_table"),
            "sale_year",
            F.col("row_count").cast("bigint"),
            "total_amount",
        )

    return reduce(DataFrame.unionByName, map(query_totals, FACT_TABLES))
