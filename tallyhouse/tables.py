"""Schema and key definitions for the input, warehouse and fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Use exact decimals for money so that sums do not depend on row order.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, unique key and partition column."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls_df = spark.range(1).selectExpr(
            *(f"NULL AS {name}" for name in self.columns)
        )
        return self.conform(nulls_df).limit(0)


_LINEAGE_COLUMNS = {
    "source_file": "string",
    "record_no": "bigint",
    "arrived_at": "timestamp",
}

XML_FILES = Table(
    "xml_files",
    {"file_path": "string", "arrived_at": "timestamp", "xml_text": "string"},
    key=("file_path",),
)

TXN_RECORDS = Table(
    "txn_records",
    {
        **_LINEAGE_COLUMNS,
        "txn_id": "string",
        "rep_id": "string",
        "customer_name": "array<string>",
        "country": "array<string>",
        "sale": "struct<sale_date: array<string>, product_name: array<string>,"
        " qty: array<string>, total: array<struct<amount: string, currency: string>>>",
    },
)

REP_RECORDS = Table(
    "rep_records",
    {
        **_LINEAGE_COLUMNS,
        "rid": "string",
        "person": "struct<first_name: array<string>, last_name: array<string>>",
        "territory": "array<string>",
        "commission": "array<string>",
    },
)

PRODUCTS = Table(
    "products",
    {"product_id": "bigint", "product_name": "string"},
    key=("product_id",),
)

CUSTOMERS = Table(
    "customers",
    {"customer_id": "bigint", "customer_name": "string", "country": "string"},
    key=("customer_id",),
)

REPS = Table(
    "reps",
    {
        "rep_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "territory": "string",
        "commission": "double",
    },
    key=("rep_id",),
)

SALES = Table(
    "sales",
    {
        "sale_id": "bigint",
        "txn_id": "bigint",
        "product_id": "bigint",
        "rep_id": "bigint",
        "customer_id": "bigint",
        "sale_date": "date",
        "quantity": "int",
        "total_amount": MONEY,
    },
    key=("sale_id",),
)

# Both fact tables include sale_count to support incremental updates.
PRODUCT_FACTS = Table(
    "product_facts",
    {
        "product_id": "bigint",
        "product_name": "string",
        "total_amount_sold": MONEY_SUM,
        "quarter": "string",
        "sale_year": "int",
        "total_units_sold_per_region": "bigint",
        "territory": "string",
        "sale_count": "bigint",
    },
    key=("product_id", "sale_year", "quarter", "territory"),
    partition="sale_year",
)

REP_FACTS = Table(
    "rep_facts",
    {
        "rep_name": "string",
        "total_amount_sold": MONEY_SUM,
        "average_amount_sold": "double",
        "quarter": "string",
        "sale_year": "int",
        "sale_count": "bigint",
    },
    key=("rep_name", "sale_year", "quarter"),
    partition="sale_year",
)

WAREHOUSE_TABLES = (PRODUCTS, CUSTOMERS, REPS, SALES)
FACT_TABLES = (PRODUCT_FACTS, REP_FACTS)


class Warehouse(NamedTuple):
    """DataFrames for the four warehouse tables."""

    products: DataFrame
    customers: DataFrame
    reps: DataFrame
    sales: DataFrame

    def dimensions(self) -> dict[Table, DataFrame]:
        """Return the three dimension tables referenced by sales."""
        return {PRODUCTS: self.products, CUSTOMERS: self.customers, REPS: self.reps}
