"""Reader for a folder that stores each input table as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.filesystem import Folder, escape_glob_path
from tallyhouse.tables import Table, Warehouse

WAREHOUSE_PREFIX = "wh_"


@dataclass(frozen=True)
class Dataset:
    """An export of the XML archive, the two record feeds and the warehouse (``wh_*``)."""

    spark: SparkSession
    folder: str

    def has_table(self, table: Table) -> bool:
        return Folder(self.spark, self.folder).has(_file_name(table))

    def read(self, table: Table) -> DataFrame:
        path = escape_glob_path(f"{self.folder}/{_file_name(table)}")
        return self.spark.read.schema(table.schema).parquet(path)

    @property
    def xml_files(self) -> DataFrame:
        return self.read(tables.XML_FILES)

    @property
    def txn_records(self) -> DataFrame:
        return self.read(tables.TXN_RECORDS)

    @property
    def rep_records(self) -> DataFrame:
        return self.read(tables.REP_RECORDS)

    @property
    def products(self) -> DataFrame:
        return self.read(tables.PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.read(tables.CUSTOMERS)

    @property
    def reps(self) -> DataFrame:
        return self.read(tables.REPS)

    @property
    def sales(self) -> DataFrame:
        return self.read(tables.SALES)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.products, self.customers, self.reps, self.sales)


def _file_name(table: Table) -> str:
    prefix = WAREHOUSE_PREFIX if table in tables.WAREHOUSE_TABLES else ""
    return f"{prefix}{table.name}.parquet"
