"""Shared helpers for the ready-to-run queries."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager, nullcontext
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse import stages
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.archive import unpack
from tallyhouse.sources.database import Database, embedded_database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.tables import Table


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that charting and notebook tools expect."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def restore_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    """Unpack the archived XML documents into a scratch folder, and return it as an inbox."""
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"))
    unpack(Dataset(spark, data_dir).xml_files, inbox.folder)
    return inbox


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))


def copy_to_scratch_store(dataset: Dataset, *tables: Table) -> Store:
    """Create a scratch store seeded with a copy of the given tables."""
    store = create_scratch_store(dataset.spark)
    store.publish({table: dataset.read(table) for table in tables})
    return store


def build_scratch_facts(spark: SparkSession, data_dir: str, *tables: Table) -> Snapshot:
    return stages.build_facts(
        spark, data_dir, create_scratch_folder(spark, "facts"), tables
    )


def resolve_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    return nullcontext(database) if database else embedded_database(spark)


def load_equivalent_sql(query_name: str) -> str | None:
    """Return the SQL equivalent of a query, or ``None`` if it has none.

    Views in ``sql/views`` that it references, directly or transitively, are prepended as CTEs.
    """
    sql_dir = resources.files(__package__) / "sql"
    if not (sql_dir / f"{query_name}.sql").is_file():
        return None
    view_files = (sql_dir / "views").iterdir()
    views = {file.name.removesuffix(".sql"): file.read_text() for file in view_files}
    ctes: dict[str, str] = {}

    def add_referenced_views(sql: str) -> None:
        for view in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if view in views and view not in ctes:
                add_referenced_views(views[view])
                ctes[view] = views[view]

    statement = (sql_dir / f"{query_name}.sql").read_text()
    add_referenced_views(statement)
    ctes["result"] = statement
    cte_definitions = ",\n".join(f"{view} AS (\n{sql})" for view, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM result"
