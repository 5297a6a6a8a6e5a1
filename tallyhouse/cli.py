"""Command-line interface: ``python -m tallyhouse COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import stages
from tallyhouse.plans import facts, quality, reports
from tallyhouse.plans.ingest import ingest_pending_files
from tallyhouse.plans.load import FaultyFilesError
from tallyhouse.plans.screening import OK, REJECTED_FILES, validate_inbox
from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.scratch import materialize
from tallyhouse.session import build_session
from tallyhouse.sources.archive import pack
from tallyhouse.sources.database import Database
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.store import Store
from tallyhouse.streaming.intake import ingest_xml
from tallyhouse.tables import FACT_TABLES, WAREHOUSE_TABLES

_MAX_DISPLAY_ROWS = 50


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _inbox_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("rep_marker", "sales_marker", "any_depth")
    }


def _load_options(args: argparse.Namespace) -> dict:
    return {"strict": args.strict, "archived": args.archived, **_inbox_options(args)}


def _build_database(args: argparse.Namespace) -> Database:
    properties = json.loads(Path(args.connection).read_text())
    return Database(build_session(), properties.pop("url"), properties)


def _validate(args: argparse.Namespace) -> None:
    """Check the inbox without loading it; fails if any file is faulty."""
    validation_df = validate_inbox(
        Inbox(build_session(), args.inbox, **_inbox_options(args))
    )
    invalid_df = materialize(validation_df.filter(F.col("verdict") != OK))
    if not invalid_df.isEmpty():
        raise FaultyFilesError(invalid_df)
    print("All files can be loaded.")


def _load(args: argparse.Namespace) -> None:
    """Stage one: refresh the warehouse from the inbox."""
    warehouse = stages.load(
        build_session(), args.inbox, args.warehouse, **_load_options(args)
    )
    _show(quality.count_table_rows(warehouse, [*WAREHOUSE_TABLES, REJECTED_FILES]))


def _facts(args: argparse.Namespace) -> None:
    """Stage two: rebuild the fact tables from the warehouse."""
    fact_tables = stages.build_facts(build_session(), args.warehouse, args.facts)
    _show(quality.count_table_rows(fact_tables, FACT_TABLES))


def _reports(args: argparse.Namespace) -> None:
    """Stage three: run the standard reports on the facts."""
    report_tables = stages.run_reports(build_session(), args.facts, args.reports)
    _show(report_tables.read(reports.TOP_REPS).orderBy(*reports.TOP_REPS.key))


def _run(args: argparse.Namespace) -> None:
    """Run all three stages."""
    report_tables = stages.run_all(
        build_session(), args.inbox, args.output, **_load_options(args)
    )
    _show(report_tables.read(reports.TOP_REPS).orderBy(*reports.TOP_REPS.key))


def _pack(args: argparse.Namespace) -> None:
    """Copy the inbox's files into a table, which loads without being listed."""
    pack(Inbox(build_session(), args.inbox)).write.parquet(args.archive)


def _ingest(args: argparse.Namespace) -> None:
    """Load the sales files that the store's ledger lacks."""
    spark = build_session()
    inbox = Inbox(spark, args.inbox, **_inbox_options(args))
    store = Store(spark, args.store)
    if args.watch:
        ingest_xml(inbox, store).start().awaitTermination()
    else:
        print(f"{ingest_pending_files(inbox, store)} new file(s).")


def _import(args: argparse.Namespace) -> None:
    """Refresh the warehouse from a relational database."""
    warehouse = stages.import_warehouse(
        _build_database(args), args.warehouse, args.prefix
    )
    _show(quality.count_table_rows(warehouse, WAREHOUSE_TABLES))


def _publish(args: argparse.Namespace) -> None:
    """Drop and recreate the fact tables in a relational database."""
    database = _build_database(args)
    facts.publish_facts(stages.open_facts(database.spark, args.facts), database)
    _show(facts.published_totals(database).orderBy("fact_table", "sale_year"))


def _report_from(args: argparse.Namespace) -> None:
    """Stage three from the facts in a relational database."""
    report_tables = stages.run_reports_from_database(
        _build_database(args), args.reports
    )
    _show(report_tables.read(reports.TOP_REPS).orderBy(*reports.TOP_REPS.key))


def _export(args: argparse.Namespace) -> None:
    """Write the warehouse into an inbox, so that a full refresh keeps its history."""
    quarantined_df = stages.export_xml(
        build_session(), args.warehouse, args.inbox, args.records_per_file
    )
    print(f"{quarantined_df.count()} record(s) quarantined.")


def _list(args: argparse.Namespace) -> None:
    """List the ready-to-run queries."""
    for name, query in get_all_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run one of the ready-to-run queries on a folder of tables."""
    result_df = get_all_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


_ARGUMENTS = {
    "inbox": {"help": "folder of XML files"},
    "archive": {"help": "new Parquet folder for the documents"},
    "warehouse": {"help": "location of the warehouse"},
    "facts": {"help": "location of the fact tables"},
    "reports": {"help": "location of the reports"},
    "store": {"help": "location of the ingested sales and their ledger"},
    "output": {"help": "folder for the warehouse, the facts and the reports"},
    "connection": {
        "help": "JSON file with the JDBC url and any properties, such as the login"
    },
    "name": {
        "help": "a query that 'list' shows",
        "choices": get_all_queries(),
        "metavar": "name",
    },
    "data_dir": {"help": "folder that holds each input table as NAME.parquet"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--prefix": {"help": "what the database's table names start with", "default": ""},
    "--records-per-file": {
        "help": "the most records in a file",
        "type": int,
        "default": 10_000,
    },
    "--strict": {
        "help": "change nothing if any file is faulty",
        "action": "store_true",
    },
    "--archived": {
        "help": "the inbox is a table made by 'pack'",
        "action": "store_true",
    },
    "--watch": {
        "help": "keep running, and load files as they arrive",
        "action": "store_true",
    },
    "--any-depth": {
        "help": "find fields however they are nested",
        "action": "store_true",
    },
    "--rep-marker": {
        "help": "what the names of rep files contain",
        "default": Inbox.rep_marker,
    },
    "--sales-marker": {
        "help": "the same for sales files",
        "default": Inbox.sales_marker,
    },
}

_INBOX_ARGUMENTS = ("inbox", "--rep-marker", "--sales-marker", "--any-depth")

_COMMANDS: dict[Callable[[argparse.Namespace], None], Sequence[str]] = {
    _validate: _INBOX_ARGUMENTS,
    _load: (*_INBOX_ARGUMENTS, "warehouse", "--strict", "--archived"),
    _facts: ("warehouse", "facts"),
    _reports: ("facts", "reports"),
    _run: (*_INBOX_ARGUMENTS, "output", "--strict", "--archived"),
    _pack: ("inbox", "archive"),
    _ingest: (*_INBOX_ARGUMENTS, "store", "--watch"),
    _import: ("connection", "warehouse", "--prefix"),
    _publish: ("facts", "connection"),
    _report_from: ("connection", "reports"),
    _export: ("warehouse", "inbox", "--records-per-file"),
    _list: (),
    _query: ("name", "data_dir", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__[1:].replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (FaultyFilesError, FileNotFoundError) as error:
        if isinstance(error, FaultyFilesError):
            _show(error.files.orderBy("source_file"))
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0
