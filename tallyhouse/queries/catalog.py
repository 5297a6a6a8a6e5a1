"""Registry of ready-to-run queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    analysis,
    audits,
    load_steps,
    loading,
    maintenance,
    predictions,
    report_steps,
    reporting,
    streams,
)

QUERY_MODULES = (
    loading,
    reporting,
    maintenance,
    audits,
    analysis,
    predictions,
    streams,
    load_steps,
    report_steps,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in ``QUERY_MODULES`` order and then definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
