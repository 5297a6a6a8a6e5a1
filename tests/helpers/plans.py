"""Helpers for capturing and inspecting a job's physical plans, including intermediate writes."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.helpers.compare import explain_plan

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


class PlanRecorder(list):
    def add(self, df):
        self.append(df._jdf.queryExecution().executedPlan().toString())

    def having(self, pattern, *result_dfs):
        """Record the plans of ``result_dfs`` and return all recorded plans matching ``pattern``."""
        for df in result_dfs:
            self.add(df)
        return [plan for plan in self if re.search(pattern, plan)]


def count_shuffled_rows(df):
    """Execute ``df`` and sum its shuffle row counts, each accurate to three significant digits."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics.*rowCount=([^)]+)", explain_plan(df)
    )
    return sum(map(float, counts))


@contextmanager
def recorded_plans():
    """Record the physical plan of every DataFrame written as Parquet."""
    plans = PlanRecorder()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.add(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
