"""Tests that jobs that sample, salt or number rows are deterministic after shuffle output loss."""

from types import SimpleNamespace

import pytest

from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.queries.support import load_equivalent_sql
from tallyhouse.scratch import create_scratch_folder
from tests.helpers.compare import assert_same_rows, connect_duckdb


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize("name", ["append_sales", "customer_pareto"])
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, name):
    expected = connect_duckdb(odd_dir).sql(load_equivalent_sql(name)).to_arrow_table()
    assert_same_rows(get_all_queries()[name](spark, odd_dir), expected)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
