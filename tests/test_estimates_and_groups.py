"""Tests for queries with no plain SQL equivalent: approximations, samples, connected components."""

import re
from itertools import combinations

import pytest

from tallyhouse.plans import quality
from tallyhouse.queries import analysis, audits
from tallyhouse.sources.dataset import Dataset
from tests.helpers import build
from tests.helpers.compare import assert_same_rows, connect_duckdb
from tests.helpers.graphs import reference_connected_components, within_one_edit

STRATA_SQL = """
    SELECT sale_id, territory, coalesce(year(sale_date), 0) AS sale_year,
           total_amount::DOUBLE AS amount,
           count(*) OVER stratum AS size, row_number() OVER (stratum ORDER BY sale_id) AS place
    FROM wh_sales JOIN wh_reps USING (rep_id)
    WINDOW stratum AS (PARTITION BY territory, year(sale_date))
"""


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request):
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("data_root") / request.param)


def test_approx_customer_reach_is_within_tolerance(spark, data_dir):
    reference = connect_duckdb(data_dir).sql("""
        SELECT product_id, ['quarter', 'year', '', 'all'][grouping(y, q) + 1], y, q,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, year(sale_date) AS y, 'Q' || quarter(sale_date) AS q FROM wh_sales)
        WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
        GROUP BY product_id, ROLLUP (y, q)
    """)
    exact = {row[:5]: row[5] for row in reference.fetchall()}
    actual = analysis.approx_customer_reach(spark, data_dir).collect()
    estimated = {row[:5]: row[5] for row in actual}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_sql = f"""
        SELECT territory, sale_year, list(amount ORDER BY amount) FROM ({STRATA_SQL}) GROUP BY ALL
    """
    groups = {
        row[:2]: row[2] for row in connect_duckdb(data_dir).sql(amounts_sql).fetchall()
    }
    actual = analysis.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.sale_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        amounts = groups[row[:2]]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(r - quantile * len(amounts)) for r in ranks)
                <= 0.001 * len(amounts) + 1
            )


def test_approx_heavy_accounts_are_within_tolerance(spark, data_dir):
    reference = connect_duckdb(data_dir).sql("""
        SELECT customer_id, product_id, count(*) FROM wh_sales
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
    """)
    exact = {row[:2]: row[2] for row in reference.fetchall()}
    total = sum(exact.values())
    actual = analysis.approx_heavy_accounts(spark, data_dir).collect()
    assert {row[:2] for row in actual} >= {
        k for k, n in exact.items() if n >= 0.0005 * total
    }
    for row in actual:
        assert row.all_sales == total
        assert exact[row[:2]] >= 0.0004 * total
        assert abs(row.approx_sales - exact[row[:2]]) <= 0.0001 * total


def test_audit_sample_is_stratified_and_unbiased(spark, data_dir):
    sales = {row[0]: row for row in connect_duckdb(data_dir).sql(STRATA_SQL).fetchall()}
    sample_df = audits.audit_sample_sales(spark, data_dir)
    sampled = [
        sales[row.sale_id] for row in sample_df.select("sale_id").distinct().collect()
    ]
    assert_same_rows(
        sample_df, [(*row[:5], row[4] / min(row[4], 50)) for row in sampled]
    )
    quotas = {(*row[1:3], min(row[4], 50)) for row in sales.values()}
    assert_same_rows(sample_df.groupBy("territory", "sale_year").count(), quotas)
    assert (
        0.48
        < sum((rank - 0.5) / size for *_, size, rank in sampled) / len(sampled)
        < 0.52
    )


def test_audit_sample_fills_quota_when_all_ids_have_high_hashes(spark, odd_dir):
    ids_df = spark.range(20_000).filter("xxhash64(0, id) > 8e18").toDF("sale_id")
    sales_df = ids_df.selectExpr(
        "*", "1L AS rep_id", "DATE(NULL) AS sale_date", "1 AS total_amount"
    )
    warehouse = Dataset(spark, odd_dir).warehouse._replace(sales=sales_df)
    assert quality.sample_sales_for_audit(warehouse).count() == 50


def test_audit_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    warehouse = Dataset(spark, odd_dir).warehouse
    shuffled = warehouse._replace(sales=warehouse.sales.repartition(7, "txn_id"))
    sample = set(quality.sample_sales_for_audit(warehouse, 3).collect())
    assert set(quality.sample_sales_for_audit(shuffled, 3).collect()) == sample
    assert set(quality.sample_sales_for_audit(warehouse, 3, seed=1).collect()) != sample


def test_customer_entity_groups_match_reference_components(spark, data_dir):
    customers = [
        (key, re.sub(r"[ \t\r\n]+", " ", (name or "").lower()).strip(" "), country)
        for key, name, country in map(
            dict.values, build.read_table(data_dir, "wh_customers")
        )
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(customers, 2)
        if a[1] and b[1] and a[2] == b[2] and within_one_edit(a[1], b[1])
    ]
    groups = reference_connected_components([row[0] for row in customers], edges)
    expected = [
        (key, group, list(groups.values()).count(group))
        for key, group in groups.items()
    ]
    assert_same_rows(audits.customer_entity_groups(spark, data_dir), expected)


def test_account_teams_match_reference_components(spark, data_dir):
    account_reps = connect_duckdb(data_dir).sql("""
        SELECT list(DISTINCT rep_id) FROM wh_sales
        JOIN wh_reps USING (rep_id) JOIN wh_customers USING (customer_id) GROUP BY customer_id
    """)
    account_reps = [row[0] for row in account_reps.fetchall()]
    edges = [pair for reps in account_reps for pair in combinations(reps, 2)]
    rep_ids = [row["rep_id"] for row in build.read_table(data_dir, "wh_reps")]
    teams = reference_connected_components(rep_ids, edges)
    account_teams = [teams[reps[0]] for reps in account_reps]
    expected = [
        (rep_id, team, list(teams.values()).count(team), account_teams.count(team))
        for rep_id, team in teams.items()
    ]
    assert_same_rows(analysis.rep_account_teams(spark, data_dir), expected)
