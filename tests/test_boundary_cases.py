"""Boundary-case tests that run queries on small synthetic inputs with hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.queries.catalog import get_all_queries
from tests.helpers import build
from tests.helpers.build import NOON, rep_record, txn_record
from tests.helpers.compare import assert_same_rows

DIMENSIONS = {
    "wh_products": [(1, "Alpha"), (2, "Beta")],
    "wh_customers": [(1, "Birch", "Peru"), (2, "Cole", "Peru"), (3, "Dune", None)],
    "wh_reps": [
        (1, "Ada", "Stone", "North", 0.1),
        (2, "Bo", None, "South", 1.25),
        (3, "Ada Stone", None, None, 0.0),
    ],
}
parse_date = date.fromisoformat


def sale(
    when="2021-01-01", amount="1", *, units=1, product=1, rep=1, customer=1, txn=None
):
    return (
        txn,
        product,
        rep,
        customer,
        when and parse_date(when),
        units,
        Decimal(amount),
    )


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name, expected, *sales, columns="*", where="true", **tables
    ):
        sales_rows = [(sale_id, *row) for sale_id, row in enumerate(sales, 1)]
        data_dir = build.write_tables(
            tmp_path, **DIMENSIONS | {"wh_sales": sales_rows} | tables
        )
        result_df = get_all_queries()[query_name](spark, data_dir)
        assert_same_rows(result_df.filter(where).select(columns.split()), expected)

    return assert_query_result


def test_trace_returns_flags_excess_returns_and_keeps_unmatched_ones(check):
    check(
        "trace_returns",
        [
            (parse_date("2020-12-31"), 1, None, "no_order"),
            (parse_date("2021-01-02"), 10, 10, "covered"),
            (parse_date("2021-01-03"), 10, 20, "exceeds_order"),
            (parse_date("2021-01-04"), 2, 2, "covered"),
            (None, 3, None, "untraceable"),
            (parse_date("2021-01-02"), 4, None, "untraceable"),
            (parse_date("2021-01-02"), 5, None, "untraceable"),
        ],
        sale("2020-12-31", units=-1),
        sale("2021-01-01", units=10),
        sale("2021-01-02", units=-10),
        sale("2021-01-03", units=-10),
        sale("2021-01-04", units=2),
        sale("2021-01-04", units=-2),
        sale(None, units=-3),
        sale("2021-01-02", units=-4, customer=None),
        sale("2021-01-02", units=-5, product=None),
        columns="return_date returned_units returned_since_order status",
    )


def test_trailing_demand_window_includes_exactly_27_preceding_days(check):
    check(
        "product_trailing_demand",
        [
            (parse_date("2021-01-01"), 1, 1),
            (parse_date("2021-01-28"), 11, 2),
            (parse_date("2021-01-29"), 110, 1),
        ],
        sale("2021-01-01", units=1, customer=1),
        sale("2021-01-28", units=10, customer=2),
        sale("2021-01-29", units=100, customer=None),
        columns="sale_date trailing_units trailing_customers",
    )


def test_year_to_date_handles_leap_day(check):
    dates = "2019-02-28 2019-03-01 2020-02-29 2021-02-28 2021-03-01".split()
    check(
        "rep_year_to_date",
        zip(map(parse_date, dates), [1, 3, 4, 8, 24], [0, 0, 1, 0, 4], strict=True),
        *(sale(sale_date, 2**i) for i, sale_date in enumerate(dates)),
        columns="sale_date ytd_amount prior_ytd_amount",
    )


def test_top_five_streak_resets_on_gap_year_or_rank_six(check):
    check(
        "rep_rank_changes",
        [
            (2018, 1, None, 1),
            (2019, 1, 1, 2),
            (2021, 1, None, 1),
            (2022, 6, 1, 0),
            (2023, 1, 6, 1),
        ],
        *(sale(f"{year}-01-01", rep=6) for year in (2018, 2019, 2021, 2022, 2023)),
        *(sale("2022-01-01", rep=rep_id) for rep_id in range(1, 6)),
        wh_reps=[(rep_id, f"Rep {rep_id}", None, None, 0.0) for rep_id in range(1, 7)],
        where="rep_name = 'Rep 6'",
        columns="sale_year sales_rank previous_rank top_five_streak",
    )


def test_price_at_exactly_three_times_median_is_not_an_outlier(check):
    prices = ["0.99", "1", "2", "3", "4", "5", "9", "9.01"]
    expected = [(1, 1, 2021, 0.99, 3), (8, 1, 2021, 9.01, 3)]
    check("unit_price_outliers", expected, *(sale(amount=price) for price in prices))


def test_rep_ranking_series_sorts_ascending_and_strips_trailing_zeros(check):
    check(
        "series_rep_ranking",
        [
            (0, 1, "Rep:  Bo <br>Total Sales : $ 35.5"),
            (2021, 1, "Rep:  Bo <br>Total Sales : $ -0.25"),
            (2021, 2, "Rep:  Ada Stone <br>Total Sales : $ 1200"),
        ],
        sale(amount="1000"),
        sale(amount="200", rep=3),
        sale(amount="-0.25", rep=2),
        sale(None, "35.50", rep=2),
        columns="sale_year position label",
    )


def test_product_quarter_series_does_not_fill_missing_quarters(check):
    expected = [
        (0, "Alpha", 1, "Unknown", 4),
        (2021, "Alpha", 1, "Q2", 1),
        (2021, "Alpha", 2, "Q4", 2),
    ]
    sales = sale("2021-06-30", "1"), sale("2021-10-01", "2"), sale(None, "4")
    check("series_product_quarters", expected, *sales)


def test_product_region_series_sorts_nulls_first(check):
    expected = [
        ("Alpha", 1, None, 3),
        ("Alpha", 2, "North", 1),
        ("Alpha", 3, "South", 2),
    ]
    check(
        "series_product_regions",
        expected,
        *(sale(units=rep, rep=rep) for rep in (1, 2, 3, 99)),
    )


def test_rep_average_series_counts_only_active_quarters(check):
    sales = (
        sale("2019-01-01", "1"),
        sale("2019-03-31", "2"),
        sale("2019-12-31", "4"),
        sale(),
    )
    check(
        "series_rep_average",
        [("Ada Stone", 1, 2019, 3.5), ("Ada Stone", 2, 2021, 1)],
        *sales,
    )


def test_sales_cube_distinguishes_null_territory_from_grand_total(check):
    check(
        "sales_cube",
        [(True, "North", 1, 1), (True, None, 1, 2), (False, None, 2, 3)],
        sale(amount="1"),
        sale(None, "2", rep=3),
        where="time_level = 'all' AND NOT by_product",
        columns="by_territory territory sale_count total_amount",
    )


def test_quarter_growth_requires_positive_baseline(check):
    check(
        "product_quarter_growth",
        [
            ("Alpha", 2020, "Q4", 10, None, None),
            ("Alpha", 2021, "Q1", 0, -1, None),
            ("Alpha", 2021, "Q2", -5, None, None),
            ("Alpha", 2021, "Q3", 20, None, None),
            ("Alpha", 2021, "Q4", 25, 0.25, 1.5),
        ],
        *map(
            sale,
            ["2020-12-31", "2021-04-01", "2021-07-01", "2021-10-01"],
            [10, -5, 20, 25],
        ),
    )


def test_revenue_bridge_splits_volume_and_price_effects_and_skips_gap_years(check):
    check(
        "product_revenue_bridge",
        [(2020, 80, 50, 30)],
        sale("2019-01-01", "100", units=10),
        sale("2020-01-01", "180", units=15),
        sale("2022-01-01", "999", units=1),
        columns="sale_year amount_change volume_effect price_effect",
    )


def test_top_products_exclude_negative_net_units(check):
    check(
        "top_products_per_territory",
        [
            ("North", 1, "Alpha", 2, 0.5, 2 / 3),
            ("North", 2, "Beta", 2, 0.5, 2),
            ("South", 1, "Alpha", 4, 1, 4 / 3),
        ],
        sale(units=2),
        sale(units=2, product=2),
        sale(units=4, rep=2),
        sale(units=-3, rep=2, product=2),
    )


def test_commission_is_unrounded_and_net_of_returns(check):
    check(
        "rep_commission_by_quarter",
        [(2, 2021, "Q1", 0.07, 1.25, 0.0875), (1, 0, "Unknown", 5, 0.1, 0.5)],
        sale("2021-01-01", "0.10", rep=2),
        sale("2021-03-31", "-0.03", rep=2),
        sale(None, "5"),
    )


def test_sales_trend_requires_three_quarters_and_skips_empty_ones(check):
    dates = ["2020-10-01", "2021-01-01", "2021-07-01"]
    check(
        "rep_sales_trend",
        [(1, 3, 10, 40, 1), (2, 3, 0, 7, None)],
        *map(sale, dates, [10, 20, 40]),
        *(sale(sale_date, "7", rep=2) for sale_date in dates),
        *(sale(sale_date, rep=3) for sale_date in dates[:2]),
    )


def test_returning_to_previous_territory_creates_new_version(check):
    timestamps = [datetime(2025, 3, 1, 12 + offset) for offset in range(4)]
    records = [
        rep_record(
            position=offset, arrived=NOON + timedelta(hours=offset), territory=territory
        )
        for offset, territory in enumerate(["North", "North", None, "North"])
    ]
    expected = [
        (1, 1, "North", timestamps[0], timestamps[2]),
        (1, 2, None, timestamps[2], timestamps[3]),
        (1, 3, "North", timestamps[3], None),
    ]
    check("rep_territory_history", expected, rep_records=records * 2)


def test_territory_change_is_effective_from_start_of_day(check):
    check(
        "sales_by_territory_as_of",
        [("North", "South", 2, 3), ("South", "South", 1, 3)],
        rep_records=[
            rep_record(position=1),
            rep_record(
                position=2,
                arrived=datetime(2025, 3, 3, 23, 59, tzinfo=UTC),
                territory="South",
            ),
        ],
        txn_records=[
            txn_record(position=i, date=sale_date, total=str(i))
            for i, sale_date in enumerate(
                ["2/28/2025", "3/1/2025", "3/2/2025", "3/3/2025"]
            )
        ],
    )


def test_country_sales_count_distinct_customers(check):
    expected = [(2021, "North", "Peru", 3, 2, 1, 3), (2021, "North", None, 1, 1, 1, 1)]
    check(
        "territory_country_sales",
        expected,
        *(sale(customer=n) for n in (1, 1, 2, 3, 99, None)),
    )


def test_customer_pareto_breaks_ties_by_id_and_excludes_zero_revenue(check):
    sales = sale(customer=3), sale(customer=2), sale(amount="5"), sale(amount="-5")
    check("customer_pareto", [(2, "Peru", 1, 1, 1, 0.5), (3, None, 1, 2, 1, 1)], *sales)


def test_cohorts_split_at_quarter_boundaries(check):
    check(
        "customer_cohort_retention",
        [
            (2020, "Q4", 0, 2, 2, 1, 2),
            (2020, "Q4", 2, 1, 2, 0.5, 1),
            (2021, "Q1", 0, 1, 1, 1, 1),
        ],
        sale("2020-10-01"),
        sale("2020-12-31", customer=2),
        sale("2021-01-01", customer=3),
        sale("2021-04-01", customer=2),
    )


def test_reorder_gaps_use_distinct_order_dates(check):
    dates = ["2020-02-28", "2020-02-28", "2020-03-01", "2020-03-06"]
    excluded_sales = sale("2020-03-03", units=-1), sale(customer=2), sale(customer=2)
    check(
        "customer_reorder_gaps",
        [(1, 1, 3, parse_date(dates[-1]), 3.5, 5)],
        *map(sale, dates),
        *excluded_sales,
    )


def test_primary_key_check_compares_keys_exactly_and_once_per_file(check):
    check(
        "primary_key_check",
        [
            ("products", "A", None, 2, False),
            ("customers", "Dune", None, 1, True),
            ("reps", "1", None, 2, False),
        ],
        wh_products=list(enumerate(["A", "A", "a", "A "])),
        rep_records=[
            rep_record(position=n, rid=rid)
            for n, rid in enumerate(["r01", "r1", "r9", "r9"])
        ],
    )


def test_dimension_rows_are_idle_unless_referenced_in_latest_year(check):
    check(
        "idle_dimension_rows",
        [
            ("customers", 2, parse_date("2020-12-31"), 2),
            ("customers", 3, None, 0),
            ("products", 2, None, 0),
        ],
        sale("2021-01-01"),
        sale("2020-12-31", customer=2),
        sale(None, customer=2),
        where="dimension_name != 'reps'",
    )


def test_field_profile_distinguishes_missing_empty_and_unparseable_values(check):
    check(
        "profile_txn_fields",
        [(parse_date("2025-03-01"), "qty", 6, 3, 1, 1, 2)],
        txn_records=[
            txn_record(position=i, qty=qty)
            for i, qty in enumerate([None, [], [None, "1"], "", " ", [" 2 ", "junk"]])
        ],
        where="field_name = 'qty'",
    )


def test_currency_mix_groups_by_raw_code_and_rounds_per_sale(check):
    rows = [
        ("USD", "0.005"),
        ("USD", "0.005"),
        ("usd", "-0.005"),
        (None, "1"),
        ("USD", "junk"),
    ]
    check(
        "currency_mix",
        [
            (2025, "USD", 2, 0.02, 0.5),
            (2025, "usd", 1, -0.01, 0.25),
            (2025, None, 1, 1, 0.25),
        ],
        txn_records=[
            txn_record(position=i, currency=currency, total=total)
            for i, (currency, total) in enumerate(rows)
        ],
    )


def test_txn_id_reuse_counts_only_identical_sales_as_duplicates(check):
    sales = *[sale(None, "5", txn=7)] * 3, sale(txn=7), sale(txn=8), sale(), sale()
    check("txn_id_reuse", [(7, 4, 2, 2, 10)], *sales)


def test_shared_rep_names_match_on_concatenated_full_name(check):
    expected = [(1, "Ada Stone", "North", 2, 4, 4), (3, "Ada Stone", None, 2, 0, 4)]
    check("shared_rep_names", expected, sale(amount="4"), sale(rep=2))


def test_txn_deduplication_keeps_earliest_arrival(check):
    check(
        "drop_resent_txns",
        [("b.xml", 2, "1", 3, 2), ("b.xml", 3, "1", 1, 1)],
        txn_records=[
            *[txn_record("a.xml", 1, NOON + timedelta(hours=1), currency="EUR")] * 2,
            txn_record("b.xml", 2, product=["Alpha", "Beta"]),
            txn_record("b.xml", 3, total="1.0"),
        ],
    )


def test_xml_layout_profile_counts_explicit_nodes_in_well_formed_documents(check):
    earlier = datetime(2025, 3, 1, 11)
    noon = datetime(2025, 3, 1, 12)
    xml = (
        '<a xmlns:n="urn:n"><b/><!-- <c/> --><b n:k=""> </b><b><![CDATA[<c/>]]></b></a>'
    )
    check(
        "profile_xml_layouts",
        [
            ("/a", 2, 2, 0, 1, earlier, noon, "z/2.xml"),
            ("/a/b", 3, 1, 2, 1, noon, noon, "1.xml"),
            ("/a/b/@n:k", 1, 1, 0, 1, noon, noon, "1.xml"),
        ],
        xml_files=[
            ("1.xml", NOON, xml),
            (
                "z/2.xml",
                NOON - timedelta(hours=1),
                '<!DOCTYPE a [<!ATTLIST a d CDATA "0">]><a/>',
            ),
            ("cut.xml", NOON, "<a><b/>"),
            ("other.XML", NOON, xml),
        ],
    )
