from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import labels, parsing, periods
from tests.helpers import plain_load

REFERENCE_PARSERS = {
    parsing.parse_id: plain_load.to_id,
    parsing.parse_rep_id: plain_load.to_rep_id,
    parsing.parse_units: plain_load.to_units,
    parsing.parse_money: plain_load.to_money,
    parsing.parse_date: plain_load.to_date,
}

PARSER_CASES = {
    parsing.parse_id: {
        "007": 7,
        "\t9\n": 9,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "r1": None,
    },
    parsing.parse_rep_id: {
        "r007": 7,
        "7": 7,
        "1r2": 12,
        "R7": None,
        "rr7": None,
        "r": None,
    },
    parsing.parse_units: {
        "12.7": 12,
        " -12.7 ": -12,
        "+3": 3,
        "-0.9": 0,
        "1e3": None,
        "5.": None,
    },
    parsing.parse_money: {
        "1.005": Decimal("1.01"),
        "\n-1.005\t": Decimal("-1.01"),
        "1.004999999": Decimal("1.00"),
        "$1": None,
        "1\N{LINE SEPARATOR}": None,
    },
    parsing.parse_rate: {
        "1.25": 1.25,
        " 0.1\n": 0.1,
        "NaN": None,
        "1d": None,
        "10%": None,
    },
    parsing.parse_date: {
        "4/1/2021": date(2021, 4, 1),
        " 06-30/2021\n": date(2021, 6, 30),
        "2/29/2020": date(2020, 2, 29),
        **dict.fromkeys(
            ["2/30/2021", "13/1/2021", "1/2/21", "2021-03-04", "NA-NA-NA", "1/1/0000"]
        ),
    },
}


def apply(spark, column_fn, values, kind="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_handle_valid_and_invalid_input(spark, configure, parse, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {**PARSER_CASES[parse], "": None, None: None}
    assert apply(spark, parse, expected) == list(expected.values())


TEXT_FRAGMENTS = st.sampled_from(
    ["0", "1", "2", "12", "31", "2024", "5" * 9, *"r+-./ \t\n"]
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=6).map("".join), min_size=80, max_size=120
    )
)
def test_parsers_match_python_reference(spark, texts):
    actual = apply(
        spark, lambda col: F.struct(*(parse(col) for parse in REFERENCE_PARSERS)), texts
    )
    assert actual == [
        tuple(parse(text) for parse in REFERENCE_PARSERS.values()) for text in texts
    ]


def test_extracts_year_quarter_and_month(spark):
    def extract_periods(col):
        return F.struct(
            periods.sale_year(col), periods.sale_quarter(col), periods.sale_month(col)
        )

    actual = apply(
        spark, extract_periods, [date(2021, 3, 31), date(2021, 10, 1), None], "date"
    )
    assert actual == [(2021, "Q1", "03"), (2021, "Q4", "10"), (0, "Unknown", None)]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2025)
    ]
    assert apply(spark, periods.utc_date, timestamps, "timestamp") == [
        t.date() for t in timestamps
    ]


def test_formats_amount_labels(spark):
    amounts = [
        Decimal(text) for text in ("1200.00", "35.50", "-0.25", "0.00", "100.05")
    ]
    plain_labels = apply(spark, labels.plain_amount, amounts, "decimal(28,2)")
    assert plain_labels == ["1200", "35.5", "-0.25", "0", "100.05"]
    dollar_labels = apply(spark, labels.dollars, amounts, "decimal(28,2)")
    assert dollar_labels == ["$1,200.00", "$35.50", "-$0.25", "$0.00", "$100.05"]
