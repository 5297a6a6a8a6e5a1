"""Parse raw strings into typed values. Missing or malformed input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.measures import as_column
from tallyhouse.tables import MONEY


def _full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` at both ends, allowing surrounding whitespace, which casts ignore."""
    return rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z"


_ID_PATTERN = _full_match_pattern(r"\d{1,18}+")
_NUMBER_PATTERN = _full_match_pattern(r"[+-]?+\d{1,9}+(?:\.\d{1,9}+)?+")
_DATE_PATTERN = _full_match_pattern(r"(\d\d?+)[/-](\d\d?+)[/-](?!0000)(\d{4})")


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    return F.when(as_column(text).rlike(pattern), as_column(text))


def parse_id(text: Column | str) -> Column:
    """Parse an id of 1 to 18 digits."""
    return _null_unless_matches(text, _ID_PATTERN).cast("bigint")


def parse_rep_id(text: Column | str) -> Column:
    """Parse a rep record's id with its optional ``r`` prefix: ``r007`` and ``7`` both return 7."""
    return parse_id(F.regexp_replace(text, r"\A([^r]*)r", "$1"))


def parse_units(text: Column | str) -> Column:
    """Parse a quantity as an integer, truncating any fractional part."""
    return F.substring_index(_null_unless_matches(text, _NUMBER_PATTERN), ".", 1).cast(
        "int"
    )


def parse_money(text: Column | str) -> Column:
    """Parse a monetary amount, rounded to cents (half away from zero)."""
    return _null_unless_matches(text, _NUMBER_PATTERN).cast(MONEY)


def parse_rate(text: Column | str) -> Column:
    """Parse a commission rate. Its unit is unspecified, so the range is not validated."""
    return _null_unless_matches(text, _NUMBER_PATTERN).cast("double")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``M/d/yyyy`` format, with ``/`` or ``-`` separators."""
    return F.regexp_replace(
        _null_unless_matches(text, _DATE_PATTERN), _DATE_PATTERN, "$3-$1-$2"
    ).try_cast("date")
