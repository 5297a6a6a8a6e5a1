"""Names, tooltips and titles shown in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format strings for chart tooltips and titles.
REP_TOOLTIP = "Rep:  %s <br>Total Sales : $ %s"
REP_CHART_TITLE = "Top 5 Sales Reps in %d"
PRODUCT_CHART_TITLE = "Total Sold by Quarter for Each Product - %d"


def rep_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Join a rep's non-null name parts with a space; return an empty string if both are null."""
    return F.concat_ws(" ", first_name, last_name).alias("rep_name")


def plain_amount(amount: Column) -> Column:
    """Format a decimal without digit grouping or trailing fractional zeros: 1200, 35.5, -0.25."""
    return F.regexp_replace(amount.cast("string"), r"\.0+$|(\.[0-9]*[1-9])0+$", "$1")


def dollars(amount: Column) -> Column:
    """Format an amount as currency for axis labels, e.g. $1,200.00 or -$0.25."""
    prefix = F.when(amount < 0, "-$").otherwise("$")
    return F.concat(prefix, F.format_number(F.abs(amount), 2))


def rep_tooltip(name: Column | str, total: Column) -> Column:
    return F.format_string(REP_TOOLTIP, name, plain_amount(total))


def rep_chart_title(year: Column | str = "sale_year") -> Column:
    return F.format_string(REP_CHART_TITLE, year)


def product_chart_title(year: Column | str = "sale_year") -> Column:
    return F.format_string(PRODUCT_CHART_TITLE, year)
