"""The cleaning rules that decide which raw rows reach Silver.

All rules are combined with AND, so their order does not change which rows are kept; the
order only matters when reporting the first reason a row fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake._util import as_col
from stationlake.functions.parsing import parse_date, parse_int
from stationlake.model import ANALYSED_ELEMENTS, KEPT, Period, YearRange



@dataclass(frozen=True)
class FolderMonth:
    """Scope of rows whose month comes from their delivery folder, held in two integer columns.

    Used when one job cleans several landing folders at once: each row must be dated inside
    the month of the folder it was delivered in.
    """

    year_col: str = "folder_year"
    month_col: str = "folder_month"


Scope = Period | YearRange | FolderMonth


def passed_qc(q_flag="q_flag") -> Column:
    """The reading passed every quality check: its quality flag is null or empty. A single space fails."""
    c = as_col(q_flag)
    return c.isNull() | (c == F.lit(""))


def has_value(value="value") -> Column:
    """The raw reading is a readable 32-bit integer; zero, negatives and -9999 count as readable."""
    return parse_int(value).isNotNull()


def in_years(years: YearRange, date: Column) -> Column:
    """The parsed date falls in the inclusive year range; a null date fails."""
    return F.year(date).between(years.first, years.last)


def in_period(period: Period, date: Column) -> Column:
    """The parsed date falls inside the period's month; late and early rows fail."""
    return (F.year(date) == F.lit(period.year)) & (F.month(date) == F.lit(period.month))


def in_scope(scope: Scope, date: Column) -> Column:
    if isinstance(scope, Period):
        return in_period(scope, date)
    if isinstance(scope, FolderMonth):
        return (F.year(date) == F.col(scope.year_col)) & (F.month(date) == F.col(scope.month_col))
    return in_years(scope, date)


def is_element(*names: str, element="element") -> Column:
    """The element is one of ``names``, compared exactly: case and spaces matter."""
    return as_col(element).isin(*(names or ANALYSED_ELEMENTS))


def keep_row(scope: Scope, raw_date="obs_date") -> Column:
    """True for a raw row that cleaning keeps. Null-safe: never null, so it can be counted directly."""
    date = parse_date(raw_date)
    # Cheapest tests first: AND stops at the first false one, so most dropped rows never reach
    # the date parse.
    rule = passed_qc() & is_element(*ANALYSED_ELEMENTS) & has_value() & in_scope(scope, date)
    return F.coalesce(rule, F.lit(False))


def drop_reason(scope: Scope, raw_date="obs_date", date: Column | None = None) -> Column:
    """The first cleaning rule a raw row fails, or ``'kept'`` when it fails none.

    ``date`` is the parsed date where a column holds it already, which saves parsing it for each rule.

    The rules are read in a fixed order: quality, missing_value, bad_date, out_of_range
    (outside the year range, or outside the month for a monthly load) and other_element.
    """
    date = parse_date(raw_date) if date is None else date
    return (
        F.when(~passed_qc(), F.lit("quality"))
        .when(~has_value(), F.lit("missing_value"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(~in_scope(scope, date), F.lit("out_of_range"))
        .when(~F.coalesce(is_element(*ANALYSED_ELEMENTS), F.lit(False)), F.lit("other_element"))
        .otherwise(F.lit(KEPT))
    )
