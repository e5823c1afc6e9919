"""Date arithmetic and period code parsing for statistical extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    left,
    length,
    lit,
    lpad,
    make_date,
    nullif,
    overlay,
    substring,
    substring_index,
    when,
)

from panelkit.functions.columns import ColumnOrName, as_column

# Month codes at or above this value denote annual figures.
FIRST_ANNUAL_CODE = 90


def split_header(header: ColumnOrName, separator: str) -> tuple[Column, Column]:
    """Split ``<series><separator><period>`` into the series name and period code.

    The series name may itself contain the separator.
    """
    period = substring_index(header, separator, -1)
    return left(header, length(header) - length(period) - len(separator)), period


def normalize_quarter(code: ColumnOrName) -> Column:
    """Convert a source quarter code such as ``1992K1`` to ``1992Q1``, returning null for other formats."""
    code = as_column(code)
    return when(code.rlike(r"\A[0-9]{4}K[1-4]\z"), overlay(code, lit("Q"), 5))


def period_start(code: ColumnOrName) -> Column:
    """Return the start date of a year (``1992``) or quarter (``1992K1``, ``1992Q1``)."""
    year = substring(code, 1, 4).try_cast("int")
    # A failed cast throws internally, which is slow, so null out a year-only code's empty quarter first.
    quarter_digit = nullif(substring(code, 6, 1), lit(""))
    quarter = coalesce(quarter_digit.try_cast("int"), lit(1))
    return when(quarter.between(1, 4), make_date(year, quarter * 3 - 2, lit(1)))


def period_kind(month_code: ColumnOrName) -> Column:
    """Classify a period as annual or unknown based on its month code."""
    code = as_column(month_code)
    is_annual = code.rlike(r"\A *[0-9]++ *\z") & (
        code.try_cast("double") >= FIRST_ANNUAL_CODE
    )
    return when(is_annual, "annual_assumed_from_code").otherwise("unknown")


def _label(year: Column, quarter: Column) -> Column:
    return concat(lpad(year, 4, "0"), lit("Q"), quarter)


def quarter_label(date: ColumnOrName) -> Column:
    """Format ``date`` as a quarter label such as ``1992Q1``."""
    return _label(F.year(date), F.quarter(date))


def quarter_number(date: ColumnOrName) -> Column:
    """Return the number of quarters since year zero, so that quarter offsets can be found by subtraction."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_number_label(quarter_index: ColumnOrName) -> Column:
    """Convert an index from :func:`quarter_number` to a quarter label."""
    quarter_index = as_column(quarter_index)
    return _label(floor(quarter_index / 4), quarter_index % 4 + 1)


def decade(date: ColumnOrName) -> Column:
    """Return the year rounded down to a multiple of ten."""
    year = F.year(date)
    return year - year % 10
