"""Lenient parsers for raw text that return null for malformed input."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, nanvl, when

from panelkit.functions.columns import ColumnOrName, as_column

# Spark's casts are too permissive for these feeds: '1d' and 'NaN' parse as numbers, '2019-03' as a date.
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    text = as_column(text)
    # Modulo infinity preserves finite values and turns an overflow such as '1e999' into NaN.
    finite = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(_NUMBER_PATTERN), finite)


def to_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a bigint."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def composite_key(parts: Sequence[ColumnOrName], separator: str = ".") -> Column:
    """Concatenate the key parts with ``separator``. Unlike ``concat_ws``, return null if any part is null."""
    separator_col = lit(separator)
    return concat(*[column for part in parts for column in (separator_col, part)][1:])


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of ``keywords`` as a case-insensitive substring."""
    if not keywords:
        return lit(False)
    return lower(text).rlike(
        "|".join(re.escape(keyword.lower()) for keyword in keywords)
    )
