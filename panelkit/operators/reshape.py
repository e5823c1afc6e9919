"""Reshape between wide extracts (one column per series and period) and long tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    make_date,
    posexplode_outer,
    transform,
    when,
)

from panelkit.functions.columns import constant, quote_identifier
from panelkit.functions.parsing import to_number
from panelkit.functions.periods import quarter_label

# Value column names: ``<series>_1992k1`` for quarters and ``<series>_1992`` for years.
QUARTERLY_PATTERN = re.compile(r"(?P<series>.+)_(?P<year>[0-9]{4})k(?P<quarter>[1-4])")
ANNUAL_PATTERN = re.compile(r"(?P<series>.+)_(?P<year>[0-9]{4})")

CELLS = "cells"


@dataclass(frozen=True, order=True)
class PeriodColumn:
    """A value column of a wide extract. Annual columns are treated as starting in quarter 1."""

    series: str
    year: int
    quarter: int
    name: str

    @property
    def start(self) -> date:
        """The first day of the period."""
        return date(self.year, 3 * self.quarter - 2, 1)

    def describe(self) -> dict[str, object]:
        """Return the series and period fields that identify this column in a long table."""
        return {
            "series": self.series,
            "time_period": self.name.rpartition("_")[2].upper(),
            "year": self.year,
            "quarter": f"{self.year:04}Q{self.quarter}",
            "quarter_start": self.start,
        }


_PERIOD_METADATA_SCHEMA = (
    "series string, time_period string, year bigint, quarter string, quarter_start date"
)


def parse_period_columns(
    wide_df: DataFrame, pattern: re.Pattern[str]
) -> list[PeriodColumn]:
    """Return an extract's value columns sorted by series and period; raise ``ValueError`` if none match."""
    period_columns = [
        PeriodColumn(
            match["series"],
            int(match["year"]),
            int(match.groupdict().get("quarter", 1)),
            name,
        )
        for name in wide_df.columns
        if (match := pattern.fullmatch(name))
    ]
    if not period_columns:
        raise ValueError(
            f"The extract has no value column named like {pattern.pattern}"
        )
    return sorted(period_columns)


def text_array(df: DataFrame, names: Sequence[str | None]) -> Column:
    """Combine the named columns into a string array, with a null element for each None.

    Packing immediately after the scan keeps plans narrow enough for whole-stage code generation.
    """
    dtypes = dict(df.dtypes)
    cells = [
        (
            quote_identifier(name)
            if dtypes.get(name) == "string"
            else f"string({quote_identifier(name) if name else 'NULL'})"
        )
        for name in names
    ]
    return expr(f"array({', '.join(cells)})")


def pack_cells(
    wide_df: DataFrame, id_cols: Sequence[Column | str], columns: Sequence[PeriodColumn]
) -> DataFrame:
    """Select the ID columns and pack the value columns into the string array ``cells``."""
    return wide_df.select(
        *id_cols, text_array(wide_df, [column.name for column in columns]).alias(CELLS)
    )


def _period_metadata_at(columns: Sequence[PeriodColumn], position_col: str) -> Column:
    metadata = [column.describe() for column in columns]
    return constant(metadata, f"array<struct<{_PERIOD_METADATA_SCHEMA}>>")[
        col(position_col)
    ]


def unpack_cells(packed: DataFrame, columns: Sequence[PeriodColumn]) -> DataFrame:
    """Unpivot to one row per cell with its ``value``, series and period, keeping null cells."""
    id_cols = [name for name in packed.columns if name != CELLS]
    exploded = packed.select(
        *id_cols, posexplode_outer(CELLS).alias("_position", "value")
    )
    with_metadata = exploded.withColumn(
        "_header", _period_metadata_at(columns, "_position")
    )
    return with_metadata.select(*id_cols, "_header.*", "value")


def unpack_numbers(packed: DataFrame, columns: Sequence[PeriodColumn]) -> DataFrame:
    """Unpivot string cells with :func:`unpack_cells` and parse the values as numbers."""
    return unpack_cells(packed, columns).withColumn("value", to_number("value"))


def unpack_by_period(
    packed: DataFrame, columns: Sequence[PeriodColumn], aliases: Mapping[str, str]
) -> DataFrame:
    """Unpack numeric cells to one row per period and one column per series, without a shuffle.

    Series in ``aliases`` come first, are renamed, and are null if missing from the extract.
    All other series keep their original names.
    """
    periods = sorted(
        {column.start: column for column in columns}.values(), key=lambda c: c.start
    )
    cell_positions = {
        (column.series, column.start): index for index, column in enumerate(columns)
    }
    cells = col(CELLS)

    def build_series_array(series: str) -> Column:
        positions = constant(
            [cell_positions.get((series, period.start)) for period in periods],
            "array<int>",
        )
        return transform(positions, lambda index: cells[index]).alias(
            aliases.get(series, series)
        )

    series_arrays = [
        build_series_array(series)
        for series in dict.fromkeys([*aliases, *(c.series for c in columns)])
    ]
    id_cols = [name for name in packed.columns if name != CELLS]
    exploded = packed.select(
        *id_cols,
        posexplode_outer(arrays_zip(*series_arrays)).alias("_position", "_row"),
    )
    with_metadata = exploded.withColumn(
        "_period", _period_metadata_at(periods, "_position")
    )
    return with_metadata.select(
        *id_cols, "_period.quarter", "_period.quarter_start", "_row.*"
    )


def pivot_series(
    long_df: DataFrame, keys: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key and one column per series in ``aliases``, taking the minimum ``value``."""
    series, value = col("series"), col("value")
    return long_df.groupBy(*keys).agg(
        *[
            F.min(when(series == source, value)).alias(name)
            for source, name in aliases.items()
        ]
    )


def upsample_to_quarters(annual: DataFrame, year_col: str = "year") -> DataFrame:
    """Repeat each row for the four quarters of its year. Rows with a null year are dropped."""
    first_month = explode(lit([1, 4, 7, 10]))
    quarters = annual.filter(isnotnull(year_col)).withColumn("_month", first_month)
    with_start_date = quarters.withColumn(
        "quarter_start", make_date(year_col, "_month", lit(1))
    )
    return with_start_date.withColumn("quarter", quarter_label("quarter_start")).drop(
        "_month"
    )


def text_columns(df: DataFrame, names: Sequence[str]) -> list[Column | str]:
    """Return the named columns cast to string, using null for columns missing from ``df``."""
    dtypes = dict(df.dtypes)
    return [
        (
            quote_identifier(name)
            if dtypes.get(name) == "string"
            else expr(
                f"string({quote_identifier(name) if name in dtypes else 'NULL'}) AS {quote_identifier(name)}"
            )
        )
        for name in names
    ]
