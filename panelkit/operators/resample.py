"""Resample time series to quarterly and annual frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trunc

from panelkit.functions.periods import quarter_label


def aggregate_by_quarter(
    df: DataFrame, keys: Sequence[str], date_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by key and calendar ``quarter`` of ``date_col``."""
    grouped = df.groupBy(*keys, trunc(date_col, "quarter").alias("quarter")).agg(
        *aggregates
    )
    return grouped.withColumn("quarter", quarter_label("quarter"))


def aggregate_by_year(df: DataFrame, date_col: str, *aggregates: Column) -> DataFrame:
    """Aggregate by calendar year of ``date_col``, keyed by the year's first day, ``year_start``."""
    return df.groupBy(trunc(date_col, "year").alias("year_start")).agg(*aggregates)
