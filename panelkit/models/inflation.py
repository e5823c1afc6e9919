"""Forecast consumer prices one year ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, exp, log, when, zeroifnull

from panelkit.functions.measures import clip, deflate
from panelkit.operators.joins import join_by_quarter
from panelkit.operators.windows import ordered_window, calendar_lag, with_growth
from panelkit.plans.consumer_prices import (
    ITEM_KEY,
    aggregate_to_deflator,
    get_current_prices,
)
from panelkit.plans.house_prices import SEGMENT_KEY, hpi_levels
from panelkit.sources.tables import read_dataset

_KEYS = [*ITEM_KEY, "series"]
_RECENT_YEARS = 3
# Annual log changes are clipped to this magnitude to limit the impact of a single bad value.
_CHANGE_LIMIT = 0.25


def _with_next_year_forecast(prices: DataFrame) -> DataFrame:
    """Add ``previous_value`` and ``next_value``, a forecast based on recent and long-run inflation.

    Non-positive values have no inflation rate and are carried forward unchanged.
    """
    recent_avg, long_run_avg = (
        avg("change").over(ordered_window(_KEYS, "year").rangeBetween(start, 0))
        for start in (1 - _RECENT_YEARS, Window.unboundedPreceding)
    )
    drift = when(
        col("value") > 0, coalesce((recent_avg + long_run_avg) / 2, long_run_avg)
    )
    return (
        prices.withColumn("previous_value", calendar_lag("value", _KEYS, "year", 1))
        .withColumn("change", clip(log("value") - log("previous_value"), _CHANGE_LIMIT))
        .withColumn("next_value", col("value") * exp(zeroifnull(drift)))
    )


def forecast_prices(prices: DataFrame, first_year: int = 2015) -> DataFrame:
    """Forecast annual prices for each item with a non-null key, using only prior years."""
    forecasts = _with_next_year_forecast(prices.dropna(subset=ITEM_KEY)).select(
        *_KEYS,
        "year",
        "previous_value",
        col("value").alias("actual_value"),
        calendar_lag("next_value", _KEYS, "year", 1).alias("predicted_value"),
    )
    return forecasts.filter((col("year") >= first_year) & (col("previous_value") > 0))


def build_extended_deflator(prices: DataFrame) -> DataFrame:
    """Build the quarterly deflator, using forecasts for any missing year that follows a year with data.

    A forecast covers exactly the items in the previous year's average, so a change in basket
    composition alone never causes a level shift.
    """
    forecasts = (
        _with_next_year_forecast(prices)
        .selectExpr("year + 1 AS year", "next_value AS value")
        .dropna()
    )
    predicted = aggregate_to_deflator(forecasts).selectExpr(
        "quarter", "cpi_index AS predicted"
    )
    return (
        aggregate_to_deflator(prices)
        .join(predicted, "quarter", "full")
        .selectExpr(
            "quarter",
            "coalesce(cpi_index, predicted) AS cpi_index",
            "cpi_index IS NULL AND predicted IS NOT NULL AS cpi_is_forecast",
        )
    )


def real_prices_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real house prices and their growth up to the latest quarter, flagging rows that use forecast CPI."""
    deflator = build_extended_deflator(
        get_current_prices(read_dataset(spark, data_dir, "cpi"))
    )
    levels = hpi_levels(spark, data_dir).select(*SEGMENT_KEY, "quarter", "hpi_index")
    levels_with_cpi = join_by_quarter(
        levels, deflator, "cpi_index double, cpi_is_forecast boolean"
    )
    real_prices = levels_with_cpi.withColumn(
        "real_hpi_proxy", deflate("hpi_index", "cpi_index")
    )
    return with_growth(
        real_prices,
        SEGMENT_KEY,
        "quarter",
        {"real_hpi_proxy_yoy_pct": ("real_hpi_proxy", 4)},
    )


def forecast_missing_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast consumer prices for the unpublished year, and for past years as a backtest."""
    return forecast_prices(get_current_prices(read_dataset(spark, data_dir, "cpi")))
