"""Estimate the seasonally adjusted index where the source does not publish one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lead,
    lit,
    log,
    median,
    quarter,
    when,
)

from panelkit.functions.measures import clip
from panelkit.functions.periods import quarter_number
from panelkit.operators.windows import ordered_window
from panelkit.plans.house_prices import SEGMENT_KEY, hpi_levels

# Centred one-year moving average that weights every season equally, keyed by lag in quarters.
_MOVING_AVERAGE_WEIGHTS = {-2: 0.125, -1: 0.25, 0: 0.25, 1: 0.25, 2: 0.125}
_MIN_PUBLISHED_PAIRS = 3
_LOG_FACTOR_LIMIT = 0.5


def _detrend_log_price(log_price_col: str) -> Column:
    window = ordered_window(SEGMENT_KEY, "quarter")
    period_number = quarter_number("quarter_start")
    is_contiguous = (
        lead(period_number, 2).over(window) - F.lag(period_number, 2).over(window) == 4
    )
    moving_avg = sum(
        F.lag(log_price_col, lag).over(window) * weight
        for lag, weight in _MOVING_AVERAGE_WEIGHTS.items()
    )
    return when(is_contiguous, col(log_price_col) - moving_avg)


def apply_seasonal_adjustment(
    levels: DataFrame, holdout_start: str = "2020Q1"
) -> DataFrame:
    """Divide each positive index value by the seasonal factor for its segment and quarter of the year.

    The factor is the median ratio of the unadjusted to the published adjusted index before
    ``holdout_start``. With too few published pairs, it falls back to the median ratio of the index
    to its centred moving average. It defaults to 1 if neither ratio is available.
    """
    is_training = col("quarter") < holdout_start
    log_ratios = (
        levels.filter("hpi_index > 0")
        .withColumn("log_price", log("hpi_index"))
        .withColumns(
            {
                "published": when(is_training, col("log_price") - log("hpi_sa_index")),
                "own": _detrend_log_price("log_price"),
            }
        )
    )
    season_window = Window.partitionBy(*SEGMENT_KEY, quarter("quarter_start"))
    published = median("published").over(season_window)
    estimated = median("own").over(season_window)
    has_min_pairs = count("published").over(season_window) >= _MIN_PUBLISHED_PAIRS
    factors = log_ratios.withColumn(
        "factor",
        coalesce(when(has_min_pairs, published), estimated, published, lit(0.0)),
    )
    return factors.select(
        *SEGMENT_KEY,
        "quarter",
        "hpi_index",
        "hpi_sa_index",
        (col("hpi_index") / exp(clip("factor", _LOG_FACTOR_LIMIT))).alias(
            "estimated_sa_index"
        ),
        (~is_training & (col("hpi_sa_index") > 0)).eqNullSafe(True).alias("held_out"),
    )


def estimate_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's seasonally adjusted index, holding out published values from 2020 onward."""
    return apply_seasonal_adjustment(hpi_levels(spark, data_dir))
