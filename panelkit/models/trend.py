"""Estimate each segment's long-run price trend with a Hodrick-Prescott filter that allows missing values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, exp, log, pandas_udf, posexplode

from panelkit.functions.periods import quarter_number, quarter_number_label
from panelkit.models.batches import to_histories, to_matrix
from panelkit.operators.windows import build_dense_histories
from panelkit.plans.house_prices import SEGMENT_KEY, get_unadjusted_levels
from panelkit.sources.tables import read_dataset

# The standard smoothing parameter (lambda) for quarterly data.
QUARTERLY_SMOOTHING = 1600.0


def _hp_filter(values: np.ndarray, lengths: np.ndarray, smoothing: float) -> np.ndarray:
    """Solve ``(W + smoothing * D'D) trend = W values`` for every column, in linear time.

    ``W`` masks the observed periods and ``D`` is the second-difference operator, so the system is
    pentadiagonal.
    """
    num_periods = len(values)
    means = np.nanmean(values, axis=0)
    period_index = np.arange(num_periods)[:, None]
    diagonal, off_diag1, off_diag2, trend = np.zeros(
        (4, num_periods + 2, values.shape[1])
    )
    diagonal[:num_periods] = ~np.isnan(values) | (period_index >= lengths)
    trend[:num_periods] = np.nan_to_num(values - means)
    penalty = smoothing * (period_index + 2 < lengths)
    for band, weights in (
        (diagonal, (1, 4, 1)),
        (off_diag1, (-2, -2)),
        (off_diag2, (1,)),
    ):
        for offset, weight in enumerate(weights):
            band[offset : num_periods + offset] += weight * penalty

    for t in range(num_periods):
        multiplier1 = off_diag1[t] / diagonal[t]
        multiplier2 = off_diag2[t] / diagonal[t]
        diagonal[t + 1] -= multiplier1 * off_diag1[t]
        off_diag1[t + 1] -= multiplier1 * off_diag2[t]
        diagonal[t + 2] -= multiplier2 * off_diag2[t]
        trend[t + 1] -= multiplier1 * trend[t]
        trend[t + 2] -= multiplier2 * trend[t]
    for t in reversed(range(num_periods)):
        trend[t] = (
            trend[t] - off_diag1[t] * trend[t + 1] - off_diag2[t] * trend[t + 2]
        ) / diagonal[t]
    return trend[:num_periods] + means


def compute_trend_gap(
    levels: DataFrame, smoothing: float = QUARTERLY_SMOOTHING
) -> DataFrame:
    """Compute the trend for every quarter in each segment's range, and the gap where a price exists.

    The filter runs on log prices and requires at least three positive prices per segment.
    """

    @pandas_udf("array<double>")
    def fit_log_trend(histories: pd.Series) -> pd.Series:
        prices, lengths = to_matrix(histories)
        return to_histories(_hp_filter(np.log(prices), lengths, smoothing), lengths)

    observed = levels.where("hpi_index > 0")
    histories = build_dense_histories(
        observed, SEGMENT_KEY, quarter_number("quarter_start"), "hpi_index"
    )
    fitted = histories.where("observations >= 3").withColumn(
        "trend", fit_log_trend("history")
    )
    quarters = fitted.select("*", posexplode(arrays_zip("history", "trend")))
    price = col("col.history")
    log_trend = col("col.trend")
    return quarters.select(
        *SEGMENT_KEY,
        quarter_number_label(col("first_period") + col("pos")).alias("quarter"),
        price.alias("hpi_index"),
        exp(log_trend).alias("trend_index"),
        ((log(price) - log_trend) * 100.0).alias("gap_pct"),
    )


def hpi_trend_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each segment's prices from their long-run trend."""
    return compute_trend_gap(
        get_unadjusted_levels(read_dataset(spark, data_dir, "hpi"))
    )
