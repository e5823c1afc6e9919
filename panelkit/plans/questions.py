"""Queries for the nine recurring analyst questions.

Each is available as a transformation of the mart and as a standalone job that reads only the raw
tables it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, try_divide

from panelkit.functions.measures import correlation, pair_count
from panelkit.operators.ranking import top_k
from panelkit.operators.windows import first_difference, is_run_start
from panelkit.plans.house_prices import SEGMENT_KEY, SEGMENT_QUARTER_KEY, hpi_growth
from panelkit.plans.panel import read_measures

_TIEBREAK_COLUMNS = ["quarter_start", *SEGMENT_KEY]


def latest_headline(mart: DataFrame) -> DataFrame:
    """Return the latest quarter's headline metrics for its first segment in key order."""
    price_columns = "hpi_index", "hpi_qoq_pct", "hpi_yoy_pct"
    context_columns = (
        "policy_rate_end",
        "policy_rate_avg",
        "cpi_index",
        "real_hpi_proxy",
    )
    metrics = mart.select(*SEGMENT_QUARTER_KEY, *price_columns, *context_columns)
    return metrics.orderBy(desc("quarter_start"), *SEGMENT_KEY).limit(1)


def extreme_qoq(mart: DataFrame, highest: bool, k: int = 5) -> DataFrame:
    """Return the top or bottom ``k`` rows by quarterly growth, with the closing rate and net rate change."""
    columns = "hpi_index", "hpi_qoq_pct", "policy_rate_end", "policy_delta_sum"
    return top_k(
        mart.select(*SEGMENT_QUARTER_KEY, *columns),
        "hpi_qoq_pct",
        k,
        _TIEBREAK_COLUMNS,
        highest,
    )


def extreme_yoy(mart: DataFrame, highest: bool, k: int = 5) -> DataFrame:
    """Return the top or bottom ``k`` rows by year-on-year growth, with the closing rate and CPI."""
    columns = "hpi_index", "hpi_yoy_pct", "policy_rate_end", "cpi_index"
    return top_k(
        mart.select(*SEGMENT_QUARTER_KEY, *columns),
        "hpi_yoy_pct",
        k,
        _TIEBREAK_COLUMNS,
        highest,
    )


def compute_volatility(mart: DataFrame) -> DataFrame:
    """Compute the rolling standard deviation of each segment's last eight quarterly growth rates."""
    growth = mart.select(*SEGMENT_QUARTER_KEY, "hpi_qoq_pct")
    return is_run_start(growth, SEGMENT_KEY, "quarter", "hpi_qoq_pct", 8, "qoq_std_8q")


def most_volatile(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` periods with the highest volatility, as defined by :func:`compute_volatility`."""
    return top_k(compute_volatility(mart), "qoq_std_8q", k, _TIEBREAK_COLUMNS)


def with_rate_change(mart: DataFrame) -> DataFrame:
    """Add ``rate_change``, the change in the closing rate since the segment's previous row."""
    return mart.withColumn(
        "rate_change", first_difference("policy_rate_end", SEGMENT_KEY, "quarter")
    )


def tightening_counts() -> list[Column]:
    """Return aggregates counting quarters with a rate increase, and those in which prices also fell.

    Requires the column added by :func:`with_rate_change`.
    """
    is_tightening = col("rate_change") > 0
    growth = col("hpi_qoq_pct")
    return [
        count_if(is_tightening & growth.isNotNull()).alias("n_tightening_quarters"),
        count_if(is_tightening & (growth < 0)).alias("n_tightening_and_negative_qoq"),
    ]


def coincidence(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute how often prices fell in quarters when the closing rate rose, overall or per ``by`` group."""
    valid_pair_count = pair_count("rate_change", "hpi_qoq_pct").alias(
        "n_quarters_with_policy_delta"
    )
    counts = (
        with_rate_change(mart).groupBy(*by).agg(valid_pair_count, *tightening_counts())
    )
    decline_count = col("n_tightening_and_negative_qoq").cast("decimal(19,0)")
    decline_pct = F.round(
        try_divide(decline_count * 100, col("n_tightening_quarters")), 2
    )
    return counts.withColumn(
        "pct_tightening_quarters_with_negative_qoq", decline_pct.cast("double")
    )


def rate_correlation(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Correlate the closing rate with year-on-year growth, overall or per ``by`` group."""
    columns = "policy_rate_end", "hpi_yoy_pct"
    return mart.groupBy(*by).agg(
        pair_count(*columns).alias("pairs"),
        correlation(*columns).alias("corr_policy_end_vs_hpi_yoy"),
    )


def rows_without_cpi(mart: DataFrame) -> DataFrame:
    """Return rows with a null CPI, including the real price measures that are null as a result."""
    columns = (
        "hpi_index",
        "cpi_index",
        "cpi_method",
        "real_hpi_proxy",
        "real_hpi_proxy_yoy_pct",
    )
    return mart.filter("cpi_index IS NULL").select(*SEGMENT_QUARTER_KEY, *columns)


def latest_quarter_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for the latest available quarter."""
    return latest_headline(read_measures(spark, data_dir, "cpi", "policy_rate"))


def top_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the highest quarter-on-quarter house price growth."""
    return extreme_qoq(read_measures(spark, data_dir, "policy_rate"), highest=True)


def bottom_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the lowest quarter-on-quarter house price growth."""
    return extreme_qoq(read_measures(spark, data_dir, "policy_rate"), highest=False)


def top_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the highest year-on-year house price growth."""
    return extreme_yoy(
        read_measures(spark, data_dir, "cpi", "policy_rate"), highest=True
    )


def bottom_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the lowest year-on-year house price growth."""
    return extreme_yoy(
        read_measures(spark, data_dir, "cpi", "policy_rate"), highest=False
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling volatility for every segment and quarter."""
    return compute_volatility(hpi_growth(spark, data_dir))


def top_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten periods with the highest rolling volatility."""
    return most_volatile(hpi_growth(spark, data_dir))


def tightening_coincidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a rise in the closing rate coincides with falling house prices."""
    return coincidence(read_measures(spark, data_dir, "policy_rate"))


def rate_growth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the closing rate and year-on-year house price growth."""
    return rate_correlation(read_measures(spark, data_dir, "policy_rate"))


def missing_cpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows whose real prices are null because the CPI is missing."""
    return rows_without_cpi(read_measures(spark, data_dir, "cpi"))
