"""Analyses of the relationship between house price growth and interest rates.

Growth is aggregated by quarter before it is joined to rates, which avoids a many-to-many join of
segments with rate series or events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions.measures import correlation, linear_fit, pair_count
from panelkit.functions.periods import quarter_number
from panelkit.plans import rates
from panelkit.plans.house_prices import SEGMENT_KEY, hpi_growth
from panelkit.plans.panel import read_measures
from panelkit.plans.questions import tightening_counts, with_rate_change


def compute_sensitivity(mart: DataFrame) -> DataFrame:
    """Regress YoY growth on the closing rate and count price declines during tightening, per segment."""
    xy_cols = "policy_rate_end", "hpi_yoy_pct"
    slope, intercept = linear_fit(*xy_cols)
    return (
        with_rate_change(mart)
        .groupBy(*SEGMENT_KEY)
        .agg(
            pair_count(*xy_cols).alias("pairs"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            correlation(*xy_cols).alias("correlation"),
            *tightening_counts(),
        )
    )


def compute_lagged_correlations(
    closing_rates: DataFrame, growth: DataFrame, max_lag: int = 8
) -> DataFrame:
    """Correlate closing rates with subsequent market-average YoY growth, per series and lag."""
    market_growth = (
        growth.filter("hpi_yoy_pct IS NOT NULL")
        .groupBy(quarter_number("quarter_start").alias("later"))
        .agg(avg("hpi_yoy_pct").alias("market_pct"))
        .withColumn("lag_quarters", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("number", col("later") - col("lag_quarters"))
    )
    xy_cols = "policy_rate_end", "market_pct"
    # Safe to broadcast: market growth has only one row per lag and quarter.
    return (
        closing_rates.filter("policy_rate_end IS NOT NULL")
        .join(broadcast(market_growth), "number")
        .groupBy("series_id", "lag_quarters")
        .agg(count("*").alias("pairs"), correlation(*xy_cols).alias("correlation"))
    )


def compute_event_study(
    events: DataFrame, growth: DataFrame, before: int = 4, after: int = 8
) -> DataFrame:
    """Aggregate QoQ growth by dwelling type at each quarter offset from a rate rise or cut."""
    direction = when(col("delta_rate") > 0, "rise").otherwise("cut").alias("direction")
    event_counts = (
        events.groupBy(direction, quarter_number("change_date").alias("moved_in"))
        .agg(count("*").alias("events"))
        .withColumn("offset_quarters", explode(sequence(lit(-before), lit(after))))
        .withColumn("number", col("moved_in") + col("offset_quarters"))
    )
    quarterly_growth = (
        growth.filter("hpi_qoq_pct IS NOT NULL")
        .groupBy("boligtype_code", quarter_number("quarter_start").alias("number"))
        .agg(
            count("*").alias("segments"),
            F.sum("hpi_qoq_pct").alias("total_pct"),
            count_if(col("hpi_qoq_pct") < 0).alias("falling"),
        )
    )
    num_pairs, growth_sum, num_falling = (
        F.sum(col("events") * col(name))
        for name in ("segments", "total_pct", "falling")
    )
    # Safe to broadcast: the event counts have only one row per direction, offset and quarter.
    return (
        quarterly_growth.join(broadcast(event_counts), "number")
        .groupBy("direction", "offset_quarters", "boligtype_code")
        .agg(
            num_pairs.alias("pairs"),
            F.sum("events").alias("events"),
            (growth_sum / num_pairs).alias("mean_qoq_pct"),
            (num_falling / num_pairs).alias("falling_share"),
        )
    )


def segment_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensitivity of each segment's growth to the closing rate."""
    return compute_sensitivity(read_measures(spark, data_dir, "policy_rate"))


def lagged_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each rate series with house price growth zero to eight quarters later."""
    closing_rates = rates.get_closing_rates(rates.read_rate_facts(spark, data_dir))
    return compute_lagged_correlations(closing_rates, hpi_growth(spark, data_dir))


def growth_around_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return house price growth in the quarters before and after benchmark rate changes."""
    facts = rates.read_rate_facts(spark, data_dir)
    benchmark, growth = run_concurrently(
        spark,
        lambda: rates.choose_benchmark(facts),
        lambda: hpi_growth(spark, data_dir),
    )
    events = rates.rate_changes(
        rates.get_current_observations(
            rates.filter_by_series(facts, benchmark.series_id)
        )
    )
    return compute_event_study(events, growth)
