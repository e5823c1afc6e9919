"""Exact and approximate data profiling of the fact tables and the rate feed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    lpad,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from panelkit.concurrency import run_concurrently
from panelkit.operators import quality
from panelkit.operators.presence import period_masks, periods_in_mask
from panelkit.operators.snapshots import TAG
from panelkit.operators.windows import ordered_window
from panelkit.plans import consumer_prices, house_prices, rates
from panelkit.plans.rates import SERIES_KEY, SERIES_DAY_KEY, read_rate_facts
from panelkit.sources.scratch import materialize
from panelkit.sources.tables import read_dataset

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_feed_coverage(facts: DataFrame) -> DataFrame:
    """Profile rows, snapshots, null rates, date range and longest gap per series, including null IDs."""
    counts = count("*").alias("rows"), quality.null_count("rate").alias("missing")
    masks = period_masks(facts, [*SERIES_KEY, TAG], unix_date("date"), *counts)
    # Grouping sets aggregate by block of days and by tag in a single scan of the feed.
    is_block_row = grouping("block") == 0
    grouped = masks.groupingSets(
        [[*SERIES_KEY, "block"], [*SERIES_KEY, TAG]], *SERIES_KEY, "block", TAG
    ).agg(
        when(is_block_row, bit_or("mask")).alias("mask"),
        *[when(is_block_row, F.sum(name)).alias(name) for name in ("rows", "missing")],
    )
    prev_block_last_day = lag(array_max("days")).over(
        ordered_window(SERIES_KEY, "block")
    )
    gaps = expr(
        "transform(days, (day, place) -> day - coalesce(get(days, place - 1), day_before))"
    )
    valid_date_count = F.sum(when(isnotnull("block"), col("rows")).otherwise(0))
    return (
        grouped.withColumn("days", periods_in_mask())
        .withColumn("day_before", prev_block_last_day)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count(TAG).alias("snapshots"),
            F.sum("missing").alias("missing_rates"),
            (valid_date_count / F.sum("rows")).alias("date_parse_rate"),
            zeroifnull(F.sum(bit_count("mask"))).alias("distinct_dates"),
            date_from_unix_date(F.min(array_min("days"))).alias("min_date"),
            date_from_unix_date(F.max(array_max("days"))).alias("max_date"),
            F.max(array_max(gaps)).alias("longest_gap_days"),
        )
    )


def find_duplicate_observations(facts: DataFrame) -> DataFrame:
    """Find duplicate (series, date) keys within each snapshot and flag those with conflicting rates."""
    key_stats = facts.groupBy(TAG, *SERIES_DAY_KEY).agg(
        count("*").alias("n"),
        count_distinct("rate").alias("distinct_rates"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return key_stats.filter("n > 1").withColumn(
        "conflicting", col("distinct_rates") > 1
    )


def estimate_feed_cardinality(facts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and observations, per year and overall (period ``all``).

    The overall estimates merge the yearly HyperLogLog sketches, so the feed is scanned once.
    """
    inputs = {
        "approx_series": col("series_id"),
        "approx_observations": xxhash64(*SERIES_DAY_KEY),
    }
    yearly = (
        rates.drop_null_keys(facts)
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in inputs.items()
            ],
        )
    )
    overall = yearly.agg(
        F.sum("row_count").alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in inputs],
    )
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        coalesce(lpad("year", 4, "0"), lit("all")).alias("period"),
        coalesce("row_count", lit(0)).alias("row_count"),
        *[hll_sketch_estimate(name).alias(name) for name in inputs],
    )


def compute_growth_percentiles(
    growth: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate year-on-year growth percentiles and count declining segments per quarter."""
    yoy_pct = col("hpi_yoy_pct")
    quarterly = (
        growth.filter(yoy_pct.isNotNull())
        .groupBy("quarter")
        .agg(
            count("*").alias("segments"),
            count_if(yoy_pct < 0).alias("falling_segments"),
            percentile_approx(
                yoy_pct, list(_PERCENTILES.values()), int(1 / rank_error)
            ).alias("bands"),
        )
    )
    percentile_columns = {
        name: col("bands")[index] for index, name in enumerate(_PERCENTILES)
    }
    return quarterly.withColumns(percentile_columns).drop("bands")


def _check_measures(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    measures = {
        "hpi": (
            lambda: house_prices.build_index_facts(
                read_dataset(spark, data_dir, "hpi")
            ),
            "value",
        ),
        "cpi": (partial(consumer_prices.cpi_annual_facts, spark, data_dir), "value"),
        "rate": (partial(read_rate_facts, spark, data_dir), "rate"),
        "rate_delta": (
            partial(rates.rate_change_events, spark, data_dir),
            "delta_rate",
        ),
    }

    def run_check(measure: str) -> DataFrame:
        load_facts, column = measures[measure]
        # The checks take several passes, so materialize the column to parse the raw text only once.
        values = materialize(load_facts().select(column))
        return check(values, column).select(lit(measure).alias("measure"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(run_check, name) for name in measures]),
    )


def value_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact table's null and negative values, range, exact quartiles and outliers."""
    return _check_measures(spark, data_dir, quality.value_checks)


def approx_value_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`value_sanity` in fewer passes, using quartiles with bounded rank error."""
    return _check_measures(spark, data_dir, quality.approx_value_checks)


def rate_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage statistics for each rate series in the raw feed."""
    return compute_feed_coverage(read_rate_facts(spark, data_dir))


def duplicate_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation keys that are duplicated within a snapshot of the rate feed."""
    return find_duplicate_observations(read_rate_facts(spark, data_dir))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate feed's row counts and approximate distinct counts, per year and overall."""
    return estimate_feed_cardinality(read_rate_facts(spark, data_dir))


def approx_growth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of year-on-year growth across segments for each quarter."""
    return compute_growth_percentiles(house_prices.hpi_growth(spark, data_dir))
