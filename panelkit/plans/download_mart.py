"""End-to-end pipeline from downloaded responses to the validated and exported mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower, year

from panelkit.concurrency import run_concurrently
from panelkit.functions.periods import quarter_label
from panelkit.operators.reshape import pivot_series
from panelkit.operators.snapshots import TAG, get_latest_values
from panelkit.plans import mart, rates
from panelkit.plans.consumer_prices import build_deflator_from_facts
from panelkit.plans.downloads import acquire
from panelkit.plans.figures import CURRENT_FIGURES, store_figures
from panelkit.plans.house_prices import (
    HAS_INDEX,
    INDEX_COLUMNS,
    SEGMENT_KEY,
    SEGMENT_QUARTER_KEY,
)
from panelkit.plans.panel import join_quarterly_context
from panelkit.plans.transform import Run, greatest_tag, store_panel
from panelkit.sources.workspace import Workspace


def extract_index_levels(figures: DataFrame) -> DataFrame:
    """Extract house price index levels from the current figures, matching series case-insensitively."""
    quarter_cols = {
        "quarter": quarter_label("period_start"),
        "quarter_start": col("period_start"),
    }
    hpi_df = figures.filter("dataset = 'hpi'").withColumns(
        {"series": lower("series"), **quarter_cols}
    )
    # Repartition by segment so both aggregations and the downstream growth windows share one shuffle.
    hpi_df = hpi_df.filter(col("series").isin(*INDEX_COLUMNS)).repartition(*SEGMENT_KEY)
    latest_df = get_latest_values(hpi_df, [*SEGMENT_QUARTER_KEY, "series"], "value")
    return pivot_series(latest_df, SEGMENT_QUARTER_KEY, INDEX_COLUMNS).filter(HAS_INDEX)


def extract_deflator(figures: DataFrame) -> DataFrame:
    """Build the quarterly deflator from the current CPI figures."""
    derived_cols = {"series": lower("series"), "year": year("period_start")}
    return build_deflator_from_facts(
        figures.filter("dataset = 'cpi'").withColumns(derived_cols)
    )


def extract_daily_rates(figures: DataFrame) -> DataFrame:
    """Extract daily policy rates from the current figures."""
    rates_df = figures.filter("dataset = 'policy_rate'")
    return rates_df.selectExpr(
        "series AS series_id", "period_start AS date", "value AS rate", TAG
    )


def series_outside_mart(figures: DataFrame, benchmark: rates.Benchmark) -> DataFrame:
    """Return row counts for stored series that have no corresponding mart column."""
    dataset = col("dataset")
    series = col("series")
    is_unmapped_index = (dataset == "hpi") & ~lower(series).isin(*INDEX_COLUMNS)
    is_unmapped_rate = (dataset == "policy_rate") & ~series.eqNullSafe(
        benchmark.series_id
    )
    return (
        figures.filter(is_unmapped_index | is_unmapped_rate)
        .groupBy(dataset, series)
        .agg(count("*").alias("figures"))
    )


def mart_from_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    build: str | None = None,
) -> DataFrame:
    """Run the acquire, transform, publish, validate and export stages and return the mart.

    Each stage reads persisted upstream output. Excluded data is recorded in the workspace reports:
    malformed lines, invalid cells, downloads with no valid cells, and unmapped series. Pass a ``build``
    query to override the default mart definition.
    """
    workspace = Workspace(spark, output_dir)
    figures = store_figures(workspace, acquire(workspace, data_dir))
    benchmark = rates.choose_benchmark(extract_daily_rates(figures))
    rate_context_df = rates.rate_context(extract_daily_rates(figures), benchmark)
    aligned_df = join_quarterly_context(
        extract_index_levels(figures), extract_deflator(figures), rate_context_df
    )
    run = Run(workspace, data_dir, greatest_tag([figures]))
    unmapped_df = series_outside_mart(figures, benchmark)
    run_concurrently(
        spark,
        lambda: store_panel(run, aligned_df, benchmark.series_id, [CURRENT_FIGURES]),
        lambda: workspace.reports.report(
            "series_outside_mart", unmapped_df, logging.INFO
        ),
    )
    table = mart.publish(workspace, build=build)
    run_concurrently(
        spark,
        lambda: mart.validate(workspace, table),
        lambda: mart.export(workspace, table),
    )
    run.finish("export")
    return workspace.tables.read(mart.MART)
