"""Build the dashboard extract and the aggregates for each dashboard sheet.

The yearly sheets sum quarterly values, so partial years have lower totals. Use the count columns to
check each year's coverage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnull,
    max_by,
    stddev_samp,
    struct,
    trunc,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions.measures import percent_to_fraction
from panelkit.functions.periods import decade
from panelkit.operators.resample import aggregate_by_year
from panelkit.plans.house_prices import SEGMENT_QUARTER_KEY, hpi_growth, hpi_levels
from panelkit.plans.mart import store
from panelkit.plans.panel import read_aligned, read_measures
from panelkit.sources.exports import require_row_count
from panelkit.sources.workspace import Workspace

EXTRACT = "dashboard_extract"


def compute_volatility_by_decade(mart: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of quarterly growth per decade, pooled over all segments."""
    return mart.groupBy(decade("quarter_start").alias("decade")).agg(
        stddev_samp("hpi_qoq_pct").alias("qoq_volatility"),
        count("hpi_qoq_pct").alias("qoq_count"),
    )


def build_dashboard_extract(mart: DataFrame) -> DataFrame:
    """Select the mart's key and index columns and add the eight derived columns used by the sheets."""
    quarter_start = col("quarter_start")
    latest_quarter = mart.agg(F.max(quarter_start)).scalar()
    # Safe to broadcast: one row per decade, so at most 1,000 rows.
    volatility_df = broadcast(compute_volatility_by_decade(mart))
    return (
        mart.withColumn("decade", decade(quarter_start))
        .join(volatility_df, "decade", "left")
        .select(
            *SEGMENT_QUARTER_KEY,
            "hpi_index",
            "hpi_sa_index",
            trunc(quarter_start, "quarter").alias("quarter_label"),
            "decade",
            isnull("cpi_index").alias("cpi_missing"),
            (quarter_start == latest_quarter)
            .eqNullSafe(True)
            .alias("is_latest_quarter"),
            percent_to_fraction("hpi_qoq_pct").alias("hpi_qoq_fraction"),
            percent_to_fraction("hpi_yoy_pct").alias("hpi_yoy_fraction"),
            percent_to_fraction("policy_rate_end").alias("policy_rate_fraction"),
            col("qoq_volatility").alias("decade_qoq_volatility"),
        )
    )


def _sum(name: str) -> Column:
    return F.sum(name).alias(f"{name}_sum")


def _count(name: str) -> Column:
    return count(name).alias(f"{name}_count")


def _growth_sum(horizon: str) -> Column:
    return F.sum(percent_to_fraction(f"hpi_{horizon}_pct")).alias(
        f"{horizon}_fraction_sum"
    )


def build_trend_sheet(mart: DataFrame) -> DataFrame:
    """Compute yearly sums and counts of the unadjusted and seasonally adjusted indexes."""
    index_cols = "hpi_index", "hpi_sa_index"
    return aggregate_by_year(
        mart, "quarter_start", *map(_sum, index_cols), *map(_count, index_cols)
    )


def build_growth_sheet(
    mart: DataFrame, decades: tuple[int, int] | None = None
) -> DataFrame:
    """Sum growth fractions by year, optionally filtered to an inclusive range of decades."""
    count_exprs = [
        count(f"hpi_{horizon}_pct").alias(f"{horizon}_count")
        for horizon in ("qoq", "yoy")
    ]
    yearly_df = aggregate_by_year(
        mart, "quarter_start", _growth_sum("qoq"), _growth_sum("yoy"), *count_exprs
    )
    sheet_df = yearly_df.select(
        "year_start", decade("year_start").alias("decade"), *yearly_df.columns[1:]
    )
    return sheet_df.filter(col("decade").between(*decades)) if decades else sheet_df


def build_rate_context_sheet(mart: DataFrame) -> DataFrame:
    """Compute yearly sums of the house price index and the quarter-end policy rate."""
    agg_exprs = _sum("hpi_index"), _sum("policy_rate_end"), _count("policy_rate_end")
    return aggregate_by_year(
        mart, "quarter_start", count("*").alias("row_count"), *agg_exprs
    )


def build_overview_tiles(mart: DataFrame) -> DataFrame:
    """Return one row of index, growth and quarter-end rate KPIs for the latest quarter.

    Aggregating all quarters and then selecting the latest avoids a second scan of the mart.
    """
    quarterly_df = mart.groupBy("quarter_start").agg(
        count("*").alias("segments"),
        _sum("hpi_index"),
        _growth_sum("yoy"),
        _growth_sum("qoq"),
        avg(percent_to_fraction("policy_rate_end")).alias("policy_rate_fraction_avg"),
    )
    latest_df = quarterly_df.agg(
        max_by(struct(*quarterly_df.columns), "quarter_start").alias("tiles")
    )
    return latest_df.select("tiles.*").fillna({"segments": 0})


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard extract and validate that its row count matches the mart."""
    workspace = Workspace(spark, output_dir)
    mart = store(workspace, data_dir)
    extract_df = workspace.exports.write(EXTRACT, build_dashboard_extract(mart))
    require_row_count(
        "The dashboard extract", *run_concurrently(spark, extract_df.count, mart.count)
    )
    return extract_df


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend sheet from the source tables."""
    return build_trend_sheet(hpi_levels(spark, data_dir))


def yearly_growth(
    spark: SparkSession, data_dir: str, decades: tuple[int, int] | None = None
) -> DataFrame:
    """Build the growth sheet. Growth is computed over the full history before filtering by decade."""
    return build_growth_sheet(hpi_growth(spark, data_dir), decades)


def yearly_rate_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate context sheet from the source tables."""
    return build_rate_context_sheet(
        read_aligned(spark, data_dir, ("hpi", "policy_rate"))
    )


def decade_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the volatility sheet from the source tables."""
    return compute_volatility_by_decade(hpi_growth(spark, data_dir))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview KPI tiles from the source tables."""
    return build_overview_tiles(read_measures(spark, data_dir, "policy_rate"))
