"""Time series reports for each segment, and comparisons across segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from panelkit.functions.measures import deflate, percent_change
from panelkit.functions.periods import quarter_number
from panelkit.operators import quality
from panelkit.operators.joins import lookup_join
from panelkit.operators.ordering import number_rows
from panelkit.operators.windows import (
    ordered_window,
    calendar_lag,
    cumulative_window,
    with_growth,
)
from panelkit.plans.house_prices import (
    SEGMENT_KEY,
    hpi_growth,
    hpi_levels,
    get_unadjusted_levels,
)
from panelkit.plans.panel import read_aligned, read_measures
from panelkit.sources.extracts import NATIONAL_REGION_CODE
from panelkit.sources.scratch import materialize
from panelkit.sources.tables import read_dataset

ALL_DWELLINGS = 0

_GROWTH_TOLERANCE = 1e-9
_AVERAGED = "hpi_index hpi_sa_index hpi_qoq_pct hpi_yoy_pct real_hpi_proxy policy_rate_end".split()


def coverage(levels: DataFrame) -> DataFrame:
    """Summarize each segment's date range, missing quarters, null counts and seasonally adjusted coverage."""
    first_sa_quarter = F.min(when(isnotnull("hpi_sa_index"), col("quarter_start")))
    null_counts = {
        f"{name}_null_rows": quality.null_count(name)
        for name in ("hpi_index", "hpi_sa_index")
    }
    extra_metrics = {**null_counts, "first_sa_quarter_start": first_sa_quarter}
    agg_exprs = [expr.alias(name) for name, expr in extra_metrics.items()]
    agg_exprs.append(collect_list("quarter_start").alias("starts"))
    segments = materialize(
        quality.coverage(levels, SEGMENT_KEY, "quarter_start", "n_quarters", *agg_exprs)
    )
    expected_quarters = (
        quarter_number("max_quarter_start") - quarter_number("min_quarter_start") + 1
    )
    total_quarters = (
        segments.select(explode("starts")).agg(count_distinct("col")).scalar()
    )
    return segments.select(
        *SEGMENT_KEY,
        "n_quarters",
        "min_quarter_start",
        "max_quarter_start",
        (expected_quarters - col("n_quarters")).alias("missing_quarters"),
        (col("n_quarters") == total_quarters).alias("complete"),
        *extra_metrics,
    )


def find_growth_mismatches(levels: DataFrame) -> DataFrame:
    """Return rows where forward-filling nulls or using a calendar lag changes year-on-year growth."""
    strict_df = with_growth(
        levels, SEGMENT_KEY, "quarter", {"strict_yoy_pct": ("hpi_index", 4)}
    )
    filled_df = with_growth(
        strict_df,
        SEGMENT_KEY,
        "quarter",
        {"filled_yoy_pct": ("hpi_index", 4)},
        fill_forward=True,
    )
    prior_year_index = calendar_lag(
        "hpi_index", SEGMENT_KEY, quarter_number("quarter_start"), 4
    )
    variants_df = filled_df.withColumn(
        "calendar_yoy_pct", percent_change("hpi_index", prior_year_index)
    )

    def flag_mismatch(variant: str) -> Column:
        published = col("strict_yoy_pct")
        alternative = col(f"{variant}_yoy_pct")
        exceeds_tolerance = F.abs(published - alternative) > _GROWTH_TOLERANCE
        return coalesce(exceeds_tolerance, ~published.eqNullSafe(alternative)).alias(
            f"{variant}_differs"
        )

    growth_cols = "strict_yoy_pct", "filled_yoy_pct", "calendar_yoy_pct"
    flagged_df = variants_df.select(
        *SEGMENT_KEY,
        "quarter",
        *growth_cols,
        flag_mismatch("filled"),
        flag_mismatch("calendar"),
    )
    return flagged_df.filter("filled_differs OR calendar_differs")


def rebase_prices(aligned: DataFrame, base_year: int) -> DataFrame:
    """Rebase nominal and real prices so that each segment's mean in ``base_year`` is 100."""
    in_base_year = year("quarter_start") == base_year

    def rebase(col_name: str) -> Column:
        base_mean = avg(when(in_base_year, col(col_name))).over(
            Window.partitionBy(*SEGMENT_KEY)
        )
        return try_divide(col(col_name) * 100.0, base_mean)

    return aligned.withColumn(
        "real_hpi_proxy", deflate("hpi_index", "cpi_index")
    ).select(
        *SEGMENT_KEY,
        "quarter",
        "real_hpi_proxy",
        rebase("hpi_index").alias("nominal_rebased"),
        rebase("real_hpi_proxy").alias("real_rebased"),
    )


def compute_yearly_means(mart: DataFrame) -> DataFrame:
    """Average the index levels, growth rates and quarter-end policy rate by segment and year."""
    return mart.groupBy(*SEGMENT_KEY, year("quarter_start").alias("year")).agg(
        count("*").cast("int").alias("quarters"),
        *[avg(name).alias(f"{name}_avg") for name in _AVERAGED],
    )


def find_growth_extremes(growth: DataFrame, k: int = 5) -> DataFrame:
    """Return each segment's top and bottom ``k`` quarters by QoQ and YoY growth.

    A segment's size is bounded by the number of quarters, so its history is collected into one array
    and all four rankings are computed from that array.
    """
    record = struct(
        "quarter", col("hpi_qoq_pct").alias("qoq"), col("hpi_yoy_pct").alias("yoy")
    )
    histories = growth.groupBy(*SEGMENT_KEY).agg(collect_list(record).alias("history"))

    def build_ranking(measure: str, side: str) -> Column:
        def to_sortable_struct(row: Column) -> Column:
            sort_key = -row[measure] if side == "top" else row[measure]
            output_cols = row["quarter"].alias("quarter"), row[measure].alias(
                "growth_pct"
            )
            return struct(sort_key.alias("score"), *output_cols)

        non_null = F.filter("history", lambda row: row[measure].isNotNull())
        first_k = F.slice(sort_array(transform(non_null, to_sortable_struct)), 1, k)
        return struct(
            lit(measure).alias("measure"),
            lit(side).alias("side"),
            first_k.alias("best"),
        )

    rankings = [
        build_ranking(measure, side)
        for measure in ("qoq", "yoy")
        for side in ("top", "bottom")
    ]
    return (
        histories.select(*SEGMENT_KEY, inline(array(*rankings)))
        .select(*SEGMENT_KEY, "measure", "side", posexplode("best"))
        .selectExpr(
            *SEGMENT_KEY,
            "measure",
            "side",
            "pos + 1 AS rank",
            "col.quarter",
            "col.growth_pct",
        )
    )


def find_regime_spells(growth: DataFrame) -> DataFrame:
    """Return one row per run of consecutive calendar quarters of year-on-year growth or decline."""
    regime = when(col("hpi_yoy_pct") < 0, "decline").otherwise("growth")
    labeled_df = growth.filter("hpi_yoy_pct IS NOT NULL").withColumn("regime", regime)
    # Gaps and islands: quarter number minus row number is constant only within a run, so it identifies the run.
    run_id = quarter_number("quarter_start") - row_number().over(
        ordered_window([*SEGMENT_KEY, "regime"], "quarter")
    )
    agg_funcs = {"mean_yoy_pct": avg, "min_yoy_pct": F.min, "max_yoy_pct": F.max}
    spells = (
        labeled_df.withColumn("run", run_id)
        .groupBy(*SEGMENT_KEY, "regime", "run")
        .agg(
            F.min("quarter").alias("start_quarter"),
            F.max("quarter").alias("end_quarter"),
            count("*").cast("int").alias("quarters"),
            *[
                agg_func("hpi_yoy_pct").alias(name)
                for name, agg_func in agg_funcs.items()
            ],
        )
    )
    return spells.select(
        *SEGMENT_KEY, "start_quarter", "end_quarter", "regime", "quarters", *agg_funcs
    )


def compute_max_drawdowns(levels: DataFrame) -> DataFrame:
    """Compute each segment's maximum drawdown, with its peak, trough and recovery quarters."""
    index = col("hpi_index")
    quarter = col("quarter")
    running_peak = F.max(index).over(
        cumulative_window(ordered_window(SEGMENT_KEY, "quarter"))
    )
    drawdown = struct(
        percent_change(index, "peak_index").alias("drawdown_pct"),
        quarter.alias("trough_quarter"),
        index.alias("trough_index"),
        "peak_index",
    )
    at_or_above_peak_df = (
        levels.filter(index > 0)
        .withColumn("peak_index", running_peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy(*SEGMENT_KEY)))
        .select(*SEGMENT_KEY, quarter, index, "worst.*")
        .filter("drawdown_pct < 0 AND hpi_index >= peak_index")
    )
    drawdown_cols = "peak_index", "trough_quarter", "trough_index", "drawdown_pct"
    drawdowns = at_or_above_peak_df.groupBy(*SEGMENT_KEY, *drawdown_cols).agg(
        F.max(when(quarter < col("trough_quarter"), quarter)).alias("peak_quarter"),
        F.min(when(quarter > col("trough_quarter"), quarter)).alias("recovery_quarter"),
    )
    return drawdowns.select(
        *SEGMENT_KEY, "peak_quarter", *drawdown_cols, "recovery_quarter"
    )


def compare_growth_to_totals(growth: DataFrame) -> DataFrame:
    """Rank regions by YoY growth and compare each segment with its region's total and the national rate.

    Each quarter's ranking grows with the number of regions, so it is distributed by range partitioning.
    """
    yoy_df = growth.filter("hpi_yoy_pct IS NOT NULL").select(
        *SEGMENT_KEY,
        "quarter",
        "hpi_yoy_pct",
        (col("region_code") == NATIONAL_REGION_CODE).alias("national"),
    )
    peer_keys = ["boligtype_code", "quarter"]
    region_keys = ["region_code", "quarter"]
    order_by = [desc("hpi_yoy_pct"), "region_code"]
    ranked_df = number_rows(
        yoy_df, [*peer_keys, "national"], order_by, "region_rank", "regions"
    )
    regional_df = ranked_df.filter("NOT national")
    national_df = ranked_df.filter("national").selectExpr(
        *peer_keys, "hpi_yoy_pct AS country_pct"
    )
    region_totals = regional_df.filter(col("boligtype_code") == ALL_DWELLINGS)
    return (
        lookup_join(regional_df, national_df, peer_keys, "left")
        .join(
            region_totals.selectExpr(*region_keys, "hpi_yoy_pct AS total_pct"),
            region_keys,
            "left",
        )
        .selectExpr(
            *SEGMENT_KEY,
            "quarter",
            "hpi_yoy_pct",
            "hpi_yoy_pct - total_pct AS vs_region_total",
            "hpi_yoy_pct - country_pct AS vs_country",
            "region_rank",
            "regions",
        )
    )


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each segment's published data."""
    return coverage(hpi_levels(spark, data_dir))


def growth_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows where another definition of year-on-year growth differs from the published value."""
    return find_growth_mismatches(hpi_levels(spark, data_dir))


def real_index_rebased(
    spark: SparkSession, data_dir: str, base_year: int = 2015
) -> DataFrame:
    """Report nominal and inflation-adjusted house prices for all segments, rebased to ``base_year``."""
    return rebase_prices(read_aligned(spark, data_dir, ("hpi", "cpi")), base_year)


def segment_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment by year, using means so that partial years stay comparable."""
    return compute_yearly_means(read_measures(spark, data_dir, "cpi", "policy_rate"))


def segment_growth_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's top five and bottom five quarters by growth."""
    return find_growth_extremes(hpi_growth(spark, data_dir))


def growth_regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each segment's history into runs of consecutive growth or decline."""
    return find_regime_spells(hpi_growth(spark, data_dir))


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's maximum price drawdown and recovery quarter."""
    return compute_max_drawdowns(
        get_unadjusted_levels(read_dataset(spark, data_dir, "hpi"))
    )


def segment_growth_vs_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional and national growth in each quarter."""
    return compare_growth_to_totals(hpi_growth(spark, data_dir))
