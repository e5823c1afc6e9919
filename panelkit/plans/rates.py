"""Daily interest rates: typed facts, change events, quarterly summaries, cycles and spreads.

A series may be fetched any number of times, so every calculation first deduplicates the feed to the
latest observation per series and day, using partial aggregation before the shuffle. The size of each
series is then bounded by its date range, so it can safely be sorted in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    when,
)

from panelkit.functions.parsing import composite_key, to_day, to_integer, to_number
from panelkit.functions.periods import quarter_number
from panelkit.operators.execution import bounded_tasks, evaluate_once
from panelkit.operators.joins import join_by_quarter, join_as_of
from panelkit.operators.presence import count_distinct_days
from panelkit.operators.resample import aggregate_by_quarter
from panelkit.operators.reshape import text_columns
from panelkit.operators.snapshots import TAG, latest_value, build_version_history
from panelkit.operators.windows import filter_change_events, number_runs, with_deltas
from panelkit.sources.scratch import materialize
from panelkit.sources.tables import has_dataset, create_literal_table, read_dataset
from panelkit.sources.workspace import Workspace

SERIES_KEY = ["series_id"]
SERIES_DAY_KEY = ["series_id", "date"]
HAS_KEY = "series_id IS NOT NULL AND date IS NOT NULL"

SERIES_CODES = ["instrument_type_code", "tenor_code", "unit_code", "collection_code"]
DESCRIPTORS = [
    f"{subject}_{suffix}"
    for subject in ("freq", "instrument_type", "tenor", "unit", "collection")
    for suffix in ("code", "label")
]
_REQUIRED_COLUMNS = ["time_period", "obs_value", TAG]
FEED_COLUMNS = [
    *DESCRIPTORS,
    "decimals",
    "calc_method_code",
    "calc_method_label",
    *_REQUIRED_COLUMNS,
]
FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)

LEVEL_SCHEMA = """policy_rate_avg double, policy_rate_end double, policy_rate_min double,
    policy_rate_max double, policy_obs_count bigint"""
EVENT_SCHEMA = (
    "policy_change_events double, policy_delta_sum double, policy_delta_abs_sum double"
)
CONTEXT_SCHEMA = f"{LEVEL_SCHEMA}, {EVENT_SCHEMA}"


def parsed_columns() -> dict[str, Column]:
    """Return expressions that parse the series ID, date and rate. Unparseable values become null."""
    return {
        "series_id": composite_key(SERIES_CODES),
        "date": to_day("time_period"),
        "rate": to_number("obs_value"),
    }


def build_rate_facts(feed: DataFrame) -> DataFrame:
    """Build one typed fact per feed row. Missing descriptors become null; time, value and tag are required."""
    if missing_cols := [name for name in _REQUIRED_COLUMNS if name not in feed.columns]:
        raise ValueError(f"The rate feed lacks the columns {missing_cols}")
    string_df = feed.select(
        *text_columns(feed, [*DESCRIPTORS, "decimals", *_REQUIRED_COLUMNS])
    )
    typed_df = string_df.withColumns(
        {
            "dataset": lit("policy_rate"),
            "decimals": to_integer("decimals"),
            **parsed_columns(),
        }
    )
    return typed_df.select(
        "dataset", TAG, "series_id", *DESCRIPTORS, "decimals", "date", "rate"
    )


def read_feed_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, or return an empty DataFrame if it is missing from ``data_dir``."""
    if has_dataset(spark, data_dir, "policy_rate"):
        return read_dataset(spark, data_dir, "policy_rate")
    return create_literal_table(spark, [], FEED_SCHEMA)


def read_rate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed in ``data_dir`` and parse it with :func:`build_rate_facts`."""
    return build_rate_facts(read_dataset(spark, data_dir, "policy_rate"))


def drop_null_keys(facts: DataFrame) -> DataFrame:
    """Drop facts with a null series ID or date."""
    return evaluate_once(facts, **{name: col(name) for name in SERIES_DAY_KEY}).filter(
        HAS_KEY
    )


def get_current_observations(facts: DataFrame) -> DataFrame:
    """Deduplicate to the latest rate per series and day. The rate may be null."""
    return (
        drop_null_keys(facts)
        .groupBy(*SERIES_DAY_KEY)
        .agg(latest_value("rate").alias("rate"))
    )


def rate_changes(observations: DataFrame) -> DataFrame:
    """Return an event for each day on which a series' rate differs from its previous observation."""
    return filter_change_events(observations, SERIES_KEY, "date", "rate").selectExpr(
        "'policy_rate' AS dataset",
        "series_id",
        "date AS change_date",
        "previous AS previous_rate",
        "rate AS new_rate",
        "delta AS delta_rate",
    )


def _level_aggregates() -> list[Column]:
    return [
        avg("rate").alias("policy_rate_avg"),
        max_by("rate", "date").alias("policy_rate_end"),
        F.min("rate").alias("policy_rate_min"),
        F.max("rate").alias("policy_rate_max"),
        count("rate").alias("policy_obs_count"),
    ]


def _event_aggregates(delta_col: str) -> list[Column]:
    return [
        F.sum(when(isnotnull(delta_col), 1.0)).alias("policy_change_events"),
        F.sum(delta_col).alias("policy_delta_sum"),
        F.sum(F.abs(delta_col)).alias("policy_delta_abs_sum"),
    ]


def compute_quarterly_levels(observations: DataFrame) -> DataFrame:
    """Compute the mean, closing rate (nullable), range and count per series and quarter."""
    return aggregate_by_quarter(observations, SERIES_KEY, "date", *_level_aggregates())


def build_quarterly_summary(observations: DataFrame) -> DataFrame:
    """Extend :func:`compute_quarterly_levels` with change event totals, null for quarters without events."""
    deltas = with_deltas(observations, SERIES_KEY, "date", "rate")
    return aggregate_by_quarter(
        deltas, SERIES_KEY, "date", *_level_aggregates(), *_event_aggregates("delta")
    )


def get_closing_rates(facts: DataFrame) -> DataFrame:
    """Return the closing rate per series and quarter ``number``, without shuffling daily rows."""
    by_quarter = drop_null_keys(facts).groupBy(
        "series_id", quarter_number("date").alias("number")
    )
    return by_quarter.agg(latest_value("rate", "date").alias("policy_rate_end"))


@dataclass(frozen=True)
class Benchmark:
    """The reference rate series for house price analysis, and its count of distinct days."""

    series_id: str | None
    days: int


def filter_by_series(df: DataFrame, series_id: str | None) -> DataFrame:
    """Filter facts or events to one series. Return no rows if ``series_id`` is None."""
    if series_id is None:
        return df.limit(0)
    if SERIES_CODES[0] in df.columns:
        # Filter on a raw column for Parquet predicate pushdown. Codes may contain dots, so try each prefix.
        prefixes = [
            series_id[:end] for end, char in enumerate(series_id) if char == "."
        ]
        df = df.filter(col(SERIES_CODES[0]).isin(prefixes))
    return df.filter(col("series_id") == series_id)


def choose_benchmark(facts: DataFrame, series_id: str | None = None) -> Benchmark:
    """Choose ``series_id`` if given, else the series with the most distinct days (smallest ID on ties)."""
    candidates = facts if series_id is None else filter_by_series(facts, series_id)
    return choose_longest_series(
        count_distinct_days(candidates, SERIES_KEY, "date"), series_id
    )


def choose_longest_series(
    day_counts: DataFrame, default: str | None = None
) -> Benchmark:
    """Choose the series with the highest ``days`` count, breaking ties by smallest ID."""
    longest = (
        day_counts.filter("series_id IS NOT NULL")
        .orderBy(desc("days"), "series_id")
        .first()
    )
    return Benchmark(*longest) if longest else Benchmark(default, 0)


def rate_context(facts: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the benchmark's quarterly summary, one row per quarter."""
    summary = build_quarterly_summary(
        get_current_observations(filter_by_series(facts, benchmark.series_id))
    )
    series_days = lit(benchmark.days).cast("bigint").alias("series_days")
    return summary.select("quarter", "series_id", series_days, *summary.columns[2:])


def build_context_from_tables(
    facts: DataFrame, events: DataFrame | None, benchmark: Benchmark
) -> DataFrame:
    """Build the benchmark's quarterly summary from stored facts and optional stored events."""
    levels = compute_quarterly_levels(
        get_current_observations(filter_by_series(facts, benchmark.series_id))
    )
    if events is not None:
        aggs = _event_aggregates("delta_rate")
        events = aggregate_by_quarter(
            filter_by_series(events, benchmark.series_id), [], "change_date", *aggs
        )
    return join_by_quarter(levels, events, EVENT_SCHEMA)


def find_cycles(events: DataFrame) -> DataFrame:
    """Return one row per run of consecutive change events in the same direction."""
    with_direction = events.withColumn(
        "direction", when(col("delta_rate") > 0, "tightening").otherwise("easing")
    )
    with_cycle_no = number_runs(
        with_direction, SERIES_KEY, "change_date", "direction", "cycle_no"
    )
    return with_cycle_no.groupBy("series_id", "cycle_no", "direction").agg(
        F.min("change_date").alias("start_date"),
        F.max("change_date").alias("end_date"),
        count("*").alias("moves"),
        min_by("previous_rate", "change_date").alias("start_rate"),
        max_by("new_rate", "change_date").alias("end_rate"),
        F.sum("delta_rate").alias("total_delta"),
    )


def compute_spreads(facts: DataFrame, benchmark: Benchmark) -> DataFrame:
    """As-of join the other series to the benchmark rate and aggregate their daily spreads by quarter."""

    def get_non_null_rates(df: DataFrame) -> DataFrame:
        return get_current_observations(df).filter("rate IS NOT NULL")

    base_rates = get_non_null_rates(filter_by_series(facts, benchmark.series_id))
    base_lookup = materialize(base_rates.withColumnRenamed("rate", "base"))
    other_rates = get_non_null_rates(
        facts.filter(col("series_id") != lit(benchmark.series_id))
    )
    spread = col("rate") - col("base")
    return aggregate_by_quarter(
        join_as_of(other_rates, base_lookup, "series_id", "date", "base"),
        SERIES_KEY,
        "date",
        count("*").alias("days"),
        avg(spread).alias("spread_avg"),
        F.min(spread).alias("spread_min"),
        F.max(spread).alias("spread_max"),
        max_by(spread, "date").alias("spread_end"),
    )


def rate_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events of each daily rate series."""
    return rate_changes(get_current_observations(read_rate_facts(spark, data_dir)))


def rate_quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each daily rate series to quarters."""
    return build_quarterly_summary(
        get_current_observations(read_rate_facts(spark, data_dir))
    )


def dominant_rate_context(
    spark: SparkSession, data_dir: str, series_id: str | None = None
) -> DataFrame:
    """Return the quarterly summary of ``series_id``, defaulting to the series with the most days."""
    facts = read_rate_facts(spark, data_dir)
    return rate_context(facts, choose_benchmark(facts, series_id))


def rate_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tightening and easing cycles of each series."""
    return find_cycles(rate_change_events(spark, data_dir))


def rate_spreads(
    spark: SparkSession, data_dir: str, series_id: str | None = None
) -> DataFrame:
    """Return quarterly spreads over ``series_id``, defaulting to the series with the most days."""
    facts = read_rate_facts(spark, data_dir)
    return compute_spreads(facts, choose_benchmark(facts, series_id))


def rate_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of daily rates, versioned by snapshot tag, for point-in-time lookups."""
    facts = read_rate_facts(spark, data_dir)
    with bounded_tasks(facts):
        history = build_version_history(drop_null_keys(facts), SERIES_DAY_KEY, "rate")
        return Workspace(spark, output_dir).tables.write(
            "rate_version_history", history
        )
