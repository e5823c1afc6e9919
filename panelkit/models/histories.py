"""Growth histories aligned to a shared calendar, for models that compare segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    avg,
    col,
    concat,
    expr,
    lit,
    posexplode,
)

from panelkit.functions.periods import quarter_number
from panelkit.operators.windows import build_dense_histories
from panelkit.plans.house_prices import SEGMENT_KEY
from panelkit.sources.scratch import materialize


@dataclass(frozen=True)
class Histories:
    """One materialized row per segment, whose ``history`` array has an entry for every calendar period.

    The calendar starts at quarter number ``first_period``. ``counts`` and ``means`` hold each
    period's non-null count and mean across all segments.
    """

    rows: DataFrame
    first_period: int
    counts: list[int]
    means: list[float]


def build_aligned_histories(growth: DataFrame, measure: Column) -> Histories:
    """Build calendar-aligned histories of ``measure`` for segments with at least one non-null value."""
    observed = growth.withColumn("value", measure).filter("value IS NOT NULL")
    histories = materialize(
        build_dense_histories(
            observed, SEGMENT_KEY, quarter_number("quarter_start"), "value"
        )
    )
    exploded = histories.select("first_period", posexplode("history"))
    period_stats = exploded.groupBy(expr("first_period + pos")).agg(
        F.count("col"), avg("col")
    )
    # Safe to collect: there is one row per quarter, regardless of the number of segments.
    stats_by_period = {
        period: (count, mean or 0.0) for period, count, mean in period_stats.collect()
    }
    calendar = range(
        min(stats_by_period, default=0), max(stats_by_period, default=-1) + 1
    )

    def repeat_nulls(count: Column) -> Column:
        return array_repeat(lit(None).cast("double"), count)

    left_padding = col("first_period") - calendar.start
    right_padding = len(calendar) - left_padding - array_size("history")
    history = concat(
        repeat_nulls(left_padding), "history", repeat_nulls(right_padding)
    ).alias("history")
    calendar_stats = [stats_by_period.get(period, (0, 0.0)) for period in calendar]
    return Histories(
        rows=histories.select(*SEGMENT_KEY, "observations", history),
        first_period=calendar.start,
        counts=[count for count, _ in calendar_stats],
        means=[mean for _, mean in calendar_stats],
    )
