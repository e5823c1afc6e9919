"""Window calculations over time series.

Each input has one row per key and point in time, so the date range bounds every window partition
regardless of the number of snapshots. All operators partition by the same keys and share one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    get,
    isnotnull,
    last,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from panelkit.functions.columns import ColumnOrName
from panelkit.functions.measures import percent_change


def ordered_window(keys: Sequence[ColumnOrName], time_col: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time_col``."""
    return Window.partitionBy(*keys).orderBy(time_col)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with an unbounded frame, which shares its sort with the ordered calculations."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_growth(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, tuple[str, int]],
    fill_forward: bool = False,
) -> DataFrame:
    """Add percent change columns; ``measures`` maps each output column to a level column and a lag in rows.

    Growth is null if the value is null or the base is null or zero. With ``fill_forward``, null levels
    are forward-filled for the calculation only; the level columns themselves are unchanged.
    """
    window = ordered_window(keys, time_col)
    level_cols = {
        level: f"_filled_{level}" if fill_forward else level
        for level, _ in measures.values()
    }
    if fill_forward:
        fill_window = cumulative_window(window)
        df = df.withColumns(
            {
                filled: last(level, True).over(fill_window)
                for level, filled in level_cols.items()
            }
        )
    growth_df = df.withColumns(
        {
            name: percent_change(
                level_cols[level], F.lag(level_cols[level], lag).over(window)
            )
            for name, (level, lag) in measures.items()
        }
    )
    return growth_df.drop(*level_cols.values()) if fill_forward else growth_df


def calendar_lag(
    value_col: str, keys: Sequence[str], period_number: ColumnOrName, periods: int
) -> Column:
    """Return the value exactly ``periods`` calendar periods earlier, or null if that period has no row."""
    return F.max(value_col).over(
        ordered_window(keys, period_number).rangeBetween(-periods, -periods)
    )


def first_difference(value_col: str, keys: Sequence[str], time_col: str) -> Column:
    """Return the current value minus the previous row's value for the same key."""
    return col(value_col) - F.lag(value_col).over(ordered_window(keys, time_col))


def with_deltas(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add the ``previous`` value and the ``delta``, which is null unless both values are non-null and differ."""
    lagged = df.withColumn(
        "previous", F.lag(value_col).over(ordered_window(keys, time_col))
    )
    current = col(value_col)
    previous = col("previous")
    return lagged.withColumn("delta", when(current != previous, current - previous))


def filter_change_events(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the rows where the value changes, excluding each key's first row and changes to or from null."""
    return with_deltas(df, keys, time_col, value_col).filter("delta IS NOT NULL")


def is_run_start(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Drop rows with a null value and add the rolling sample standard deviation over ``window_size`` rows."""
    rolling_window = ordered_window(keys, time_col).rowsBetween(
        1 - window_size, Window.currentRow
    )
    return df.filter(isnotnull(value_col)).withColumn(
        output_col, stddev_samp(value_col).over(rolling_window)
    )


def starts_run(state_col: str, window: WindowSpec) -> Column:
    """Flag rows that are first in their partition or whose ``state_col`` differs from the previous row's."""
    return (row_number().over(window) == 1) | ~F.lag(state_col).over(window).eqNullSafe(
        col(state_col)
    )


def number_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, state_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based ID per key to each run of consecutive rows with equal ``state_col`` (null-safe)."""
    window = ordered_window(keys, time_col)
    flagged = df.withColumn(output_col, starts_run(state_col, window))
    return flagged.withColumn(
        output_col, count_if(output_col).over(cumulative_window(window)).cast("int")
    )


def build_dense_histories(
    df: DataFrame, keys: Sequence[str], period_number: Column, value_col: str
) -> DataFrame:
    """Return one row per key with a dense ``history`` array that starts at its ``first_period``.

    The array ends at the key's last period and contains null for missing periods; ``observations``
    is the key's input row count.
    """
    point = struct(period_number.alias("period"), col(value_col).alias("value"))
    grouped = df.groupBy(*keys).agg(sort_array(collect_list(point)).alias("_points"))
    points = col("_points")

    def pad_missing_periods(entry: Column, index: Column) -> Column:
        gap_size = coalesce(
            entry["period"] - get(points, index - 1)["period"] - 1, lit(0)
        )
        return array_append(
            array_repeat(lit(None).cast("double"), gap_size), entry["value"]
        )

    return grouped.select(
        *keys,
        points[0]["period"].alias("first_period"),
        array_size(points).alias("observations"),
        flatten(transform(points, pad_missing_periods)).alias("history"),
    )
