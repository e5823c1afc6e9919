"""Deduplicate and version values across multiple snapshots of a source.

A key's current value is the minimum non-null value among the rows with its latest snapshot tag. It is
null if all of those values are null, meaning the source withdrew it. Row order and duplicates do not
affect this rule, so it can be applied to any partitioning of the input and again to the partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnull,
    lead,
    least,
    negative,
    posexplode_outer,
    rank,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from panelkit.functions.parsing import to_number
from panelkit.operators.joins import MAX_HOT_KEYS
from panelkit.operators.reshape import CELLS
from panelkit.operators.windows import ordered_window, starts_run, whole

TAG = "snapshot_tag"
FIRST_TAG = "first_tag"

# Maximum number of rows per key and tag held in memory at once.
MAX_ROWS_PER_VERSION = 64


def filter_as_of(df: DataFrame, tag: str | None) -> DataFrame:
    """Return the rows fetched at or before ``tag``, or all rows if ``tag`` is None."""
    return df if tag is None else df.filter(col(TAG) <= tag)


def latest_value(value_col: str, *order_by: str) -> Column:
    """Build an aggregate that returns the current value among the rows with the greatest ``order_by``."""
    # Negate so that max breaks ties by the smallest value while still preferring any value to null.
    return -F.max(struct(*order_by, TAG, negative(value_col).alias("negated")))[
        "negated"
    ]


def get_latest_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key with its current value, latest tag and earliest tag."""
    return df.groupBy(*keys).agg(
        latest_value(value_col).alias(value_col),
        F.max(TAG).alias(TAG),
        F.min(TAG).alias(FIRST_TAG),
    )


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with each key's latest tag. Tasks drop their older rows before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(desc(TAG))
    return (
        df.withColumn("_age", rank().over(latest_first)).filter("_age = 1").drop("_age")
    )


def _merge_cells_by_position(packed: DataFrame, version_keys: list[str]) -> DataFrame:
    cells = packed.select(
        *version_keys, posexplode_outer(CELLS).alias("position", "text")
    )
    min_cells = cells.groupBy(*version_keys, "position").agg(
        F.min(to_number("text")).cast("string").alias("text")
    )
    sorted_cells = sort_array(collect_list(struct("position", "text")))
    return min_cells.groupBy(*version_keys).agg(sorted_cells["text"].alias(CELLS))


def _limit_rows_per_version(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an equivalent extract with at most ``MAX_ROWS_PER_VERSION`` rows per key and tag.

    A count over just the key columns usually shows that no group exceeds the limit. Oversized groups
    are reduced cell by cell, which allows partial aggregation before the shuffle.
    """
    version_keys = [*keys, TAG]
    hot_keys = (
        packed.groupBy(*version_keys)
        .count()
        .filter(f"count > {MAX_ROWS_PER_VERSION}")
        .drop("count")
    )
    num_hot_keys = hot_keys.count()
    if num_hot_keys == 0:
        return packed
    if num_hot_keys > MAX_HOT_KEYS:
        return _merge_cells_by_position(packed, version_keys)
    regular_rows, hot_rows = (
        packed.join(broadcast(hot_keys), version_keys, how) for how in ("anti", "semi")
    )
    return regular_rows.unionByName(_merge_cells_by_position(hot_rows, version_keys))


def _aggregate_min_cells(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    def merge_min(acc: Column, cells: Column) -> Column:
        return zip_with(
            acc, cells, lambda current_min, text: least(current_min, to_number(text))
        )

    empty_array = array().cast("array<double>")
    return packed.groupBy(*keys, TAG).agg(
        aggregate(collect_list(CELLS), empty_array, merge_min).alias(CELLS)
    )


def get_latest_cells(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a packed extract to one row per key, with its latest tag and current cells as numbers.

    Rows stay packed through the only shuffle, and superseded snapshots are never parsed. The
    result is partitioned by key, so per-key windows and aggregates need no further shuffle.
    Key columns must not be null; wrap nullable ones in a struct.
    """
    return _aggregate_min_cells(
        get_latest_rows(_limit_rows_per_version(packed, keys), keys), keys
    )


def cells_by_snapshot(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a packed extract to one row per key and tag, taking the numeric minimum of each cell."""
    return _aggregate_min_cells(_limit_rows_per_version(packed, keys), keys)


def compute_upserts(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_breaker: Callable[[Column, Column], Column] = least,
) -> DataFrame:
    """Return the rows to insert or update when merging ``incoming`` into ``existing``.

    Both inputs have one row per key, with ``value_col`` and the key's latest and earliest tags.
    ``tie_breaker`` resolves conflicting values from the same snapshot.
    """
    state = struct(value_col, TAG, FIRST_TAG)
    joined = incoming.join(
        existing.select(*keys, state.alias("_known")), list(keys), "left"
    )
    old = col("_known")
    new_value = col(value_col)
    new_tag = col(TAG)
    merged_value = (
        when(old[TAG] > new_tag, old[value_col])
        .when(
            (old[TAG] == new_tag) & ~old[value_col].eqNullSafe(new_value),
            tie_breaker(old[value_col], new_value),
        )
        .otherwise(new_value)
    )
    merged = joined.select(
        *keys,
        merged_value.alias(value_col),
        greatest(old[TAG], new_tag).alias(TAG),
        least(old[FIRST_TAG], col(FIRST_TAG)).alias(FIRST_TAG),
        old,
    )
    return merged.filter(~state.eqNullSafe(old)).drop("_known")


def build_version_history(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and run of consecutive tags with the same value."""
    window = ordered_window(keys, TAG)
    snapshot_values = df.groupBy(*keys, TAG).agg(F.min(value_col).alias(value_col))
    # Only the first row of each run is needed, because the start of the next run marks its end.
    remaining_tags = count("*").over(whole(window)) - row_number().over(window) + 1
    flagged = snapshot_values.withColumns(
        {"_starts": starts_run(value_col, window), "_tags_left": remaining_tags}
    )
    return flagged.filter("_starts").select(
        *keys,
        row_number().over(window).alias("version"),
        value_col,
        col(TAG).alias("valid_from_tag"),
        lead(TAG).over(window).alias("valid_to_tag"),
        (col("_tags_left") - lead("_tags_left", default=0).over(window)).alias(
            "snapshots"
        ),
        lead(TAG).over(window).isNull().alias("is_current"),
    )


def get_versions_as_of(history: DataFrame, tag: str) -> DataFrame:
    """Return each key's :func:`build_version_history` row that was valid at ``tag``, without a shuffle."""
    not_superseded = isnull("valid_to_tag") | (col("valid_to_tag") > tag)
    return history.filter((col("valid_from_tag") <= tag) & not_superseded)
