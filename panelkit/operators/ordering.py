"""Ordered calculations within groups of any size.

A window function processes each group in a single task. These operators range-partition the table into
similarly sized partitions, compute within each, and combine them using one summary row per group and partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from panelkit.functions.columns import ColumnOrName
from panelkit.operators.joins import lookup_join
from panelkit.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_ROW_COLUMN = "_row"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the table to keep them consistent for every consumer.
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_cols = {
        _RANGE_COLUMN: spark_partition_id(),
        _ROW_COLUMN: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_number_col: str,
    count_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group, and the group's row count.

    The keys must not be null, and ``order_by`` must have no ties within a group.
    """
    rows = _range_partition(df, keys, order_by)
    range_stats = rows.groupBy(*keys, _RANGE_COLUMN).agg(
        count("*").alias("_size"), F.min(_ROW_COLUMN).alias("_first")
    )
    preceding_count = coalesce(
        F.sum("_size").over(_preceding_rows_window(keys, _RANGE_COLUMN)), lit(0)
    )
    offsets = range_stats.select(
        *keys,
        _RANGE_COLUMN,
        (preceding_count + 1 - col("_first")).alias("_shift"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias(count_col),
    )
    row_number = (col(_ROW_COLUMN) + col("_shift")).alias(row_number_col)
    return lookup_join(
        rows, materialize(offsets), [*keys, _RANGE_COLUMN], "inner"
    ).select(*df.columns, row_number, count_col)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, Column],
) -> DataFrame:
    """For each expression in ``values``, add its last non-null value from the group's preceding rows.

    The keys must not be null, and ``order_by`` must have no ties within a group.
    """
    rows = _range_partition(df, keys, order_by)
    last_in_range = rows.groupBy(*keys, _RANGE_COLUMN).agg(
        *[
            max_by(value, when(value.isNotNull(), col(_ROW_COLUMN))).alias(name)
            for name, value in values.items()
        ]
    )
    preceding_ranges = _preceding_rows_window(keys, _RANGE_COLUMN)
    carryover = last_in_range.select(
        *keys,
        _RANGE_COLUMN,
        struct(
            *[last(name, True).over(preceding_ranges).alias(name) for name in values]
        ).alias("_carried"),
        count("*").over(preceding_ranges).alias("_ranges_before"),
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    boundary_values = broadcast(carryover.filter("_ranges_before > 0"))
    preceding_rows = _preceding_rows_window([*keys, _RANGE_COLUMN], _ROW_COLUMN)
    return rows.join(boundary_values, [*keys, _RANGE_COLUMN], "left").select(
        *df.columns,
        *[
            coalesce(
                last(value, True).over(preceding_rows), col("_carried")[name]
            ).alias(name)
            for name, value in values.items()
        ],
    )
