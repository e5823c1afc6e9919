"""Track which periods are present for each key using bitmasks.

A distinct count shuffles one row per key and period. Partially aggregating each block of 64 periods
into one bitmask shuffles far less data and is still exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, shiftright, unix_date


def period_masks(
    df: DataFrame, keys: Sequence[str], period_number: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per key and ``block`` of 64 periods, with a ``mask`` of the periods present.

    Rows with a null period are grouped into a null block with a null mask.
    """
    mask = expr("bit_or(shiftleft(1L, int(_number & 63)))").alias("mask")
    blocks = df.withColumn("_number", period_number).groupBy(
        *keys, shiftright("_number", 6).alias("block")
    )
    return blocks.agg(mask, *aggregates)


def periods_in_mask() -> Column:
    """Decode a row of :func:`period_masks` into a sorted array of period numbers."""
    return expr(
        "filter(sequence(block * 64, block * 64 + 63), (number, bit) -> getbit(mask, bit) = 1)"
    )


def count_distinct_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Count the distinct non-null dates per key as ``days``, omitting keys that have none."""
    masks = period_masks(df, keys, unix_date(date_col))
    return (
        masks.groupBy(*keys)
        .agg(F.sum(bit_count("mask")).alias("days"))
        .filter("days > 0")
    )
