"""Broadcast joins to bounded calendar tables, and skew-tolerant joins for hot keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    explode_outer,
    format_string,
    isnotnull,
    lead,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from panelkit.operators.execution import cached, get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 * 2**20

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SHARE = 10_000
_SALT_BUCKETS = "_shares"


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` with a uniqueness check that fails at execution time on a duplicate key."""
    with_counts = df.withColumn("_copies", count("*").over(Window.partitionBy(key)))
    message = format_string(f"{key} %s occurs more than once", col(key).cast("string"))
    return with_counts.filter(assert_true(col("_copies") == 1, message).isNull()).drop(
        "_copies"
    )


def join_by_quarter(
    df: DataFrame, quarterly: DataFrame | None, schema: str
) -> DataFrame:
    """Left join the columns in ``schema`` from a table with one row per ``quarter``.

    The columns are null for unmatched quarters, or for all rows if the table is None. Four-digit years
    allow at most 40,000 quarters, so the table is broadcast and ``df`` keeps its partitioning.
    """
    fields = StructType.fromDDL(schema)
    if quarterly is None:
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in fields}
        )
    return df.join(
        broadcast(quarterly.select("quarter", *fields.names)), "quarter", "left"
    )


def join_as_of(
    df: DataFrame, lookup: DataFrame, series: str, date_col: str, value_col: str
) -> DataFrame:
    """As-of join: add ``value_col`` from the latest lookup row on or before each row's ``date_col``.

    ``lookup`` must hold a single ``series`` with at most one row per day. Rows before its first date are
    dropped. It is forward-filled to daily frequency and broadcast, since its date range bounds its size.
    """
    window = Window.partitionBy(series).orderBy(date_col)
    end_date = coalesce(date_sub(lead(date_col).over(window), 1), col(date_col))
    date_ranges = lookup.select(value_col, sequence(date_col, end_date).alias("_days"))
    daily = date_ranges.select(value_col, explode_outer("_days").alias("_day"))
    max_lookup_date = lookup.agg(F.max(date_col)).scalar()
    with_join_key = df.filter(isnotnull(date_col)).withColumn(
        "_day", least(col(date_col), max_lookup_date)
    )
    return with_join_key.join(broadcast(daily), "_day").drop("_day")


def fits_broadcast(df: DataFrame) -> bool:
    """Check in one pass whether the table's size as text is within ``MAX_BROADCAST_BYTES``.

    The planner relies on compressed file sizes and cannot predict the output size of a join or explode.
    It may broadcast a table that is far too large, or shuffle a huge table to join it to a small one.
    """
    size_bytes = df.agg(F.sum(octet_length(struct("*").cast("string")))).collect()[0][0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


@contextmanager
def broadcast_if_small(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a table within the block, adding a broadcast hint if it is small enough."""
    with cached(df) as cached_df:
        yield broadcast(cached_df) if fits_broadcast(cached_df) else cached_df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys with over ``ROWS_PER_SHARE`` rows, and their salt bucket counts.

    The result has at most ``MAX_HOT_KEYS`` rows, so it is safe to broadcast.
    """
    key_counts = df.groupBy(*keys).count().filter(col("count") > ROWS_PER_SHARE)
    num_buckets = least(
        ceil(col("count") / ROWS_PER_SHARE), lit(4 * get_shuffle_partitions(df))
    )
    top_keys = key_counts.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    return top_keys.select(*keys, num_buckets.cast("int").alias(_SALT_BUCKETS))


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, hot_keys: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column ``name`` that distributes each hot key's rows across buckets.

    ``lookup`` rows are replicated for every bucket, so joining on the keys and ``name`` gives the same
    matches. The salt is a hash of the row's content and input partition, so it is deterministic across
    task retries while still spreading duplicate rows across tasks.
    """
    keys = [column for column in hot_keys.columns if column != _SALT_BUCKETS]
    num_buckets = coalesce(col(_SALT_BUCKETS), lit(1))
    row_salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_rows, replicated_lookup = (
        side.join(broadcast(hot_keys), keys, "left")
        .withColumn(name, salt)
        .drop(_SALT_BUCKETS)
        for side, salt in ((rows, row_salt), (lookup, all_salts))
    )
    return salted_rows, replicated_lookup


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join to a table of any size, salting the hot keys of ``rows`` to reduce skew."""
    salted_rows, replicated_lookup = salt_hot_keys(
        rows, lookup, find_hot_keys(rows, keys), "_share"
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_share"], how
    ).drop("_share")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join to a materialized table, using a broadcast if it fits or else :func:`salted_join`."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)
