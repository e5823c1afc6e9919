"""Checkpointing helpers that let long jobs survive executor loss without filling executor disks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelkit.operators.joins import fits_broadcast, salted_join
from panelkit.session import overridden
from panelkit.sources.scratch import materialize

KEYS_PER_TASK = 100_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Arguments: input DataFrame, lookup table, join keys and join type.
Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back.

    Upstream shuffle files are never read again after a checkpoint, so Spark is configured to delete them
    as soon as the write finishes. They would otherwise remain until the next full garbage collection.
    """
    with overridden(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        return materialize(df)


def store_keys(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame with :func:`store` and coalesce its partitions based on the row count.

    Most passes of an iterative job process little data, so task startup overhead would otherwise dominate.
    """
    checkpointed_df = store(df)
    return checkpointed_df.coalesce(1 + checkpointed_df.count() // KEYS_PER_TASK)


def choose_join_strategy(lookup_df: DataFrame) -> Join:
    """Return a broadcast join function if ``lookup_df`` is small enough, otherwise one that salts hot keys.

    The size is checked once, so the result can be reused for any lookup table of the same size or smaller.
    """
    if fits_broadcast(lookup_df):
        return lambda df, small_df, keys, how: df.join(broadcast(small_df), keys, how)
    return salted_join
