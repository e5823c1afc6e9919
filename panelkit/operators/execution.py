"""Partitioning, caching and optimizer helpers. None of them affects query results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, spark_partition_id, struct

from panelkit.session import overridden

ROWS_PER_TASK = 500_000
_FILES_PER_SPLIT = 3


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_parallelism(df: DataFrame) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, 2)


def _count_splits(scan: DataFrame) -> int:
    return scan.select().rdd.getNumPartitions()


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    return (
        scan.repartition(_get_parallelism(scan))
        if _count_splits(scan) < _get_parallelism(scan)
        else scan
    )


def is_clustered(scan: DataFrame, *partition_cols: str) -> bool:
    """Check whether a scan can be written partitioned by ``partition_cols`` without a shuffle.

    This requires at least one split per core. Each split writes one file per partition value, so it
    must also produce few extra files compared with the one per value written after a shuffle.
    """
    if (num_splits := _count_splits(scan)) < _get_parallelism(scan):
        return False
    output_files = scan.select(spark_partition_id(), *partition_cols).distinct()
    extra_files = output_files.groupBy(*partition_cols).agg(
        (count("*") - 1).alias("_further")
    )
    return (
        extra_files.agg(F.sum("_further")).first()[0] or 0
    ) <= _FILES_PER_SPLIT * num_splits


@contextmanager
def bounded_tasks(scan: DataFrame) -> Iterator[None]:
    """Temporarily set read and shuffle partition counts to target ``ROWS_PER_TASK`` rows of ``scan`` per task.

    Spark sizes tasks by compressed bytes, which can put many millions of narrow, repetitive rows in one task.
    """
    num_tasks = 1 + scan.count() // ROWS_PER_TASK
    min_partitions = str(max(num_tasks, _get_parallelism(scan)))
    settings = {
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": min_partitions,
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(scan))
        ),
    }
    with overridden(scan.sparkSession, settings):
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a regular column's expression into every pushed filter,
    but a generator acts as an optimization barrier.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_expr = (
        f"* EXCEPT ({', '.join(replaced)})"
        if (replaced := columns.keys() & df.columns)
        else "*"
    )
    return df.select(expr(passthrough_expr), inline(array(values)))
