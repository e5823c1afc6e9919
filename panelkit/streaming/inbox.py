"""Helpers for streaming files from an inbox directory and backfilling historical data through it."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelkit.operators.execution import ensure_parallelism
from panelkit.session import overridden
from panelkit.sources import files
from panelkit.sources.scratch import materialize

_FILES_PER_RESUMED_BATCH = 1000


class StreamJob(Protocol):
    """A job that incrementally updates the tables under its ``root`` from a stream of raw rows."""

    root: str
    # Session config overrides that apply only to this job's queries.
    settings: Mapping[str, str] = {}

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, without starting them."""


def read_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_dir``, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(inbox_dir, recursiveFileLookup=True)


def process_available(job: StreamJob, stream: DataFrame) -> None:
    """Resume from the job's checkpoints, process all available data, and stop."""
    queries = []
    try:
        # Each query copies the session config when it starts.
        with overridden(stream.sparkSession, job.settings):
            for name, writer in job.writers(stream).items():
                checkpoint_dir = f"{job.root}/checkpoints/{name}"
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=checkpoint_dir
                    )
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def backfill(
    job: StreamJob,
    history: DataFrame,
    schema: StructType | str,
    hash_columns: Sequence[str],
) -> None:
    """Load an existing table through the job's inbox, the same way as live files.

    Rows are split by a hash of ``hash_columns``, regardless of event time. Two thirds are loaded first, in
    two micro-batches. The stream then stops and resumes from its checkpoint for the remaining third.

    Rows written by previous backfills are skipped, counting each duplicate separately. It is therefore
    safe to rerun after an interruption, or after the table has grown through appends or a rewrite.
    """
    spark = history.sparkSession
    inbox_dir = f"{job.root}/inbox"
    markers = files.glob_paths(spark, f"{inbox_dir}/backfill-*/{files.SUCCESS_MARKER}")
    if completed_dirs := [marker.rpartition("/")[0] for marker in markers]:
        history = materialize(
            history.exceptAll(
                spark.read.schema(history.schema).parquet(*completed_dirs)
            )
        )
        process_available(
            job, read_inbox(spark, inbox_dir, schema, _FILES_PER_RESUMED_BATCH)
        )
        if history.isEmpty():
            return
    in_first_split = pmod(xxhash64(*hash_columns), lit(3)) < 2
    for index, (predicate, num_batches) in enumerate(
        [(in_first_split, 2), (~in_first_split, 1)], len(completed_dirs)
    ):
        split_dir = f"{inbox_dir}/backfill-{index}"
        ensure_parallelism(history.filter(predicate)).write.mode("overwrite").parquet(
            split_dir
        )
        num_files = len(files.glob_paths(spark, f"{split_dir}/part-*"))
        process_available(
            job,
            read_inbox(spark, inbox_dir, schema, math.ceil(num_files / num_batches)),
        )
