"""Streaming job that computes daily health metrics from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date
from pyspark.sql.streaming import DataStreamWriter

from panelkit.plans.audit import parquet_written, warning_count
from panelkit.sources.commits import KeyedTable
from panelkit.sources.logs import AUDIT_SCHEMA
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from panelkit.streaming.inbox import StreamJob, backfill

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DAILY_HEALTH_KEY = ["log_date", "stage"]
_HEALTH_SCHEMA = """log_date date, stage string, entries bigint, warned_entries bigint,
    parquet_missing bigint, last_logged_at timestamp_ntz"""


def daily_health(entries: DataFrame) -> DataFrame:
    """Count all entries, entries with warnings and entries with no Parquet copy per day and stage.

    No watermark is set on a stream, because an entry or its duplicate can arrive arbitrarily late.
    The deduplication state therefore retains every entry ID.
    """
    flagged = entries.select(
        "entry_id",
        to_date("logged_at").alias("log_date"),
        "stage",
        "logged_at",
        (warning_count() > 0).alias("warned"),
        (~parquet_written()).alias("no_parquet"),
    )
    return (
        flagged.dropDuplicates(["entry_id"])
        .groupBy(*_DAILY_HEALTH_KEY)
        .agg(
            count("*").alias("entries"),
            count_if("warned").alias("warned_entries"),
            count_if("no_parquet").alias("parquet_missing"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


class HealthMonitor(StreamJob):
    """Maintains the output of :func:`daily_health` in a table.

    State is stored in RocksDB, on disk and off-heap, and each micro-batch checkpoints only its changelog.
    """

    settings = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    }

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.days = KeyedTable(
            spark, f"{root}/daily_health", _HEALTH_SCHEMA, _DAILY_HEALTH_KEY
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer that upserts the daily metrics changed by each micro-batch."""
        writer = daily_health(stream).writeStream.outputMode("update")
        return {"daily_health": writer.foreachBatch(self.apply)}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updates from one micro-batch."""
        if self.days.commits.has(batch_id):
            # A replayed batch is already committed, but it must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        self.days.upsert(batch_id, batch_df)


def stream_run_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the audit log into the daily health table and return it."""
    job = HealthMonitor(spark, Workspace(spark, output_dir).stream_folder("run_health"))
    backfill(job, read_table(spark, data_dir, "run_log"), AUDIT_SCHEMA, ["entry_id"])
    return job.days.read()
