"""Streaming jobs over the daily rate feed.

A snapshot can correct dates from decades ago, so no watermark could safely close a window. Instead, the
current rates are stored in a table and each micro-batch recomputes only the results around the dates
it changed. Commits are keyed by batch ID, which makes replaying a batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    isnull,
    lit,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from panelkit.functions.periods import quarter_label
from panelkit.operators.execution import cached
from panelkit.operators.joins import broadcast_if_small
from panelkit.operators.snapshots import TAG
from panelkit.plans import rates
from panelkit.plans.merge import RateStore, get_date_ranges, scope_to_date_ranges
from panelkit.plans.rates import (
    FEED_SCHEMA,
    HAS_KEY,
    LEVEL_SCHEMA,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from panelkit.sources.commits import KeyedTable, Scope
from panelkit.sources.tables import create_literal_table, read_dataset
from panelkit.sources.workspace import Workspace
from panelkit.streaming.inbox import StreamJob, backfill

_EVENT_SCHEMA = """series_id string, change_date date, previous_rate double, new_rate double,
    delta_rate double"""


def _split_feed(feed: DataFrame) -> dict[str, DataFrame]:
    status = when(isnull("series_id"), "no_series").otherwise("bad_date")
    invalid_rows = feed.withColumns(rates.parsed_columns()).filter(f"NOT ({HAS_KEY})")
    return {
        "fact_policy_rate": rates.build_rate_facts(feed).filter(HAS_KEY),
        "quarantine": invalid_rows.withColumn("status", status),
    }


class RateIngest(StreamJob):
    """Appends each feed row exactly once, either to the fact table or, with its raw text, to quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._spark = spark

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return Parquet stream writers for the fact and quarantine tables."""
        return {
            name: df.writeStream.format("parquet").option("path", f"{self.root}/{name}")
            for name, df in _split_feed(stream).items()
        }

    def tables(self) -> dict[str, DataFrame]:
        """Read the ``fact_policy_rate`` and ``quarantine`` tables."""
        empty_tables = _split_feed(create_literal_table(self._spark, [], FEED_SCHEMA))
        return {
            name: self._spark.read.schema(empty_df.schema).parquet(
                f"{self.root}/{name}"
            )
            for name, empty_df in empty_tables.items()
        }

    def totals(self) -> DataFrame:
        """Return the ingested row count, non-null rate count and rate sum per snapshot and status."""
        facts, quarantine = self.tables().values()
        accepted = facts.select(TAG, lit("accepted").alias("status"), "rate")
        ingested = accepted.union(quarantine.select(TAG, "status", "rate"))
        return ingested.groupBy(TAG, "status").agg(
            count("*").alias("row_count"),
            count("rate").alias("rate_count"),
            F.sum("rate").alias("rate_sum"),
        )


def _select_observations(stream: DataFrame) -> DataFrame:
    return rates.build_rate_facts(stream).select(*SERIES_DAY_KEY, "rate", TAG)


class RateChangeTracker(StreamJob):
    """Maintains the rate change events table as late data and corrections arrive."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.events = KeyedTable(
            spark,
            f"{root}/events",
            _EVENT_SCHEMA,
            [*SERIES_KEY, "change_date"],
            SERIES_KEY,
        )
        self._rates = RateStore(spark, root)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer that processes each micro-batch."""
        return {
            "events": _select_observations(stream).writeStream.foreachBatch(self.apply)
        }

    def apply(self, facts: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, then recompute events for each changed date range and the next observation."""
        self._rates.merge(facts, batch_id)
        rate_table = self._rates.table
        changed_ranges = get_date_ranges(rate_table.changes([batch_id]))
        day = col("date")
        first_day = col("first_day")
        last_day = col("last_day")
        extended_ranges = (
            rate_table.versions(Scope(changed_ranges, lambda df: df))
            .join(changed_ranges, "series_id")
            .groupBy("series_id", first_day, last_day)
            .agg(
                coalesce(F.max(when(day < first_day, day)), first_day).alias(
                    "day_before"
                ),
                coalesce(F.min(when(day > last_day, day)), last_day).alias("day_after"),
            )
        )
        with broadcast_if_small(extended_ranges) as ranges:
            read_ranges = ranges.selectExpr(
                "series_id", "day_before AS first_day", "day_after AS last_day"
            )
            replace_ranges = ranges.selectExpr(
                "series_id", "first_day", "day_after AS last_day"
            )
            events = rates.rate_changes(
                self._rates.observations(scope_to_date_ranges(read_ranges, "date"))
            )
            self.events.replace(
                batch_id, events, scope_to_date_ranges(replace_ranges, "change_date")
            )


class QuarterlyRateTracker(StreamJob):
    """Maintains the quarterly mean, closing rate and range of each series."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        schema = f"series_id string, quarter string, {LEVEL_SCHEMA}"
        self.quarters = KeyedTable(
            spark, f"{root}/quarters", schema, [*SERIES_KEY, "quarter"], SERIES_KEY
        )
        self._rates = RateStore(spark, root)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer that processes each micro-batch."""
        return {
            "quarters": _select_observations(stream).writeStream.foreachBatch(
                self.apply
            )
        }

    def apply(self, facts: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, then recompute the aggregates of the affected quarters."""
        self._rates.merge(facts, batch_id)
        quarter_start = trunc("date", "quarter").alias("date")
        with cached(
            self._rates.table.changes([batch_id])
            .select(*SERIES_KEY, quarter_start)
            .distinct()
        ) as starts:
            quarter_ranges = get_date_ranges(starts).withColumn(
                "last_day", F.last_day(add_months("last_day", 2))
            )
            changed_quarters = starts.select(
                *SERIES_KEY, quarter_label("date").alias("quarter")
            )
            # Filter daily rows by each series' date range, so only aggregates join the large set of changed quarters.
            with broadcast_if_small(quarter_ranges) as ranges:
                levels = rates.compute_quarterly_levels(
                    self._rates.observations(scope_to_date_ranges(ranges, "date"))
                )
                self.quarters.upsert(
                    batch_id,
                    levels.join(
                        changed_quarters.hint("merge"), changed_quarters.columns
                    ),
                )


def _backfill_feed(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    backfill(
        job,
        read_dataset(spark, data_dir, "policy_rate"),
        FEED_SCHEMA,
        [TAG, "time_period"],
    )


def stream_rate_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into the fact and quarantine tables and return the ingestion totals."""
    job = RateIngest(spark, Workspace(spark, output_dir).stream_folder("rate_ingest"))
    _backfill_feed(job, spark, data_dir)
    return job.totals()


def stream_rate_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into the rate change events table and return it."""
    job = RateChangeTracker(
        spark, Workspace(spark, output_dir).stream_folder("rate_changes")
    )
    _backfill_feed(job, spark, data_dir)
    return job.events.read()


def stream_quarterly_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into the quarterly rates table and return it."""
    job = QuarterlyRateTracker(
        spark, Workspace(spark, output_dir).stream_folder("quarterly_rates")
    )
    _backfill_feed(job, spark, data_dir)
    return job.quarters.read()
