"""Streaming job that maintains the latest house price metrics for each segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lead
from pyspark.sql.streaming import DataStreamWriter

from panelkit.operators.execution import cached
from panelkit.operators.joins import broadcast_if_small
from panelkit.operators.reshape import PeriodColumn
from panelkit.operators.snapshots import TAG
from panelkit.operators.windows import ordered_window
from panelkit.plans import house_prices
from panelkit.plans.house_prices import SEGMENT_KEY
from panelkit.plans.merge import ExtractStore
from panelkit.sources.commits import KeyedTable, scope_to_keys
from panelkit.sources.csv_files import build_string_schema
from panelkit.sources.tables import read_dataset
from panelkit.sources.workspace import Workspace
from panelkit.streaming.inbox import StreamJob, backfill

_HEADLINE_SCHEMA = """region_code string, boligtype_code int, snapshot_tag string, quarter string,
    hpi_index double, hpi_sa_index double, hpi_qoq_pct double, hpi_yoy_pct double"""


class HeadlineTracker(StreamJob):
    """Maintains one row per segment, deleting it if a newer snapshot retracts all of its values."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.headlines = KeyedTable(
            spark,
            f"{root}/headlines",
            _HEADLINE_SCHEMA,
            SEGMENT_KEY,
            bucket_by=SEGMENT_KEY,
        )
        self._figures = ExtractStore.of_house_prices(spark, root)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer that processes each micro-batch of wide extracts."""
        packed, columns = house_prices.pack_segments(stream)
        writer = packed.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, columns, batch_id)
        )
        return {"headlines": writer}

    def apply(
        self, packed: DataFrame, columns: Sequence[PeriodColumn], batch_id: int
    ) -> None:
        """Merge a packed micro-batch, then recompute the headlines of the changed segments."""
        with cached(packed) as batch_df:
            self._figures.merge(batch_df, columns, batch_id)
        changes = self._figures.table.changes([batch_id])
        growth = house_prices.with_index_growth(
            house_prices.pivot_levels(self._figures.cells(changes))
        )
        is_latest = (
            lead("quarter").over(ordered_window(SEGMENT_KEY, "quarter")).isNull()
        )
        latest = growth.withColumn("is_latest", is_latest).filter("is_latest")
        with broadcast_if_small(changes.select(*SEGMENT_KEY)) as segments:
            self.headlines.replace(batch_id, latest, scope_to_keys(segments))


def stream_segment_headlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the house price extracts into the headlines table and return it."""
    job = HeadlineTracker(
        spark, Workspace(spark, output_dir).stream_folder("headlines")
    )
    extract = read_dataset(spark, data_dir, "hpi")
    backfill(job, extract, build_string_schema(extract.columns), [TAG, *SEGMENT_KEY])
    return job.headlines.read()
