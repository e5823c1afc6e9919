"""Incrementally refresh a stored mart from new snapshots, without rereading old raw data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from panelkit.concurrency import run_concurrently
from panelkit.operators.joins import join_by_quarter, broadcast_if_small
from panelkit.operators.presence import count_distinct_days
from panelkit.operators.snapshots import TAG
from panelkit.operators.windows import ordered_window, cumulative_window
from panelkit.plans import consumer_prices, house_prices, rates
from panelkit.plans.house_prices import SEGMENT_KEY, SEGMENT_QUARTER_KEY
from panelkit.plans.merge import ExtractStore, RateStore
from panelkit.plans.panel import DEFLATOR_SCHEMA, MART_SCHEMA, build_mart, build_panel
from panelkit.plans.rates import CONTEXT_SCHEMA, SERIES_KEY
from panelkit.sources.commits import (
    COMMIT,
    CommitTable,
    KeyedTable,
    Scope,
    scope_to_keys,
    scope_excluding_keys,
)
from panelkit.sources.tables import create_literal_table, read_dataset
from panelkit.sources.workspace import Workspace

# Quarter comes first so that files are sorted by it and quarter filters can skip most Parquet pages.
_KEY = ["quarter", *SEGMENT_KEY]
_ROWS_PER_YEAR = 4

# Relative tolerance: floating-point sums over the same rows can vary with task completion order.
_FLOAT_TOLERANCE = 1e-12


class _CommitOffsets(NamedTuple):
    """The number of commits from each source store included in a version of the mart."""

    hpi: int = 0
    cpi: int = 0
    rates: int = 0


class _QuarterlyContext:
    """A lookup table shared by all segments, with one row per quarter, stored once per source version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.fields = StructType.fromDDL(schema)
        self._schema = schema
        self._states = CommitTable(
            spark, path, f"quarter string, {schema}, changed boolean"
        )

    def attach(self, df: DataFrame, version: int) -> DataFrame:
        """Join the given context version to ``df`` by quarter, replacing any existing context columns."""
        return join_by_quarter(
            df.drop(*self.fields.names), self._read(version), self._schema
        )

    def advance(
        self, previous_version: int, version: int, context_df: DataFrame
    ) -> list[str]:
        """Write a new version and return the quarters that changed since ``previous_version``."""
        old_df, new_df = (
            df.select("quarter", struct(*self.fields.names).alias(side))
            for side, df in (("old", self._read(previous_version)), ("new", context_df))
        )
        is_changed = ~least(*map(_is_unchanged, self.fields))
        resolved = when(is_changed, col("new")).otherwise(col("old"))
        joined = old_df.join(new_df, "quarter", "full").withColumns(
            {"settled": resolved, "changed": is_changed}
        )
        self._states.write(version, joined.select("quarter", "settled.*", "changed"))
        return [
            quarter
            for (quarter,) in self._read(version)
            .filter("changed")
            .select("quarter")
            .collect()
        ]

    def _read(self, version: int) -> DataFrame:
        return self._states.read([version] if version else [])


def _is_unchanged(field: StructField) -> Column:
    old = col("old")[field.name]
    new = col("new")[field.name]
    if field.dataType != DoubleType():
        return old.eqNullSafe(new)
    relative_diff = F.abs(new - old) / greatest(F.abs(old), lit(1.0))
    return old.eqNullSafe(new) | (relative_diff <= _FLOAT_TOLERANCE).eqNullSafe(True)


class IncrementalMart:
    """An incrementally refreshed mart, stored with its current source data, quarterly deflator and rates.

    A refresh updates only the affected rows. New HPI values trigger a rebuild of their segments. New rates
    update the rate columns only in quarters whose summary changed. A deflator change rewrites its quarters,
    plus any rows whose growth or forward-filled CPI depends on them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._index = ExtractStore.of_house_prices(spark, root)
        self._prices = ExtractStore.of_consumer_prices(spark, root)
        self._rates = RateStore(spark, root)
        self._days = KeyedTable(
            spark, f"{root}/series_days", "series_id string, days bigint", SERIES_KEY
        )
        self._deflator = _QuarterlyContext(spark, f"{root}/deflator", DEFLATOR_SCHEMA)
        self._rate_context = _QuarterlyContext(
            spark, f"{root}/rate_context", CONTEXT_SCHEMA
        )
        self._progress = CommitTable(
            spark, f"{root}/progress", "hpi bigint, cpi bigint, rates bigint"
        )
        self.table = KeyedTable(
            spark, f"{root}/mart", MART_SCHEMA, _KEY, bucket_by=SEGMENT_KEY
        )

    def refresh(
        self,
        hpi: DataFrame | None = None,
        cpi: DataFrame | None = None,
        feed: DataFrame | None = None,
    ) -> int:
        """Apply new raw rows from any of the three datasets and return the mart's commit number.

        Also applies changes that an interrupted refresh merged but never propagated to the mart.
        """
        commit = self.table.commits.next_number()
        prev_offsets = (
            _CommitOffsets(*self._progress.read([commit - 1]).drop(COMMIT).first())
            if commit
            else _CommitOffsets()
        )
        _, cpi_quarters, rate_quarters = run_concurrently(
            self._spark,
            lambda: _has_rows(hpi)
            and self._index.merge(*house_prices.pack_segments(hpi)),
            lambda: self._update_deflator(cpi, prev_offsets.cpi),
            lambda: self._update_rate_context(feed, prev_offsets.rates),
        )
        stores = self._index, self._prices, self._rates
        offsets = _CommitOffsets(
            *[store.table.commits.next_number() for store in stores]
        )
        self._progress.write(
            commit,
            create_literal_table(
                self._spark, [offsets._asdict()], self._progress.schema
            ),
        )

        if commit == 0:
            self.table.upsert(commit, self._build(self._index.table.read(), offsets))
        elif offsets.hpi == prev_offsets.hpi:
            self.table.upsert(
                commit, self._reached(cpi_quarters, rate_quarters, offsets)
            )
        else:
            hpi_changes = self._index.table.changes(
                range(prev_offsets.hpi, offsets.hpi)
            )
            with broadcast_if_small(hpi_changes.select(*SEGMENT_KEY)) as segments:
                rebuilt = self._build(
                    self._index.table.read(scope_to_keys(segments)), offsets
                )
                other_updates = self._reached(
                    cpi_quarters, rate_quarters, offsets, scope_excluding_keys(segments)
                )
                self.table.replace(
                    commit, rebuilt, scope_to_keys(segments), other_updates
                )
        return commit

    def compared_with(self, baseline: DataFrame) -> DataFrame:
        """Return the mart with ``index_change`` marking each row as new, revised or same versus ``baseline``."""
        current = struct("hpi_index", "hpi_sa_index")
        previous = col("before")
        change_type = (
            when(previous.isNull(), "new")
            .when(previous == current, "same")
            .otherwise("revised")
        )
        joined = self.table.read().join(
            baseline.select(*_KEY, current.alias("before")), _KEY, "left"
        )
        return joined.withColumn("index_change", change_type).drop("before")

    def _build(self, histories: DataFrame, offsets: _CommitOffsets) -> DataFrame:
        return self._rate_context.attach(
            self._measures(histories, offsets), offsets.rates
        )

    def _measures(self, histories: DataFrame, offsets: _CommitOffsets) -> DataFrame:
        """Build the mart without its rate columns, which the window functions do not need."""
        levels = house_prices.pivot_levels(self._index.cells(histories)).drop(TAG)
        return build_mart(build_panel(self._deflator.attach(levels, offsets.cpi)))

    def _reached(
        self,
        cpi_quarters: list[str],
        rate_quarters: list[str],
        offsets: _CommitOffsets,
        scope: Scope | None = None,
    ) -> DataFrame:
        """Recompute the rows in ``scope`` affected by deflator or rate changes in the given quarters."""
        has_new_rates = col("quarter").isin(rate_quarters)
        if not cpi_quarters:
            return self._rate_context.attach(
                self.table.read(scope).filter(has_new_rates), offsets.rates
            )
        window = ordered_window(SEGMENT_KEY, "quarter")
        source_changed = when(col("quarter").isin(cpi_quarters), True).when(
            isnotnull("cpi_index"), False
        )
        df = self._measures(self._index.table.read(scope), offsets)
        df = df.withColumn(
            "_level_changed", last(source_changed, True).over(cumulative_window(window))
        )
        df = df.withColumn(
            "_base_changed", lag("_level_changed", _ROWS_PER_YEAR).over(window)
        )
        affected_df = df.filter(
            has_new_rates | col("_level_changed") | col("_base_changed")
        )
        return self._rate_context.attach(affected_df, offsets.rates)

    def _update_deflator(self, cpi: DataFrame | None, start_offset: int) -> list[str]:
        if _has_rows(cpi):
            self._prices.merge(*consumer_prices.pack_items(cpi))
        if (end_offset := self._prices.table.commits.next_number()) == start_offset:
            return []
        prices = self._prices.cells(self._prices.table.read())
        return self._deflator.advance(
            start_offset, end_offset, consumer_prices.aggregate_to_deflator(prices)
        )

    def _update_rate_context(
        self, feed: DataFrame | None, start_offset: int
    ) -> list[str]:
        if _has_rows(feed):
            self._rates.merge(rates.build_rate_facts(feed))
        table = self._rates.table
        if (end_offset := table.commits.next_number()) == start_offset:
            return []
        # No need to resolve versions first: superseded rows are deduplicated downstream like any older fact.
        if start_offset == 0:
            self._days.upsert(
                end_offset, count_distinct_days(table.versions(), SERIES_KEY, "date")
            )
        else:
            changed_series = (
                table.changes(range(start_offset, end_offset))
                .select(*SERIES_KEY)
                .distinct()
            )
            with broadcast_if_small(changed_series) as keys:
                self._days.upsert(
                    end_offset,
                    count_distinct_days(
                        table.versions(scope_to_keys(keys)), SERIES_KEY, "date"
                    ),
                )
        benchmark = rates.choose_longest_series(self._days.read())
        benchmark_key = create_literal_table(
            self._spark, [{"series_id": benchmark.series_id}], "series_id string"
        )
        summary = rates.rate_context(
            table.versions(scope_to_keys(broadcast(benchmark_key))), benchmark
        )
        return self._rate_context.advance(start_offset, end_offset, summary)


def _has_rows(batch: DataFrame | None) -> bool:
    return batch is not None and not batch.isEmpty()


def refresh_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: str = "20251201_0000",
) -> DataFrame:
    """Build the mart from the snapshots before ``new_from``, then refresh it with the remaining ones.

    In a reused workspace, the stored mart may already include later snapshots. The baseline for detecting
    new or revised rows is then computed directly from the earlier snapshots.
    """
    mart = IncrementalMart(spark, f"{Workspace(spark, output_dir).root}/incremental")
    hpi, cpi = (read_dataset(spark, data_dir, dataset) for dataset in ("hpi", "cpi"))
    raw_dfs = hpi, cpi, rates.read_feed_if_present(spark, data_dir)
    is_new = col(TAG) >= new_from
    first_commit = mart.refresh(*[df.filter(~is_new) for df in raw_dfs])
    mart.refresh(*[df.filter(is_new) for df in raw_dfs])
    baseline = (
        mart.table.read(as_of=0)
        if first_commit == 0
        else house_prices.index_levels(hpi.filter(~is_new))
    )
    level_cols = "hpi_index", "hpi_sa_index", "cpi_index", "policy_rate_end"
    measure_cols = (
        "hpi_qoq_pct",
        "hpi_yoy_pct",
        "real_hpi_proxy",
        "real_hpi_proxy_yoy_pct",
    )
    return mart.compared_with(baseline).select(
        *SEGMENT_QUARTER_KEY, *level_cols, *measure_cols, "index_change"
    )
