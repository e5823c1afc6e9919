"""Current-state tables, maintained by upserting batches of raw rows.

Merges are idempotent and independent of batch order. A merge reads only the buckets containing the
batch's keys, shuffles only the affected stored rows, and writes only changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    inline_outer,
    least,
    map_from_arrays,
    map_values,
    map_zip_with,
    transform,
    year,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions.columns import constant
from panelkit.functions.periods import quarter_label
from panelkit.operators.joins import broadcast_if_small
from panelkit.operators.reshape import CELLS, PeriodColumn, text_array
from panelkit.operators.snapshots import (
    FIRST_TAG,
    TAG,
    latest_value,
    get_latest_cells,
    get_latest_values,
    compute_upserts,
)
from panelkit.plans import house_prices, rates
from panelkit.plans.house_prices import SEGMENT_KEY
from panelkit.plans.rates import SERIES_KEY, SERIES_DAY_KEY
from panelkit.sources.commits import (
    COMMIT,
    CommitTable,
    KeyedTable,
    Scope,
    scope_to_keys,
)
from panelkit.sources.tables import read_dataset
from panelkit.sources.workspace import Workspace

# Snapshot tags at which a backfill starts a new batch.
BATCH_STARTS = ("20250101_0000", "20250701_0000")

_TAGS_SCHEMA = f"{TAG} string, {FIRST_TAG} string"
_FIGURE_SCHEMA = "series string, quarter_start date, value double"


class ExtractStore:
    """Stores the current values of a wide extract, one row per key.

    A snapshot replaces a key's full history, so the history is upserted as a unit. Each value is stored
    with its series and period, so later snapshots can add new series and periods.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, keys: Sequence[str]
    ):
        schema = (
            f"{key_schema}, figures array<struct<{_FIGURE_SCHEMA}>>, {_TAGS_SCHEMA}"
        )
        self.table = KeyedTable(spark, path, schema, keys, bucket_by=keys)

    @classmethod
    def of_house_prices(cls, spark: SparkSession, root: str) -> ExtractStore:
        """Return the house price store under ``root``, keyed by segment."""
        return cls(
            spark,
            f"{root}/current_hpi",
            "region_code string, boligtype_code int",
            SEGMENT_KEY,
        )

    @classmethod
    def of_consumer_prices(cls, spark: SparkSession, root: str) -> ExtractStore:
        """Return the consumer price store under ``root``, keyed by item."""
        key_schema = "item struct<group_code: string, maaned_code: string>"
        return cls(spark, f"{root}/current_cpi", key_schema, ["item"])

    def merge(
        self,
        packed: DataFrame,
        columns: Sequence[PeriodColumn],
        commit_id: int | None = None,
    ) -> int:
        """Upsert a packed batch as ``commit_id`` (default: the next commit) and return the commit number."""
        keys = self.table.keys
        commit_id = self.table.commits.next_number() if commit_id is None else commit_id
        history = arrays_zip(
            constant([column.series for column in columns], "array<string>").alias(
                "series"
            ),
            constant([column.start for column in columns], "array<date>").alias(
                "quarter_start"
            ),
            col(CELLS).alias("value"),
        ).alias("figures")
        with broadcast_if_small(
            packed.groupBy(*keys).agg(F.min(TAG).alias(FIRST_TAG))
        ) as batch_keys:
            incoming = (
                get_latest_cells(packed, keys)
                .select(*keys, history, TAG)
                .join(batch_keys, keys)
            )
            existing = self.table.read(scope_to_keys(batch_keys.select(*keys)))
            self.table.upsert(
                commit_id,
                compute_upserts(incoming, existing, keys, "figures", self._smaller),
            )
        return commit_id

    def cells(self, df: DataFrame) -> DataFrame:
        """Explode stored rows to one row per ``series`` and period, including null values.

        Rows are repartitioned by key before exploding, so per-key operations need no further shuffle.
        """
        exploded = (
            df.repartition(*self.table.keys)
            .select("*", inline_outer("figures"))
            .drop("figures")
        )
        time_columns = {
            "quarter": quarter_label("quarter_start"),
            "year": year("quarter_start"),
        }
        return exploded.withColumns(time_columns)

    @staticmethod
    def _smaller(old: Column, new: Column) -> Column:
        def to_map(history: Column) -> Column:
            keys = transform(
                history,
                lambda x: concat(x["quarter_start"].cast("string"), x["series"]),
            )
            return map_from_arrays(keys, history)

        def take_min_value(_: Column, left: Column, right: Column) -> Column:
            return coalesce(left, right).withField(
                "value", least(left["value"], right["value"])
            )

        return map_values(map_zip_with(to_map(old), to_map(new), take_min_value))


class RateStore:
    """Stores the current rate for each series and date."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"series_id string, date date, rate double, {_TAGS_SCHEMA}"
        self.table = KeyedTable(
            spark, f"{root}/current_rates", schema, SERIES_DAY_KEY, bucket_by=SERIES_KEY
        )

    def merge(self, facts: DataFrame, commit_id: int | None = None) -> int:
        """Upsert typed facts as ``commit_id`` (default: the next commit) and return the commit number."""
        commit_id = self.table.commits.next_number() if commit_id is None else commit_id
        valid_facts = rates.drop_null_keys(facts)
        incoming = get_latest_values(valid_facts, SERIES_DAY_KEY, "rate")
        if commit_id == 0:
            self.table.upsert(commit_id, incoming)
            return commit_id
        with broadcast_if_small(get_date_ranges(valid_facts)) as date_ranges:
            existing = self.table.read(scope_to_date_ranges(date_ranges, "date"))
            self.table.upsert(
                commit_id, compute_upserts(incoming, existing, SERIES_DAY_KEY, "rate")
            )
        return commit_id

    def observations(self, scope: Scope) -> DataFrame:
        """Return the current rates in ``scope``, partitioned by series to avoid later per-series shuffles.

        Superseded row versions are deduplicated by the same latest-value rule as older facts.
        """
        versions = self.table.versions(scope).repartition(*SERIES_KEY)
        return versions.groupBy(*SERIES_DAY_KEY).agg(latest_value("rate").alias("rate"))


def get_date_ranges(df: DataFrame) -> DataFrame:
    """Return each series' ``first_day`` and ``last_day``, a much smaller summary than all of its dates."""
    return df.groupBy("series_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )


def scope_to_date_ranges(date_ranges: DataFrame, date_column: str) -> Scope:
    """Build a scope selecting rows whose ``date_column`` is within their series' date range.

    The overall minimum date is pushed down to the Parquet scan, so a batch of recent dates skips older files.
    """
    bounds = date_ranges.selectExpr("series_id AS spanned", "first_day", "last_day")
    in_range = expr(
        f"series_id = spanned AND {date_column} BETWEEN first_day AND last_day"
    )
    min_date_filter = col(date_column) >= date_ranges.agg(F.min("first_day")).scalar()
    return Scope(
        date_ranges,
        lambda df: df.filter(min_date_filter).join(bounds, in_range, "left_semi"),
    )


class Quarantine:
    """Stores raw rows with missing or invalid keys, exposed as maps from column name to string value."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommitTable(
            spark, path, "column_names array<string>, fields array<string>"
        )

    def add(self, df: DataFrame) -> None:
        """Append rows to the quarantine table."""
        column_names = constant(df.columns, "array<string>").alias("column_names")
        fields = text_array(df, df.columns).alias("fields")
        self._table.write(self._table.next_number(), df.select(column_names, fields))

    def read(self) -> DataFrame:
        """Return the distinct ``raw`` rows, so replayed batches add no duplicates."""
        deduplicated = self._table.read().drop(COMMIT).distinct()
        return deduplicated.select(
            map_from_arrays("column_names", "fields").alias("raw")
        )


def build_backfill_batches(
    raw: DataFrame, start_tags: Sequence[str] = BATCH_STARTS
) -> list[DataFrame]:
    """Split raw rows into batches by tag, repeating the first batch at the end to simulate a late retry."""
    tag = col(TAG)
    tag_ranges = [(tag >= start) & (tag < end) for start, end in pairwise(start_tags)]
    batches = [
        raw.filter(cond)
        for cond in (tag < start_tags[0], *tag_ranges, tag >= start_tags[-1])
    ]
    return [*batches, batches[0]]


def merge_hpi_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the house price snapshots batch by batch, and return the stored current values."""
    root = Workspace(spark, output_dir).root
    store = ExtractStore.of_house_prices(spark, root)
    quarantine = Quarantine(spark, f"{root}/quarantine_hpi")

    def merge_batch(batch: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: store.merge(*house_prices.pack_segments(batch)),
            lambda: quarantine.add(batch.filter(~house_prices.has_segment())),
        )

    for batch in build_backfill_batches(read_dataset(spark, data_dir, "hpi")):
        merge_batch(batch)
    return store.cells(store.table.read()).select(
        *SEGMENT_KEY, "series", "quarter", "value", TAG, FIRST_TAG
    )


def merge_rate_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the rate snapshots batch by batch, and return the stored current rates."""
    root = Workspace(spark, output_dir).root
    store = RateStore(spark, root)
    quarantine = Quarantine(spark, f"{root}/quarantine_rates")
    parsed = rates.parsed_columns()
    has_null_key = parsed["series_id"].isNull() | parsed["date"].isNull()

    def merge_batch(batch: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: store.merge(rates.build_rate_facts(batch)),
            lambda: quarantine.add(batch.filter(has_null_key)),
        )

    for batch in build_backfill_batches(read_dataset(spark, data_dir, "policy_rate")):
        merge_batch(batch)
    return store.table.read()
