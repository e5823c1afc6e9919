"""House price index facts, current levels, growth and revisions.

A segment is a region and dwelling type pair. Each raw row holds a segment's full history from one
ingestion run, so a newer snapshot replaces all of the segment's values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sort_array,
    substring,
    try_to_date,
    when,
)

from panelkit.functions.measures import percent_change
from panelkit.functions.periods import period_start, quarter_number
from panelkit.operators import reshape
from panelkit.operators.joins import lookup_join
from panelkit.operators.ordering import with_previous
from panelkit.operators.reshape import CELLS, QUARTERLY_PATTERN, PeriodColumn
from panelkit.operators.snapshots import TAG, cells_by_snapshot, get_latest_cells
from panelkit.operators.windows import ordered_window, whole, with_growth
from panelkit.sources.scratch import materialize
from panelkit.sources.tables import read_dataset

SEGMENT_KEY = ["region_code", "boligtype_code"]
SEGMENT_QUARTER_KEY = [*SEGMENT_KEY, "quarter", "quarter_start"]

# Maps source series names to output columns for the unadjusted and seasonally adjusted indexes.
INDEX_COLUMNS = {"boligindeks": "hpi_index", "sesjustboligindeks": "hpi_sa_index"}

INDEX_GROWTH = {
    "hpi_qoq_pct": ("hpi_index", 1),
    "hpi_yoy_pct": ("hpi_index", 4),
    "hpi_sa_qoq_pct": ("hpi_sa_index", 1),
    "hpi_sa_yoy_pct": ("hpi_sa_index", 4),
}

HAS_INDEX = "hpi_index IS NOT NULL OR hpi_sa_index IS NOT NULL"


def has_segment() -> Column:
    """Return whether a raw row has a region and a dwelling type of one to nine digits; never null."""
    is_integer = col("boligtype_code").rlike(r"\A[0-9]{1,9}\z")
    return isnotnull("region_code") & isnotnull("boligtype_code") & is_integer


def filter_valid_segments(df: DataFrame) -> DataFrame:
    """Keep rows with a valid segment key, casting the dwelling type to int so that 01 equals 1."""
    dwelling_type = col("boligtype_code").try_cast("int")
    return df.filter(has_segment()).withColumn("boligtype_code", dwelling_type)


def pack_segments(
    extract: DataFrame, only: Sequence[PeriodColumn] = ()
) -> tuple[DataFrame, Sequence[PeriodColumn]]:
    """Pack all value columns, or those in ``only``; return rows with a valid segment and the columns."""
    columns = only or reshape.parse_period_columns(extract, QUARTERLY_PATTERN)
    id_columns = reshape.text_columns(extract, [*SEGMENT_KEY, TAG])
    return (
        filter_valid_segments(reshape.pack_cells(extract, id_columns, columns)),
        columns,
    )


def build_index_facts(extract: DataFrame) -> DataFrame:
    """Unpivot to one fact per raw row, series and quarter, keeping all snapshots and null values."""
    columns = reshape.parse_period_columns(extract, QUARTERLY_PATTERN)
    packed = reshape.pack_cells(
        extract, reshape.text_columns(extract, [TAG, *SEGMENT_KEY]), columns
    )
    cells = reshape.unpack_numbers(packed, columns)
    time_columns = "time_period", "quarter", "quarter_start"
    return cells.select(
        lit("hpi").alias("dataset"), TAG, *SEGMENT_KEY, "series", *time_columns, "value"
    )


def index_levels(extract: DataFrame, only: Sequence[PeriodColumn] = ()) -> DataFrame:
    """Return the latest unadjusted and adjusted index per segment and quarter, unless both are null."""
    packed, columns = pack_segments(extract, only)
    segments = get_latest_cells(packed, SEGMENT_KEY).drop(TAG)
    return reshape.unpack_by_period(segments, columns, INDEX_COLUMNS).filter(HAS_INDEX)


def get_unadjusted_levels(extract: DataFrame) -> DataFrame:
    """Return the non-null unadjusted :func:`index_levels`, reading only that series' columns."""
    columns = reshape.parse_period_columns(extract, QUARTERLY_PATTERN)
    unadjusted_columns = [
        column for column in columns if INDEX_COLUMNS.get(column.series) == "hpi_index"
    ]
    return (
        index_levels(extract, unadjusted_columns)
        .drop("hpi_sa_index")
        .filter("hpi_index IS NOT NULL")
    )


def pivot_levels(
    facts: DataFrame, series_columns: Mapping[str, str] = INDEX_COLUMNS
) -> DataFrame:
    """Pivot long-format facts with valid segment keys to :func:`index_levels`, keeping ``snapshot_tag``."""
    by_snapshot = reshape.pivot_series(
        facts, [*SEGMENT_QUARTER_KEY, TAG], series_columns
    )
    # Order by quarter so this window shares its sort with the downstream growth windows.
    is_latest = col(TAG).eqNullSafe(
        F.max(TAG).over(whole(ordered_window(SEGMENT_KEY, "quarter")))
    )
    return (
        by_snapshot.withColumn("_newest", is_latest)
        .filter("_newest")
        .drop("_newest")
        .filter(HAS_INDEX)
    )


def build_levels_from_facts(facts: DataFrame) -> DataFrame:
    """Build :func:`index_levels` from the fact table.

    Series names come from the extract's headers, so there are few enough to collect to the driver.
    Each segment's latest tag is computed first to filter out superseded snapshots before the pivot.
    """
    valid_facts = filter_valid_segments(facts)
    aggregates = F.max(TAG).alias(TAG), collect_set("series").alias("series")
    latest_tags = materialize(valid_facts.groupBy(*SEGMENT_KEY).agg(*aggregates))
    series = (
        latest_tags.select(explode("series"))
        .agg(sort_array(collect_set("col")))
        .first()[0]
    )
    series_columns = {
        name: INDEX_COLUMNS.get(name, name) for name in [*INDEX_COLUMNS, *series]
    }
    latest_facts = lookup_join(
        valid_facts, latest_tags.drop("series"), [*SEGMENT_KEY, TAG], "inner"
    )
    return reshape.pivot_series(
        latest_facts, SEGMENT_QUARTER_KEY, series_columns
    ).filter(HAS_INDEX)


def with_index_growth(levels: DataFrame) -> DataFrame:
    """Add growth at lags of one and four rows for both indexes, without filling nulls."""
    return with_growth(levels, SEGMENT_KEY, "quarter", INDEX_GROWTH)


def find_index_revisions(extract: DataFrame) -> DataFrame:
    """Return the cells that changed between consecutive snapshots of each segment.

    Snapshots are compared while packed, at most one row per run, and only changed ones are exploded.
    Skewed segments with many snapshots are split across several tasks.
    """
    packed, columns = pack_segments(extract)
    versions = cells_by_snapshot(packed, SEGMENT_KEY).withColumnRenamed(CELLS, "new")
    pairs = with_previous(
        versions, SEGMENT_KEY, [TAG], {"previous_tag": col(TAG), "old": col("new")}
    )
    changed = pairs.filter("old != new").withColumn(CELLS, arrays_zip("old", "new"))
    old, new = col("value.old"), col("value.new")
    change_type = (
        when(old.isNull(), "published")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
    )
    cells = reshape.unpack_cells(changed.drop("old", "new"), columns).filter(
        ~old.eqNullSafe(new)
    )
    return cells.select(
        *SEGMENT_KEY,
        "series",
        "quarter",
        TAG,
        "previous_tag",
        old.alias("old_value"),
        new.alias("new_value"),
        (new - old).alias("revision"),
        change_type.alias("kind"),
    )


def summarize_revisions_by_age(revisions: DataFrame) -> DataFrame:
    """Aggregate revision size and direction by series and the revised value's age in quarters."""
    snapshot_date = try_to_date(substring(TAG, 1, 8), "yyyyMMdd")
    age = quarter_number(snapshot_date) - quarter_number(period_start("quarter"))
    revision_pct = percent_change("new_value", "old_value")
    return (
        revisions.filter("kind = 'revised'")
        .groupBy("series", age.alias("age_quarters"))
        .agg(
            count("*").alias("revisions"),
            count_if(col("revision") > 0).alias("upward"),
            avg(revision_pct).alias("mean_revision_pct"),
            avg(F.abs(revision_pct)).alias("mean_abs_revision_pct"),
        )
    )


def hpi_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current house price indexes, one row per segment and quarter."""
    return index_levels(read_dataset(spark, data_dir, "hpi"))


def hpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year growth of both indexes for every segment."""
    return with_index_growth(hpi_levels(spark, data_dir))


def hpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that each new snapshot published, revised or withdrew."""
    return find_index_revisions(read_dataset(spark, data_dir, "hpi"))


def hpi_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision size and bias to measure the reliability of provisional values."""
    return summarize_revisions_by_age(hpi_revisions(spark, data_dir))
