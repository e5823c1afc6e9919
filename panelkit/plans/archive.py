"""Archive raw snapshots and resolve which ones a run should read."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    char_length,
    col,
    count,
    format_string,
    get,
    inline_outer,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions.parsing import to_number
from panelkit.operators.execution import evaluate_once
from panelkit.operators.reshape import (
    ANNUAL_PATTERN,
    QUARTERLY_PATTERN,
    parse_period_columns,
    text_array,
)
from panelkit.operators.snapshots import TAG
from panelkit.sources.landing import FORMATS, LandingArea, MissingSnapshotError
from panelkit.sources.tables import (
    DATASETS,
    create_literal_table,
    read_dataset,
    read_table,
)
from panelkit.sources.workspace import Workspace

_PERIOD_PATTERNS = {"hpi": QUARTERLY_PATTERN, "cpi": ANNUAL_PATTERN}
_TAGGED_FILE_PATTERN = r"_([0-9]{8}_[0-9]{4})\.(?i:csv|parquet)\z"
_COUNTS_SCHEMA = """dataset string, snapshot_tag string, file_format string, row_count bigint,
    value_count bigint"""

_log = logging.getLogger(__name__)


def _compute_row_stats(dataset: str, raw_df: DataFrame) -> DataFrame:
    """Return each raw row's tag, its numeric values as ``numbers``, and its total text ``length``."""
    pattern = _PERIOD_PATTERNS.get(dataset)
    value_cols = (
        [column.name for column in parse_period_columns(raw_df, pattern)]
        if pattern
        else ["obs_value"]
    )
    other_cols = sorted(set(raw_df.columns) - {TAG, *value_cols})
    packed = evaluate_once(raw_df, cells=text_array(raw_df, [*value_cols, *other_cols]))
    if pattern:
        numbers = array_compact(
            transform(F.slice("cells", 1, len(value_cols)), to_number)
        )
    else:
        # A single value needs no higher-order function, which would prevent whole-stage code generation.
        packed = evaluate_once(
            packed.select(TAG, "cells"), number=to_number(get("cells", 0))
        )
        numbers = when(isnotnull("number"), array("number")).otherwise(array())
    length = char_length(array_join("cells", ""))
    return packed.select(TAG, numbers.alias("numbers"), length.alias("length"))


def build_inventory(
    landing_area: LandingArea, dataset: str, file_format: str
) -> DataFrame:
    """Read back each landed snapshot and return its row count, numeric value count and text length."""
    row_stats = _compute_row_stats(
        dataset, landing_area.read_history(dataset, file_format)
    )
    return row_stats.groupBy(
        lit(dataset).alias("dataset"), TAG, lit(file_format).alias("file_format")
    ).agg(
        count("*").alias("row_count"),
        F.sum(array_size("numbers")).alias("value_count"),
        F.sum("length").alias("text_length"),
    )


def snapshot_totals(
    landing_area: LandingArea, datasets: Sequence[str], tag: str | None = None
) -> DataFrame:
    """Return each dataset's resolved file format and totals at ``tag``, which defaults to the latest.

    A dataset with no snapshot at the tag is logged as an error and reported with the format ``missing``.
    """
    tag = tag or landing_area.latest_tag()

    def compute_totals(dataset: str) -> DataFrame:
        try:
            snapshot = landing_area.resolve(dataset, tag)
        except MissingSnapshotError as error:
            _log.error("%s", error)
            row = {"dataset": dataset, TAG: tag, "file_format": "missing"}
            return create_literal_table(
                landing_area.spark, [row], f"{_COUNTS_SCHEMA}, value_sum double"
            )
        value_count = array_size("numbers")
        value_sum = when(
            value_count > 0, aggregate("numbers", lit(0.0), lambda acc, x: acc + x)
        )
        return _compute_row_stats(dataset, landing_area.read(snapshot)).agg(
            lit(dataset).alias("dataset"),
            lit(tag).alias(TAG),
            lit(snapshot.file_format).alias("file_format"),
            count("*").alias("row_count"),
            F.sum(value_count).alias("value_count"),
            F.sum(value_sum).alias("value_sum"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            landing_area.spark, *[partial(compute_totals, d) for d in datasets]
        ),
    )


def resolve_assets(listing: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Resolve each dataset's file at each workspace's latest tag, preferring Parquet over CSV.

    A single aggregation picks each dataset's preferred file, which is used only if it has the latest tag.
    """
    file_name, tag = col("file_name"), col(TAG)

    def select_preferred_file(dataset: str) -> Column:
        is_parquet, is_csv = (
            file_name == format_string(f"%s_%s.{f}", lit(dataset), tag) for f in FORMATS
        )
        candidate = struct(tag, is_parquet.alias("is_parquet"), file_name, "size_bytes")
        preferred_file = F.max(when(is_parquet | is_csv, candidate))
        return struct(lit(dataset).alias("dataset"), preferred_file.alias("file"))

    workspaces = (
        listing.withColumn(
            TAG, nullif(regexp_extract(file_name, _TAGGED_FILE_PATTERN, 1), lit(""))
        )
        .groupBy("workspace_id")
        .agg(
            F.max(tag).alias(TAG),
            array(*map(select_preferred_file, datasets)).alias("files"),
        )
    )
    resolved_file = when(col("file")[TAG] == tag, col("file"))
    status = (
        when(tag.isNull(), "no_snapshot")
        .when(resolved_file.isNull(), "missing")
        .when(resolved_file["is_parquet"], "parquet")
        .otherwise("csv")
    )
    return workspaces.select("workspace_id", tag, inline_outer("files")).select(
        "workspace_id",
        "dataset",
        tag,
        status.alias("status"),
        resolved_file["file_name"].alias("file_name"),
        resolved_file["size_bytes"].alias("size_bytes"),
    )


def land_raw_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every raw snapshot in both formats, and return the archive's inventory.

    Each dataset's latest snapshot is landed again at the end to simulate a repeated fetch.
    """
    landing_area = Workspace(spark, output_dir).raw

    def archive_dataset(dataset: str) -> list[DataFrame]:
        raw_df = read_dataset(spark, data_dir, dataset)
        landing_area.land(dataset, raw_df)
        tags = [snapshot.tag for snapshot in landing_area.snapshots(dataset, "parquet")]
        if not tags:
            return []
        landing_area.land(dataset, raw_df.filter(col(TAG) == max(tags)))
        return [
            build_inventory(landing_area, dataset, file_format)
            for file_format in FORMATS
        ]

    results = run_concurrently(
        spark, *[partial(archive_dataset, dataset) for dataset in DATASETS]
    )
    empty_df = create_literal_table(spark, [], f"{_COUNTS_SCHEMA}, text_length bigint")
    return reduce(
        DataFrame.union,
        [inventory for inventories in results for inventory in inventories],
        empty_df,
    )


def read_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Land the raw tables (house prices as CSV only) and return their totals at ``tag``, or the latest tag."""
    landing_area = Workspace(spark, output_dir).raw

    def land_dataset(dataset: str) -> None:
        formats = ["csv"] if dataset == "hpi" else FORMATS
        landing_area.land(dataset, read_dataset(spark, data_dir, dataset), formats)

    run_concurrently(spark, *[partial(land_dataset, dataset) for dataset in DATASETS])
    return snapshot_totals(landing_area, DATASETS, tag)


def resolve_raw_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the raw input files for each workspace's next transform run, and report any that are missing."""
    return resolve_assets(read_table(spark, data_dir, "raw_listing"))
