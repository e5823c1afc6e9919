"""Transform lines from the acquire stage into current figures, with lineage to the source download.

Index extracts are either wide (one column per series and period) or long (the period in ``Tid`` and one
column per series). Unlike a row in the wide raw tables, a response contains only the requested data,
so a newer response supersedes only the cells it includes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bitwise_not,
    col,
    exists,
    inline,
    isnull,
    lit,
    negative,
    nullif,
    struct,
    when,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions.delimited import field_at, find_field_index
from panelkit.functions.parsing import to_number
from panelkit.functions.periods import (
    normalize_quarter,
    period_kind,
    period_start,
    split_header,
)
from panelkit.operators.execution import evaluate_once
from panelkit.operators.snapshots import TAG
from panelkit.plans import rates
from panelkit.plans.downloads import DownloadArchive, acquire, is_value_header
from panelkit.plans.house_prices import has_segment
from panelkit.sources.extracts import ID_HEADERS, RATE_HEADERS, NATIONAL_REGION_CODE
from panelkit.sources.scratch import materialize
from panelkit.sources.workspace import Workspace

CURRENT_FIGURES = "current_figures"
FIGURE_KEY = ["dataset", *ID_HEADERS, "series", "period_start"]

_LINE_COLUMNS = ["download_id", "line_no", "dataset", TAG]
_PERIOD_HEADER = "Tid"
_NON_SERIES_HEADERS = [
    _PERIOD_HEADER,
    *[header for headers in ID_HEADERS.values() for header in headers],
]
_CODE_COLUMNS = {
    "hpi": ("region_code", "boligtype_code"),
    "cpi": ("group_code", "maaned_code"),
}


def _get_field(*headers: str) -> Column:
    return field_at("fields", find_field_index("column_names", *headers))


def index_cells(lines_df: DataFrame) -> DataFrame:
    """Unpivot wide or long HPI and CPI extracts into one row per line and value column."""
    dataset = col("dataset")
    codes = {name: _get_field(*headers) for name, headers in ID_HEADERS.items()}
    has_region_column = find_field_index(
        "column_names", *ID_HEADERS["region_code"]
    ).isNotNull()
    codes["region_code"] = when(has_region_column, codes["region_code"]).otherwise(
        NATIONAL_REGION_CODE
    )
    keyed_df = evaluate_once(
        lines_df.filter(dataset.isin(*_CODE_COLUMNS)),
        is_long=array_contains("column_names", _PERIOD_HEADER)
        & ~exists("column_names", is_value_header),
        line_period=_get_field(_PERIOD_HEADER),
        **{
            name: when(dataset == dataset_name, codes[name])
            for dataset_name, names in _CODE_COLUMNS.items()
            for name in names
        },
    )
    unpivot_expr = inline(arrays_zip("column_names", "fields")).alias("header", "text")
    header = col("header")
    is_long = col("is_long")
    series, period = split_header(header, " ")
    cells_df = keyed_df.select(
        *_LINE_COLUMNS, *ID_HEADERS, "is_long", "line_period", unpivot_expr
    )
    cells_df = cells_df.filter(
        when(is_long, ~header.isin(_NON_SERIES_HEADERS)).otherwise(
            is_value_header(header)
        )
    ).select(
        *_LINE_COLUMNS,
        *ID_HEADERS,
        when(is_long, nullif(header, lit(""))).otherwise(series).alias("series"),
        when(is_long, col("line_period")).otherwise(period).alias("time_period"),
        to_number("text").alias("value"),
    )
    time_code = col("time_period")
    valid_period = when(dataset == "hpi", normalize_quarter(time_code)).when(
        time_code.rlike(r"\A[0-9]{4}\z"), time_code
    )
    return evaluate_once(cells_df, period_start=valid_period).withColumn(
        "period_start", period_start("period_start")
    )


def extract_rate_cells(lines_df: DataFrame) -> DataFrame:
    """Extract one observation from each line of the rate files."""
    required_cols = [*rates.SERIES_CODES, "time_period", "obs_value"]
    fields = {name: _get_field(*RATE_HEADERS[name]) for name in required_cols}
    series, date, rate = rates.parsed_columns().values()
    return evaluate_once(lines_df.filter("dataset = 'policy_rate'"), **fields).select(
        *_LINE_COLUMNS,
        series.alias("series"),
        "time_period",
        rate.alias("value"),
        date.alias("period_start"),
    )


def extract_all_cells(lines_df: DataFrame) -> DataFrame:
    """Union the cells of all three datasets and add a rejection ``reason``, which is null for valid cells."""
    reason = (
        when((col("dataset") == "hpi") & ~has_segment(), "no_segment")
        .when(isnull("series"), "no_series")
        .when(isnull("period_start"), "no_period")
    )
    cells_df = index_cells(lines_df).unionByName(
        extract_rate_cells(lines_df), allowMissingColumns=True
    )
    return cells_df.withColumn("reason", reason)


def current_figures(valid_df: DataFrame) -> DataFrame:
    """Deduplicate by figure key, keeping the latest snapshot's value and the first download that supplied it."""
    # Invert value and ID so max() breaks ties by smallest value (nulls last), then smallest download ID.
    sort_key = struct(
        TAG, negative("value").alias("value"), bitwise_not("download_id").alias("id")
    )
    typed_df = valid_df.withColumn(
        "boligtype_code", col("boligtype_code").try_cast("int")
    )
    latest_df = typed_df.groupBy(*FIGURE_KEY).agg(F.max(sort_key).alias("best"))
    return latest_df.selectExpr(
        *FIGURE_KEY, "-best.value AS value", f"best.{TAG}", "~best.id AS download_id"
    )


def store_figures(workspace: Workspace, archive: DownloadArchive) -> DataFrame:
    """Overwrite the current figures table and report rejected data and downloads with no valid cells."""
    cells_df = materialize(extract_all_cells(archive.lines()))
    valid_df = cells_df.filter("reason IS NULL")
    unused_downloads = archive.manifest().join(
        valid_df.select("download_id").distinct(), "download_id", "left_anti"
    )
    month_codes_df = valid_df.filter("dataset = 'cpi'").select("maaned_code").distinct()
    period_kinds_df = month_codes_df.withColumn(
        "period_kind", period_kind("maaned_code")
    )
    figures, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.tables.write(CURRENT_FIGURES, current_figures(valid_df)),
        lambda: workspace.tables.write("cpi_period_kinds", period_kinds_df),
        lambda: workspace.reports.report("bad_lines", archive.quarantine()),
        lambda: workspace.reports.report(
            "unusable_cells", cells_df.filter("reason IS NOT NULL")
        ),
        lambda: workspace.reports.report("downloads_without_cells", unused_downloads),
    )
    return figures


def transform_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new responses, then write and return the current figures for all landed downloads."""
    workspace = Workspace(spark, output_dir)
    return store_figures(workspace, acquire(workspace, data_dir))
