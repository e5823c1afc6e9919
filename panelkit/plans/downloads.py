"""Parse downloaded responses into tables.

Each response is CSV text with its own header. Headers are parsed once per download and fields are then
accessed by position, so parsing requires no shuffle or Python UDFs.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    forall,
    format_string,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions import delimited
from panelkit.functions.delimited import field_at, find_field_index
from panelkit.functions.parsing import to_day, to_number
from panelkit.functions.periods import period_start, split_header
from panelkit.operators.execution import (
    cached,
    evaluate_once,
    is_clustered,
    ensure_parallelism,
)
from panelkit.operators.joins import broadcast_if_small
from panelkit.operators.snapshots import TAG
from panelkit.plans.rates import parsed_columns
from panelkit.sources.commits import COMMIT, CommitTable
from panelkit.sources.extracts import DAY_HEADERS, ID_HEADERS, RATE_HEADERS
from panelkit.sources.scratch import materialize
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace

_SNAPSHOT_KEY = ["dataset", TAG]
_DOWNLOAD_COLUMNS = ["download_id", *_SNAPSHOT_KEY]
_MANIFEST_SCHEMA = """download_id bigint, dataset string, snapshot_tag string, status string,
    separator string, row_count bigint, bad_lines bigint, column_count int,
    column_names array<string>, warning string, time_min_code string, time_max_code string,
    regions array<string>"""
_MANIFEST_NOTES = ("warning", "time_min_code", "time_max_code", "regions")
_LINES_SCHEMA = """download_id bigint, line_no int, column_names array<string>,
    fields array<string>, dataset string, snapshot_tag string"""
_QUARANTINE_SCHEMA = "download_id bigint, line_no int, line string, reason string"

# Value column headers have the format "<series> <period>", where the period is a quarter or a year.
_VALUE_HEADERS = {"hpi": r"(?s). [0-9]{4}K[1-4]\z", "cpi": r"(?s). [0-9]{4}\z"}
_TIME_HEADERS = ("Tid", *DAY_HEADERS)


def _read_headers(downloads: DataFrame) -> DataFrame:
    """Add ``status`` and ``lines`` to each download, plus the separator and column names if landed."""
    is_http_ok = col("http_status") == 200
    split_df = evaluate_once(
        downloads, lines=when(is_http_ok, delimited.text_lines("body"))
    )
    header = get("lines", 0)
    is_policy_rate = col("dataset") == "policy_rate"
    separator = when(is_policy_rate, delimited.detect_separator(header)).otherwise(";")
    headers_df = evaluate_once(
        evaluate_once(split_df, separator=separator),
        column_names=delimited.split_fields(header, "separator"),
    )
    has_header = isnotnull("column_names")
    return headers_df.drop("body").withColumns(
        {
            "status": when(has_header, "landed")
            .when(isnull("lines"), "failed")
            .otherwise("empty"),
            "separator": when(has_header, col("separator")),
            "column_count": array_size("column_names"),
        }
    )


def parse_bodies(downloads: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status``, plus the separator, column names and ``records`` if landed.

    Each record is a data line split into fields. The raw text is retained only for malformed records.
    """

    def build_record(fields: Column, index: Column) -> Column:
        is_valid = array_size(fields).eqNullSafe(col("column_count"))
        raw_line = when(~is_valid, get("lines", index + 1)).alias("line")
        return struct(
            (index + 1).alias("line_no"),
            fields.alias("fields"),
            is_valid.alias("good"),
            raw_line,
        )

    data_lines = when(
        col("status") == "landed", F.slice("lines", 2, array_size("lines"))
    )
    split_lines = transform(
        data_lines, lambda line: delimited.split_fields(line, "separator")
    )
    return evaluate_once(
        _read_headers(downloads), records=transform(split_lines, build_record)
    ).drop("lines")


def explode_data_lines(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode landed downloads into one row per data line, with ``fields`` and a ``good`` validity flag.

    With ``keep_empty``, a download with no data lines produces one row in which ``good`` is null.
    """
    inline_fn = inline_outer if keep_empty else inline
    return (
        parsed_df.filter("status = 'landed'")
        .select("*", inline_fn("records"))
        .drop("records")
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their raw text and rejection reason."""
    reason = (
        when(isnull("fields"), "open_quote").otherwise("field_count").alias("reason")
    )
    return (
        explode_data_lines(parsed_df)
        .filter("NOT good")
        .select("download_id", "line_no", "line", reason)
    )


def is_value_header(name: Column) -> Column:
    """Check whether a header matches the ``<series> <period>`` format for the row's ``dataset``."""
    is_quarterly, is_annual = (
        name.rlike(pattern) for pattern in _VALUE_HEADERS.values()
    )
    return when(col("dataset") == "hpi", is_quarterly).when(
        col("dataset") == "cpi", is_annual
    )


def _get_valid_records(
    parsed_df: DataFrame, header_aliases: dict[str, tuple[str, ...]]
) -> DataFrame:
    positions = {
        name: find_field_index("column_names", *aliases)
        for name, aliases in header_aliases.items()
    }
    lines_df = explode_data_lines(parsed_df.withColumns(positions)).filter("good")
    return lines_df.withColumns(
        {name: field_at("fields", name) for name in header_aliases}
    )


def _with_value_headers(parsed_df: DataFrame) -> DataFrame:
    def parse_header(name: Column) -> Column:
        series, period = split_header(name, " ")
        parts = series.alias("series"), period.alias("time_period")
        return when(
            is_value_header(name),
            struct(*parts, period_start(period).alias("period_start")),
        )

    wide_df = parsed_df.filter(col("dataset").isin(*_VALUE_HEADERS))
    return wide_df.withColumn("headers", transform("column_names", parse_header))


def unpivot_wide_cells(parsed_df: DataFrame) -> DataFrame:
    """Unpivot index downloads into one row per valid line and value column."""
    lines_df = _get_valid_records(_with_value_headers(parsed_df), ID_HEADERS)
    cell = posexplode(arrays_zip("headers", "fields")).alias("position", "cell")
    cells_df = lines_df.select(*_DOWNLOAD_COLUMNS, "line_no", *ID_HEADERS, cell)
    return cells_df.filter("cell.headers IS NOT NULL").select(
        "download_id",
        "line_no",
        (col("position") + 1).alias("column_no"),
        "dataset",
        *ID_HEADERS,
        "cell.headers.*",
        to_number("cell.fields").alias("value"),
    )


def find_downloads_without_value_columns(parsed_df: DataFrame) -> DataFrame:
    """Return landed index downloads that have no ``<series> <period>`` header."""
    has_no_value_columns = forall("headers", lambda header: header.isNull())
    error = lit("no header names a series and a period").alias("error")
    return (
        _with_value_headers(parsed_df)
        .filter(has_no_value_columns)
        .select(*_DOWNLOAD_COLUMNS, "column_names", error)
    )


def extract_rate_records(parsed_df: DataFrame) -> DataFrame:
    """Map valid lines from rate downloads to the raw rate feed schema, leaving values as strings."""
    records_df = _get_valid_records(
        parsed_df.filter("dataset = 'policy_rate'"), RATE_HEADERS
    )
    return records_df.select("download_id", "line_no", *RATE_HEADERS, TAG)


def compute_profiles(parsed_df: DataFrame) -> DataFrame:
    """Compute the row count, time code range, region count and date parse rate per landed download."""
    time_position = find_field_index("column_names", *_TIME_HEADERS)
    annotated_df = parsed_df.withColumns(
        {
            "time_place": time_position,
            "time_column": get("column_names", time_position),
            "region_place": find_field_index(
                "column_names", *ID_HEADERS["region_code"]
            ),
            "daily": (col("dataset") == "policy_rate") & time_position.isNotNull(),
        }
    )
    valid_fields = when(col("good"), col("fields"))
    lines_df = explode_data_lines(annotated_df, keep_empty=True).withColumns(
        {
            "time": field_at(valid_fields, "time_place"),
            "region": field_at(valid_fields, "region_place"),
        }
    )
    row_count = count_if("good")
    is_daily = col("daily")
    parsed_date = when(is_daily, to_day("time"))
    metrics = {
        "time_min_code": F.min("time"),
        "time_max_code": F.max("time"),
        "distinct_regions": when(isnotnull("region_place"), count_distinct("region")),
        "date_parse_rate": when(is_daily, try_divide(count(parsed_date), row_count)),
        "date_min": F.min(parsed_date),
        "date_max": F.max(parsed_date),
    }
    return (
        lines_df.groupBy("download_id", "time_column", "region_place", "daily")
        .agg(
            row_count.alias("row_count"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("download_id", "row_count", "time_column", *metrics)
    )


class DownloadArchive:
    """Archive of the valid lines, quarantined lines and manifest for all ingested downloads.

    Each run is a single commit that writes the manifest last. Lines become visible only once their
    download is in the manifest, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._manifest = CommitTable(spark, f"{root}/manifest", _MANIFEST_SCHEMA)
        self._lines = CommitTable(spark, f"{root}/lines", _LINES_SCHEMA)
        self._quarantine = CommitTable(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)

    def acquire(self, downloads: DataFrame) -> None:
        """Ingest downloads that are not yet in the manifest."""
        clustered = is_clustered(downloads, *_SNAPSHOT_KEY)
        if not self._manifest.numbers():
            self._land(ensure_parallelism(downloads), clustered)
            return
        # Anti-join on IDs only to avoid shuffling response bodies, provided the new IDs fit in a broadcast.
        unmatched_ids = downloads.select("download_id").join(
            self.manifest(), "download_id", "left_anti"
        )
        with broadcast_if_small(unmatched_ids) as new_ids:
            self._land(
                ensure_parallelism(downloads).join(new_ids, "download_id", "left_semi"),
                clustered,
            )

    def manifest(self) -> DataFrame:
        """Return one row per download, with its time range and regions, or a ``warning`` if not landed."""
        return self._manifest.read().drop(COMMIT)

    def lines(self) -> DataFrame:
        """Return the valid lines as string fields, with their column names."""
        return self._lines.read(self._manifest.numbers()).drop(COMMIT)

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined as malformed."""
        return self._quarantine.read(self._manifest.numbers()).drop(COMMIT)

    def _land(self, new_downloads: DataFrame, clustered: bool) -> None:
        commit_number = self._manifest.next_number()
        with cached(parse_bodies(new_downloads)) as parsed_df:
            clustered_df = (
                parsed_df if clustered else parsed_df.hint("rebalance", *_SNAPSHOT_KEY)
            )
            valid_df = explode_data_lines(clustered_df).filter("good")
            valid_df = valid_df.select(
                *_DOWNLOAD_COLUMNS, "line_no", "column_names", "fields"
            )
            run_concurrently(
                self._spark,
                lambda: self._lines.write(commit_number, valid_df, _SNAPSHOT_KEY),
                lambda: self._quarantine.write(commit_number, bad_lines(parsed_df)),
            )
            self._manifest.write(commit_number, self._describe(parsed_df))

    @staticmethod
    def _describe(parsed_df: DataFrame) -> DataFrame:
        """Build manifest rows. The time range comes from value headers, falling back to the time column."""

        def get_column_values(position_col: str) -> Column:
            values = array_compact(
                transform("good", lambda fields: field_at(fields, position_col))
            )
            return when(isnotnull(position_col), values)

        status = col("status")
        warning = (
            when(status == "empty", "the response has no header")
            .when(isnull("http_status"), "the source did not answer")
            .when(
                status == "failed",
                format_string("no data with HTTP status %d", "http_status"),
            )
        )
        value_headers = F.filter("column_names", is_value_header)
        annotated_df = evaluate_once(
            parsed_df,
            good=F.filter("records", lambda record: record["good"])["fields"],
            periods=transform(value_headers, lambda name: split_header(name, " ")[1]),
            time_place=find_field_index("column_names", *_TIME_HEADERS),
            region_place=find_field_index("column_names", *ID_HEADERS["region_code"]),
        )
        time_codes = when(array_size("periods") > 0, col("periods")).otherwise(
            get_column_values("time_place")
        )
        row_count = array_size("good").cast("bigint")
        return annotated_df.select(
            *_DOWNLOAD_COLUMNS,
            status,
            "separator",
            row_count.alias("row_count"),
            (array_size("records") - row_count).alias("bad_lines"),
            "column_count",
            "column_names",
            warning.alias("warning"),
            array_min(time_codes).alias("time_min_code"),
            array_max(time_codes).alias("time_max_code"),
            sort_array(array_distinct(get_column_values("region_place"))).alias(
                "regions"
            ),
        )


def read_downloads(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read responses from ``data_dir``, optionally filter by dataset, and apply :func:`parse_bodies`."""
    downloads = read_table(spark, data_dir, "feed_downloads")
    filtered_df = (
        downloads.filter(col("dataset").isin(*datasets)) if datasets else downloads
    )
    return parse_bodies(ensure_parallelism(filtered_df))


def acquire(workspace: Workspace, data_dir: str) -> DownloadArchive:
    """Ingest new responses from ``data_dir`` into the workspace archive and return the archive."""
    archive = DownloadArchive(workspace.spark, f"{workspace.root}/downloads")
    archive.acquire(read_table(workspace.spark, data_dir, "feed_downloads"))
    return archive


def acquire_raw_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the acquire stage on new responses and return the manifest. Failed downloads only record a warning."""
    return (
        acquire(Workspace(spark, output_dir), data_dir)
        .manifest()
        .drop(*_MANIFEST_NOTES)
    )


def parse_wide_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse index extracts into one long table, reporting malformed lines and downloads with no value columns."""
    parsed_df = materialize(read_downloads(spark, data_dir, *_VALUE_HEADERS))
    reports = Workspace(spark, output_dir).reports
    run_concurrently(
        spark,
        lambda: reports.report("bad_index_lines", bad_lines(parsed_df)),
        lambda: reports.report(
            "downloads_without_values",
            find_downloads_without_value_columns(parsed_df),
            logging.ERROR,
        ),
    )
    return unpivot_wide_cells(parsed_df)


def parse_rate_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all daily rate files into one typed table, reporting malformed lines."""
    parsed_df = materialize(read_downloads(spark, data_dir, "policy_rate"))
    Workspace(spark, output_dir).reports.report("bad_rate_lines", bad_lines(parsed_df))
    metadata_cols = (
        "instrument_type_label",
        "tenor_code",
        "tenor_label",
        "unit_label",
        "collection_label",
    )
    typed_df = extract_rate_records(parsed_df).withColumns(parsed_columns())
    return typed_df.select(
        "download_id", "line_no", "series_id", *metadata_cols, "date", "rate"
    )


def profile_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time codes, regions and date parse rate of each incoming extract."""
    return compute_profiles(read_downloads(spark, data_dir))
