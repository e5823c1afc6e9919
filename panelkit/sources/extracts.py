"""Read the publishers' source files into the raw table schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelkit.operators.reshape import text_columns
from panelkit.operators.snapshots import TAG
from panelkit.sources import files
from panelkit.sources.csv_files import (
    deduplicate_column_names,
    read_header,
    read_source_csv,
)
from panelkit.sources.landing import FORMATS, LandingArea, MissingSnapshotError
from panelkit.sources.tables import DATASETS

# Case-sensitive source header aliases for each raw column, in priority order.
DAY_HEADERS = ("TIME_PERIOD", "Date", "date")
ID_HEADERS = {
    "region_code": ("Region",),
    "boligtype_code": ("Boligtype",),
    "group_code": ("Konsumgrp",),
    "maaned_code": ("Maaned",),
}
RATE_HEADERS = {
    "freq_code": ("FREQ",),
    "freq_label": ("Frequency",),
    "instrument_type_code": ("INSTRUMENT_TYPE",),
    "instrument_type_label": ("Instrument Type",),
    "tenor_code": ("TENOR",),
    "tenor_label": ("Tenor",),
    "unit_code": ("UNIT_MEASURE",),
    "unit_label": ("Unit of Measure",),
    "decimals": ("DECIMALS",),
    "collection_code": ("COLLECTION",),
    "collection_label": ("Collection Indicator",),
    "time_period": DAY_HEADERS,
    "obs_value": ("OBS_VALUE",),
    "calc_method_code": ("CALC_METHOD",),
    "calc_method_label": ("Calculation Method",),
}

# Region code for the whole country, and the default for index extracts with no region column.
NATIONAL_REGION_CODE = "0"

# Default file name prefix for each dataset.
PREFIXES = {dataset: dataset for dataset in DATASETS}

_VALUE_HEADER = re.compile(r"(.+) ([0-9]{4}(?:K[1-4])?)")
_TAG_GLOB = "[0-9]" * 8 + "_" + "[0-9]" * 4
_TAG_LENGTH = len("YYYYMMDD_HHMM")


def normalize_headers(headers: list[str]) -> list[str]:
    """Map source headers to raw column names, e.g. ``Boligindeks 1992K1`` to ``boligindeks_1992k1``."""
    header_to_column = {
        next((header for header in aliases if header in headers), None): name
        for name, aliases in {**ID_HEADERS, **RATE_HEADERS}.items()
    }

    def normalize(header: str) -> str:
        match = _VALUE_HEADER.fullmatch(header)
        return (
            "_".join(match.groups()).lower()
            if match
            else header_to_column.get(header, header)
        )

    return deduplicate_column_names([normalize(header) for header in headers])


def read_extract(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """Read a source CSV, or a Parquet copy of it, into its dataset's all-string raw schema."""
    if path.lower().endswith(".parquet"):
        # Headers may differ only by case. Enable case sensitivity without affecting the caller's session.
        session = spark.newSession()
        session.conf.set("spark.sql.caseSensitive", "true")
        source_df = session.read.parquet(path)
        headers = source_df.columns
    else:
        headers, separator = read_header(spark, path, separator=None)
        source_df = read_source_csv(spark, path, separator)
    df = source_df.toDF(*normalize_headers(headers))
    extra_cols = {TAG: lit(tag)}
    if "boligtype_code" in df.columns and "region_code" not in df.columns:
        extra_cols["region_code"] = lit(NATIONAL_REGION_CODE)
    return df.select(*text_columns(df, df.columns)).withColumns(extra_cols)


def _find_files_by_tag(
    spark: SparkSession, source_dir: str, prefix: str
) -> dict[str, str]:
    """Map each tag to the path of ``<prefix>_<tag>.parquet``, falling back to ``.csv``."""
    return {
        path.removesuffix(f".{file_format}")[-_TAG_LENGTH:]: path
        for file_format in reversed(FORMATS)
        for path in files.glob_paths(
            spark, f"{source_dir}/{prefix}_{_TAG_GLOB}.{file_format}"
        )
    }


def find_snapshot_files(
    spark: SparkSession,
    source_dir: str,
    tag: str | None = None,
    prefixes: Mapping[str, str] = PREFIXES,
) -> tuple[str, dict[str, str]]:
    """Return the tag (by default the latest in any file name) and each dataset's file for that exact tag."""
    tag = tag or max(_find_files_by_tag(spark, source_dir, "*"), default=None)
    if tag is None:
        raise MissingSnapshotError(
            f"{source_dir} has no file named <prefix>_YYYYMMDD_HHMM.csv or .parquet"
        )
    paths = {
        dataset: _find_files_by_tag(spark, source_dir, prefix).get(tag)
        for dataset, prefix in prefixes.items()
    }
    if missing_datasets := [dataset for dataset, path in paths.items() if path is None]:
        raise MissingSnapshotError(
            f"{source_dir} has no snapshot {tag} of {', '.join(missing_datasets)}"
        )
    return tag, paths


def import_folder(
    landing: LandingArea, source_dir: str, prefixes: Mapping[str, str] = PREFIXES
) -> list[str]:
    """Ingest each ``<prefix>_<tag>.parquet`` file, falling back to ``.csv``, and return the source paths."""
    imported_paths = []
    for dataset, prefix in prefixes.items():
        for tag, path in sorted(
            _find_files_by_tag(landing.spark, source_dir, prefix).items()
        ):
            landing.land(dataset, read_extract(landing.spark, path, tag))
            imported_paths.append(path)
    if not imported_paths:
        raise MissingSnapshotError(
            f"{source_dir} has no file named <prefix>_YYYYMMDD_HHMM.csv or .parquet"
        )
    return imported_paths
