"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.plans.rates import FEED_COLUMNS

# One snapshot tag for each period that the batch jobs distinguish.
OLD = "20240301_0900"
MIDDLE = "20250301_0900"
LATE = "20250901_0900"
NEWEST = "20251205_0900"


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


def _int64_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


_YEARS = range(1992, 2026)
_QUARTERS = [f"{year}k{quarter}" for year in _YEARS for quarter in range(1, 5)][:-1]
_HPI_COLUMNS = [
    f"{name}_{quarter}"
    for name in ("boligindeks", "sesjustboligindeks")
    for quarter in _QUARTERS
]
_CPI_COLUMNS = [
    f"{series}_{year}" for series in ("kpiindmnd", "kpi_justert") for year in _YEARS
]
_TIME = pa.timestamp("us")
_TEXTS = pa.list_(pa.string())

FIELDS = {
    "hpi_wide": _string_fields(
        "region_code", "boligtype_code", *_HPI_COLUMNS, "snapshot_tag"
    ),
    "cpi_wide": _string_fields(
        "group_code", "maaned_code", *_CPI_COLUMNS, "snapshot_tag"
    ),
    "rate_feed": _string_fields(*FEED_COLUMNS),
    "feed_downloads": [
        *_int64_fields("download_id"),
        *_string_fields("dataset", "snapshot_tag", "body"),
        ("fetched_at", _TIME),
        ("http_status", pa.int32()),
    ],
    "cube_documents": [
        *_int64_fields("cube_id"),
        *_string_fields("table_kind", "document"),
    ],
    "cube_cells": [
        *_int64_fields("cube_id"),
        ("member_codes", _TEXTS),
        *_string_fields("obs_value"),
    ],
    "cube_requests": [
        *_int64_fields("request_id", "cube_id"),
        ("selections", pa.list_(pa.struct(_string_fields("dim_id", "selection")))),
    ],
    "raw_listing": [
        *_int64_fields("workspace_id", "size_bytes"),
        *_string_fields("file_name"),
        ("modified_at", _TIME),
    ],
    "run_log": [
        *_int64_fields("entry_id", "workspace_id", "run_id"),
        ("logged_at", _TIME),
        *_string_fields("snapshot_tag", "stage", "table_name"),
        ("output_files", _TEXTS),
        ("warnings", _TEXTS),
        *_string_fields("validation"),
    ],
}


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_tables(
    output_dir: Path, rows: Mapping[str, Sequence[dict]], sample_dir: str | None = None
) -> str:
    """Write raw tables, prepending the rows in ``sample_dir`` if given. Missing fields are null."""
    for name, records in rows.items():
        parts = [pq.read_table(f"{sample_dir}/{name}.parquet")] if sample_dir else []
        schema = parts[0].schema if parts else pa.schema(FIELDS[name])
        parts.append(pa.Table.from_pylist(list(records), schema))
        pq.write_table(pa.concat_tables(parts), output_dir / f"{name}.parquet")
    return str(output_dir)


def hpi_row(region, kind, tag, unadjusted=(), adjusted=(), year=2014) -> dict:
    """Build a wide house price row whose values start in the first quarter of ``year``."""
    cells = {
        f"{series}_{year + offset // 4}k{offset % 4 + 1}": (
            None if value is None else str(value)
        )
        for series, values in (
            ("boligindeks", unadjusted),
            ("sesjustboligindeks", adjusted),
        )
        for offset, value in enumerate(values)
    }
    return {"region_code": region, "boligtype_code": kind, "snapshot_tag": tag, **cells}


def cpi_row(group, month, tag, values=(), year=2014) -> dict:
    """Build a wide consumer price row whose values start in ``year``."""
    cells = {
        f"kpiindmnd_{year + offset}": str(value) for offset, value in enumerate(values)
    }
    return {"group_code": group, "maaned_code": month, "snapshot_tag": tag, **cells}


def rate_row(instrument, day, value, tag=OLD, **overrides) -> dict:
    """Build a feed row for the series ``<instrument>.ON.PA.C``."""
    codes = {"tenor_code": "ON", "unit_code": "PA", "collection_code": "C"}
    observation = {"time_period": day, "obs_value": value, "snapshot_tag": tag}
    return {"instrument_type_code": instrument, **codes, **observation, **overrides}


def download_row(download_id, dataset, body, status=200, tag=OLD) -> dict:
    """Build a row for a downloaded HTTP response."""
    metadata = {"snapshot_tag": tag, "fetched_at": datetime(2024, 3, 1, 9)}
    return {
        "download_id": download_id,
        "dataset": dataset,
        "http_status": status,
        "body": body,
        **metadata,
    }


def dimension(index, labels=None) -> dict:
    """Build a JSON-stat dimension."""
    return {
        "category": {"index": index} | ({} if labels is None else {"label": labels})
    }


def cube_row(cube_id, dimensions=None, kind="hpi", text=None) -> dict:
    """Build a cube row whose document is generated from ``dimensions``, or else is ``text`` verbatim."""
    if dimensions is not None:
        text = json.dumps({"id": list(dimensions), "dimension": dimensions})
    return {"cube_id": cube_id, "table_kind": kind, "document": text}


def audit_log_row(
    entry_id, table_name, minute_offset, rows=None, tag=OLD, workspace=-1, **overrides
) -> dict:
    """Build an audit log entry that reports a row count of ``rows``."""
    return {
        "entry_id": entry_id,
        "workspace_id": workspace,
        "run_id": 1,
        "logged_at": datetime(2024, 3, 31, 1, 55) + timedelta(minutes=minute_offset),
        "snapshot_tag": tag,
        "stage": "hpi",
        "table_name": table_name,
        "validation": json.dumps(
            {"profile": {"shape": {"rows": rows}, "duplicate_key_rows": 0}}
        ),
        **overrides,
    }
