"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "hpi_wide",
    "cpi_wide",
    "rate_feed",
    "feed_downloads",
    "cube_documents",
    "cube_cells",
    "cube_requests",
    "raw_listing",
    "run_log",
)
TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if name in sql and path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    with duckdb.connect() as connection:
        return pa.table(connection.from_arrow(table).order(order_by))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``TOLERANCE``."""
    actual_table, expected_table = (
        _sort_rows(table if isinstance(table, pa.Table) else table.toArrow())
        for table in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names, (
        actual_table.column_names,
        expected_table.column_names,
    )
    assert actual_table.schema.types == expected_table.schema.types, (
        actual_table.schema.types,
        expected_table.schema.types,
    )
    assert actual_table.num_rows == expected_table.num_rows, (
        actual_table.num_rows,
        expected_table.num_rows,
    )
    for name in actual_table.column_names:
        left, right = actual_table[name], expected_table[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), TOLERANCE, TOLERANCE, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            pair = [
                table.slice(first_mismatch, 1).to_pylist()[0]
                for table in (actual_table, expected_table)
            ]
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first:\n{pair[0]}\n{pair[1]}"
            )
