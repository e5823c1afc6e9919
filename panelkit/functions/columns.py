"""Helpers for column references and literals."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: Any, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, which keeps the query plan small for large values."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )
