"""Helpers for reading raw input tables and creating small literal tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from panelkit.functions.columns import constant
from panelkit.sources import files

# Maps each dataset to the raw table that holds its snapshots.
RAW_TABLES = {"hpi": "hpi_wide", "cpi": "cpi_wide", "policy_rate": "rate_feed"}
DATASETS = tuple(RAW_TABLES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, either a single file or a directory, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read all raw snapshots of ``hpi``, ``cpi`` or ``policy_rate``."""
    return read_table(spark, data_dir, RAW_TABLES[dataset])


def has_dataset(spark: SparkSession, data_dir: str, dataset: str) -> bool:
    """Return whether the dataset's raw table exists in ``data_dir``."""
    return files.exists(spark, f"{data_dir}/{RAW_TABLES[dataset]}.parquet")


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame without a Python worker. Missing fields are null."""
    records = constant(list(rows), f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(inline(records))
    return df if rows else df.limit(0)
