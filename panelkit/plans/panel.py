"""The quarterly panel and the mart: house prices, consumer prices and rates joined by quarter.

The panel computes growth after forward-filling null levels. The mart keeps those measures, with the
suffix ``_part2``, alongside growth computed without filling, so that the two can be reconciled.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from panelkit.concurrency import run_concurrently
from panelkit.functions.columns import quote_identifier
from panelkit.functions.measures import deflate
from panelkit.operators.joins import join_by_quarter, require_unique
from panelkit.operators.snapshots import filter_as_of
from panelkit.operators.windows import with_growth
from panelkit.plans import consumer_prices, rates
from panelkit.plans.house_prices import (
    INDEX_GROWTH,
    SEGMENT_KEY,
    SEGMENT_QUARTER_KEY,
    index_levels,
)
from panelkit.sources.tables import DATASETS, has_dataset, read_dataset

_FILLED_GROWTH = {
    "hpi_index_qoq_pct": ("hpi_index", 1),
    "hpi_index_yoy_pct": ("hpi_index", 4),
    "hpi_sa_index_qoq_pct": ("hpi_sa_index", 1),
    "hpi_sa_index_yoy_pct": ("hpi_sa_index", 4),
    "cpi_yoy_pct": ("cpi_index", 4),
}
_REAL_LEVELS = {"real_hpi_proxy": "hpi_index", "real_hpi_sa_proxy": "hpi_sa_index"}
_REAL_GROWTH = {"real_hpi_proxy_yoy_pct": ("real_hpi_proxy", 4)}

_PANEL_MEASURES = [*_FILLED_GROWTH, *_REAL_LEVELS]
_PANEL_MEASURE_ALIASES = {name: f"{name}_part2" for name in _PANEL_MEASURES}
_STRICT_MEASURES = [*INDEX_GROWTH, *_REAL_LEVELS, *_REAL_GROWTH]


def _double_columns_ddl(names: Collection[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


DEFLATOR_SCHEMA = "cpi_index double, cpi_method string"
PANEL_SCHEMA = f"""region_code string, boligtype_code int, quarter string, hpi_index double,
    hpi_sa_index double, quarter_start date, {DEFLATOR_SCHEMA}, {rates.CONTEXT_SCHEMA},
    {_double_columns_ddl(_PANEL_MEASURES)}"""
MART_SCHEMA = f"""region_code string, boligtype_code int, quarter string, quarter_start date,
    hpi_index double, hpi_sa_index double, {DEFLATOR_SCHEMA}, {rates.CONTEXT_SCHEMA},
    {_double_columns_ddl(_PANEL_MEASURE_ALIASES.values())}, {_double_columns_ddl(_STRICT_MEASURES)}"""


def _real_levels() -> dict[str, Column]:
    return {name: deflate(level, "cpi_index") for name, level in _REAL_LEVELS.items()}


def _reorder_columns(
    df: DataFrame, leading: list[str], trailing: list[str]
) -> DataFrame:
    remaining = [
        quote_identifier(name) for name in df.columns if name not in leading + trailing
    ]
    return df.select(*leading, *remaining, *trailing)


def join_quarterly_context(
    levels: DataFrame, deflator: DataFrame | None, context: DataFrame | None
) -> DataFrame:
    """Join the deflator and rate context to the index levels by quarter; a None input gives null columns.

    The plan fails at execution time if the deflator contains duplicate quarters.
    """
    validated_deflator = (
        None if deflator is None else require_unique(deflator, "quarter")
    )
    levels_with_cpi = join_by_quarter(levels, validated_deflator, DEFLATOR_SCHEMA)
    return join_by_quarter(levels_with_cpi, context, rates.CONTEXT_SCHEMA)


def build_panel(joined: DataFrame) -> DataFrame:
    """Build the panel from the joined levels, adding growth on forward-filled levels and deflated prices."""
    growth = with_growth(
        joined, SEGMENT_KEY, "quarter", _FILLED_GROWTH, fill_forward=True
    )
    leading = [*SEGMENT_KEY, "quarter", "hpi_index", "hpi_sa_index"]
    return _reorder_columns(
        growth.withColumns(_real_levels()), leading, _PANEL_MEASURES
    )


def with_strict_measures(joined: DataFrame) -> DataFrame:
    """Add the mart's measures: deflated prices, and growth computed without filling nulls."""
    deflated = joined.withColumns(_real_levels())
    return with_growth(
        deflated, SEGMENT_KEY, "quarter", {**INDEX_GROWTH, **_REAL_GROWTH}
    )


def build_mart(panel: DataFrame) -> DataFrame:
    """Build the mart by suffixing the panel's measures with ``_part2`` and adding the strict measures."""
    mart = with_strict_measures(panel.withColumnsRenamed(_PANEL_MEASURE_ALIASES))
    return _reorder_columns(mart, SEGMENT_QUARTER_KEY, _STRICT_MEASURES)


def _build_dominant_context(feed: DataFrame) -> DataFrame:
    facts = rates.build_rate_facts(feed)
    return rates.rate_context(facts, rates.choose_benchmark(facts))


def read_aligned(
    spark: SparkSession,
    data_dir: str,
    datasets: Collection[str] = DATASETS,
    tag: str | None = None,
) -> DataFrame:
    """Read the raw tables as of ``tag`` and combine them with :func:`join_quarterly_context`.

    Only ``datasets`` are read. If the rates table is missing, the rate columns are null.
    """
    builders = {
        "hpi": index_levels,
        "cpi": consumer_prices.deflator,
        "policy_rate": _build_dominant_context,
    }

    def build(dataset: str) -> DataFrame | None:
        if (
            dataset not in datasets
            or dataset == "policy_rate"
            and not has_dataset(spark, data_dir, dataset)
        ):
            return None
        return builders[dataset](
            filter_as_of(read_dataset(spark, data_dir, dataset), tag)
        )

    return join_quarterly_context(
        *run_concurrently(spark, *[partial(build, dataset) for dataset in builders])
    )


def read_measures(
    spark: SparkSession, data_dir: str, *extra_datasets: str
) -> DataFrame:
    """Compute the mart's levels and strict measures for reports that do not materialize the mart.

    ``extra_datasets`` lists the datasets to read in addition to house prices.
    """
    return with_strict_measures(read_aligned(spark, data_dir, ("hpi", *extra_datasets)))


def read_mart(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """Build the full mart as a single query plan over the raw tables as of ``tag``."""
    return build_mart(build_panel(read_aligned(spark, data_dir, tag=tag)))
