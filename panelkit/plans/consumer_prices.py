"""Consumer price index (CPI) tables: annual facts, the quarterly deflator and inflation from monthly data.

An item is a (consumption group, month code) pair. Each raw row contains all years for one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lit, struct

from panelkit.functions.measures import percent_change
from panelkit.functions.periods import period_kind, quarter_number_label
from panelkit.operators import reshape
from panelkit.operators.reshape import ANNUAL_PATTERN, PeriodColumn
from panelkit.operators.snapshots import TAG, get_latest_cells, get_latest_values
from panelkit.operators.windows import calendar_lag
from panelkit.sources.tables import read_dataset

ITEM_KEY = ["group_code", "maaned_code"]
REPEATED_METHOD = "annual_value_repeated_each_quarter"

_FACT_ID_COLUMNS = ["dataset", TAG, *ITEM_KEY, "maaned_label"]
_MONTH_CODES = [f"{month:02}" for month in range(1, 13)]


def pack_items(extract: DataFrame) -> tuple[DataFrame, list[PeriodColumn]]:
    """Return the packed extract, keyed by the null-safe ``item`` struct, and its period columns."""
    period_columns = reshape.parse_period_columns(extract, ANNUAL_PATTERN)
    item_key = struct(*reshape.text_columns(extract, ITEM_KEY)).alias("item")
    return reshape.pack_cells(extract, [item_key, TAG], period_columns), period_columns


def build_annual_facts(extract: DataFrame) -> DataFrame:
    """Unpivot to one fact per raw row, series and year, keeping all snapshots and missing values."""
    period_columns = reshape.parse_period_columns(extract, ANNUAL_PATTERN)
    packed = reshape.pack_cells(
        extract, reshape.text_columns(extract, [TAG, *ITEM_KEY]), period_columns
    ).withColumns(
        {
            "dataset": lit("cpi"),
            "maaned_label": lit(None).cast("string"),
            "period_kind": period_kind("maaned_code"),
        }
    )
    cells = reshape.unpack_numbers(packed, period_columns)
    return cells.select(
        *_FACT_ID_COLUMNS, "period_kind", "series", "year", "time_period", "value"
    )


def build_quarterly_facts(annual_facts: DataFrame) -> DataFrame:
    """Upsample annual facts by repeating each value for all four quarters of its year."""
    method = lit(REPEATED_METHOD).alias("method")
    quarterly = reshape.upsample_to_quarters(annual_facts)
    return quarterly.select(
        *_FACT_ID_COLUMNS, "series", "year", "quarter", "quarter_start", "value", method
    )


def get_current_prices(extract: DataFrame) -> DataFrame:
    """Return ``value`` per item, series and year from each item's latest snapshot, including nulls."""
    packed, period_columns = pack_items(extract)
    cells = reshape.unpack_cells(get_latest_cells(packed, ["item"]), period_columns)
    return cells.select("item.*", "series", "year", "value")


def aggregate_to_deflator(prices: DataFrame) -> DataFrame:
    """Average current prices by year and repeat the mean for each quarter."""
    annual_means = prices.groupBy("year").agg(
        avg("value").alias("cpi_index"), count("value").alias("value_count")
    )
    method = lit(REPEATED_METHOD).alias("cpi_method")
    quarterly = reshape.upsample_to_quarters(annual_means)
    return quarterly.select(
        "quarter", "quarter_start", "cpi_index", method, "value_count"
    )


def deflator(extract: DataFrame) -> DataFrame:
    """Build the quarterly deflator from a raw extract."""
    return aggregate_to_deflator(get_current_prices(extract))


def build_deflator_from_facts(annual_facts: DataFrame) -> DataFrame:
    """Build the quarterly deflator from the annual fact table."""
    return aggregate_to_deflator(
        get_latest_values(annual_facts, [*ITEM_KEY, "series", "year"], "value")
    )


def resample_to_quarters(extract: DataFrame) -> DataFrame:
    """Resample monthly CPI values to quarterly means and compute year-over-year inflation."""
    monthly = extract.filter(
        isnotnull("group_code") & col("maaned_code").isin(_MONTH_CODES)
    )
    packed, period_columns = pack_items(monthly)
    # Each group has at most twelve packed rows. Repartition now to avoid two shuffles after unpivoting.
    partitioned = (
        get_latest_cells(packed, ["item"])
        .select("item.*", reshape.CELLS)
        .repartition("group_code")
    )
    quarter_number = expr("int(year * 4 + (int(maaned_code) - 1) div 3)").alias(
        "number"
    )
    keys = ["group_code", "series"]
    quarterly = (
        reshape.unpack_cells(partitioned, period_columns)
        .filter("value IS NOT NULL")
        .groupBy(*keys, quarter_number)
        .agg(count("*").cast("int").alias("months"), avg("value").alias("cpi_index"))
    )
    return quarterly.select(
        *keys,
        quarter_number_label("number").alias("quarter"),
        "months",
        "cpi_index",
        percent_change("cpi_index", calendar_lag("cpi_index", keys, "number", 4)).alias(
            "cpi_yoy_pct"
        ),
    )


def cpi_annual_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide CPI extracts and unpivot them to one fact per series and year."""
    return build_annual_facts(read_dataset(spark, data_dir, "cpi"))


def quarterly_deflator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all current CPI values into one deflator per quarter."""
    return deflator(read_dataset(spark, data_dir, "cpi"))


def cpi_months_to_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly CPI and inflation per group and series from monthly values."""
    return resample_to_quarters(read_dataset(spark, data_dir, "cpi"))
