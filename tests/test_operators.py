"""Tests for the generic operators against hand-computed values and brute-force implementations."""

import random
from datetime import date

import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    last,
    lit,
    repeat,
    row_number,
    when,
)

from panelkit.operators import joins, ordering, reshape, snapshots, windows
from panelkit.operators.execution import is_clustered
from panelkit.operators.presence import count_distinct_days
from tests.builders import table, collect_sorted
from tests.compare import assert_same_rows


def series(spark, values):
    return table(
        spark,
        "key string, time int, x double",
        [("a", *row) for row in enumerate(values)],
    )


def collect_in_time_order(df, column):
    return [value for _, value in collect_sorted(df, "time", column)]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [(False, [None, None, None, -100, None]), (True, [None, 0, 10, -100, None])],
)
def test_growth_with_and_without_forward_fill(spark, fill, expected):
    levels = [100, None, 110, 0, 5]
    growth_df = windows.with_growth(
        series(spark, levels), ["key"], "time", {"pct": ("x", 1)}, fill
    )
    assert collect_in_time_order(growth_df, "pct") == pytest.approx(expected)
    assert collect_in_time_order(growth_df, "x") == levels


def test_change_events_ignore_transitions_to_and_from_null(spark):
    events = windows.filter_change_events(
        series(spark, [1, 1, 2, None, 3, 2]), ["key"], "time", "x"
    )
    assert collect_sorted(events, "time", "previous", "delta") == [
        (2, 1, 1),
        (5, 3, -1),
    ]


def test_rolling_stddev_skips_nulls(spark):
    stddev_df = windows.is_run_start(
        series(spark, [1, None, 3, 3, 3]), ["key"], "time", "x", 2, "std"
    )
    assert collect_in_time_order(stddev_df, "std") == pytest.approx(
        [None, 2**0.5, 0, 0]
    )


def test_dense_histories_pad_missing_periods_with_null(spark):
    df = series(spark, [None, 1, None, None, 4]).dropna()
    histories = windows.build_dense_histories(df, ["key"], col("time"), "x")
    assert collect_sorted(histories) == [("a", 1, 2, [1, None, None, 4])]


def test_extract_without_value_columns_is_rejected(spark):
    with pytest.raises(ValueError, match="no value column"):
        reshape.parse_period_columns(
            table(spark, "x_2020k5 string, x_2020 string", []),
            reshape.QUARTERLY_PATTERN,
        )


def test_unpivot_preserves_missing_values_for_any_column_type_and_name(spark):
    wide_df = table(
        spark, "id int, `a.b_2021` double, `a.b_2020` string", [(1, 2.5, "..")]
    )
    columns = reshape.parse_period_columns(wide_df, reshape.ANNUAL_PATTERN)
    long_df = reshape.unpack_numbers(
        reshape.pack_cells(wide_df, ["id"], columns), columns
    )
    assert collect_sorted(long_df, "series", "year", "value") == [
        ("a.b", 2020, None),
        ("a.b", 2021, 2.5),
    ]


def test_upsampling_keeps_null_values_and_drops_null_years(spark):
    quarters = reshape.upsample_to_quarters(
        table(spark, "year int, x double", [(2020, None), (None, 5)])
    )
    assert collect_sorted(quarters, "quarter", "x") == [
        (f"2020Q{q}", None) for q in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize(("most_rows", "most_hot_keys"), [(1000, 10), (5, 10), (5, 1)])
def test_latest_cells_are_independent_of_deduplication_strategy(
    spark, monkeypatch, most_rows, most_hot_keys
):
    monkeypatch.setattr(snapshots, "MAX_ROWS_PER_VERSION", most_rows)
    monkeypatch.setattr(snapshots, "MAX_HOT_KEYS", most_hot_keys)
    rows = [
        *[("hot", "2", [str(0.1 + n % 17), "..", str(-n)]) for n in range(200)],
        *[("hot", "1", ["-1", "-1", "-999"])] * 50,
        ("cold", "1", ["3", "4", None]),
        ("cold", "1", ["5", "2", None]),
    ]
    packed_df = table(
        spark, "key string, snapshot_tag string, cells array<string>", rows
    )
    assert collect_sorted(snapshots.get_latest_cells(packed_df, ["key"])) == [
        ("cold", "1", [3, 2, None]),
        ("hot", "2", [0.1, None, -199]),
    ]


def test_require_unique_rejects_duplicate_join_keys(spark):
    with pytest.raises(Exception, match="key a occurs more than once"):
        joins.require_unique(series(spark, [1, 2]), "key").collect()


def test_as_of_join_never_matches_future_values(spark):
    days = [date(2020, 1, day) for day in (1, 2, 9, 10)] + [date(2090, 1, 1), None]
    history_df = table(
        spark,
        "name string, day date, base double",
        [("s", days[1], 1), ("s", days[3], 2)],
    )
    joined_df = joins.join_as_of(
        table(spark, "day date", zip(days)), history_df, "name", "day", "base"
    )
    assert collect_sorted(joined_df) == list(zip(days[1:5], [1, 1, 2, 2]))


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame where one hot key holds half the rows, with many ties on ``time``."""
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 100)
    rng = random.Random(1)
    rows = [
        (
            0 if n % 2 else rng.randrange(1, 40),
            rng.randrange(30),
            n,
            n if n % 97 == 0 else None,
        )
        for n in range(2000)
    ]
    return table(spark, "key int, time int, id int, rare int", rows)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup = table(
        spark,
        "key int, name string",
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
    )
    assert_same_rows(
        joins.salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salting_bounds_rows_per_salted_key(skewed):
    salted_df, _ = joins.salt_hot_keys(
        skewed, skewed, joins.find_hot_keys(skewed, ["key"]), "share"
    )
    assert (
        salted_df.groupBy("key", "share").count().agg(F.max("count")).first()[0] < 150
    )


def test_fits_broadcast_checks_data_size(spark):
    large_rows_df = spark.range(20).select(repeat(lit("x"), 2**20))
    assert joins.fits_broadcast(large_rows_df.limit(2))
    assert not joins.fits_broadcast(large_rows_df)


def test_row_numbers_across_range_partitions_match_window_function(skewed):
    order = [desc("time"), "id"]
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "place": row_number().over(window.orderBy(*order)).cast("bigint"),
            "size": count("*").over(window),
        }
    )
    assert_same_rows(
        ordering.number_rows(skewed, ["key"], order, "place", "size"), expected
    )


def test_previous_values_across_range_partitions_match_window_function(skewed):
    exprs = {
        "last_id": col("id"),
        "last_rare": col("rare"),
        "start": when(col("time") == 0, 1),
    }
    window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumns(
        {name: last(expr, True).over(window) for name, expr in exprs.items()}
    )
    assert_same_rows(
        ordering.with_previous(skewed, ["key"], ["time", "id"], exprs), expected
    )


def test_is_clustered_is_false_only_for_interleaved_or_small_scans(spark):
    df = spark.range(400, numPartitions=4).selectExpr(
        "id div 80 AS grouped", "id % 5 AS interleaved"
    )
    assert is_clustered(df, "grouped")
    assert not is_clustered(df, "interleaved")
    assert not is_clustered(df.coalesce(1).filter("grouped = 0"), "grouped")


def test_count_distinct_days_before_and_after_unix_epoch(spark):
    day = date_from_unix_date(F.expr("int(id * 7 % 301) - 150"))
    df = spark.range(900).select(
        (col("id") % 2).alias("key"), when(col("id") > 5, day).alias("day")
    )
    expected = df.groupBy("key").agg(count_distinct("day").alias("days"))
    assert_same_rows(count_distinct_days(df, ["key"], "day"), expected)


@pytest.mark.parametrize("other", [[1.0], [1.0, 2.1], [1.0, None], [1.0, float("nan")]])
def test_assert_same_rows_detects_differences(spark, other):
    with pytest.raises(AssertionError):
        assert_same_rows(series(spark, [1.0, 2.0]), series(spark, other))
