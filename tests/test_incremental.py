"""Tests for merges, refreshes and streams with late, corrected, retracted or duplicate data and restarts."""

import math
import random
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelkit.plans import house_prices, merge, rates
from panelkit.plans.consumer_prices import REPEATED_METHOD
from panelkit.plans.panel_sql import MART
from panelkit.plans.refresh import IncrementalMart, refresh_mart_incremental
from panelkit.sources.tables import DATASETS, read_dataset, read_table
from panelkit.streaming.headlines import HeadlineTracker, stream_segment_headlines
from panelkit.streaming.health import HealthMonitor, stream_run_health
from panelkit.streaming.inbox import process_available, read_inbox
from panelkit.streaming.rates import (
    QuarterlyRateTracker,
    RateChangeTracker,
    stream_quarterly_rates,
    stream_rate_changes,
    stream_rate_ingest,
)
from tests.builders import (
    LATE,
    MIDDLE,
    NEWEST,
    OLD,
    hpi_row,
    audit_log_row,
    cpi_row,
    rate_row,
    table,
    collect_sorted,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def deliver(spark, tables_of):
    """Return a helper that appends raw rows to a job's inbox and runs the job from its checkpoint."""

    def append_and_run(job, table_name, rows):
        inbox = f"{job.root}/inbox"
        batch_df = read_table(spark, tables_of(**{table_name: rows}), table_name)
        if rows:
            batch_df.coalesce(1).write.mode("append").parquet(inbox)
        process_available(
            job, read_inbox(spark, inbox, batch_df.schema, files_per_batch=1)
        )

    return append_and_run


def stop_on_purpose(*_):
    raise OSError("stopped on purpose")


def corrupt_data_files(directory, keep):
    """Corrupt each data file whose contents fail the ``keep`` predicate and return the number corrupted."""
    to_corrupt = [
        path
        for path in Path(directory).rglob("part-*")
        if not keep(pq.ParquetFile(path).read())
    ]
    for path in to_corrupt:
        path.write_text("corrupted on purpose for the test")
    return len(to_corrupt)


def test_merge_combines_rows_with_same_tag_and_accepts_new_periods(spark, tmp_path):
    key_schema = "region_code string, boligtype_code string, snapshot_tag string"
    store = merge.ExtractStore.of_house_prices(spark, str(tmp_path))
    for extract_df in (
        table(spark, f"{key_schema}, x_2020k1 string", [("r", "1", LATE, "5")]),
        table(
            spark,
            f"{key_schema}, x_2020k1 string, x_2020k2 string",
            [("r", "01", LATE, "6", "7")],
        ),
        table(spark, f"{key_schema}, x_2020k1 string", [("r", "1", OLD, "1")]),
    ):
        store.merge(*house_prices.pack_segments(extract_df))
    assert collect_sorted(
        store.cells(store.table.read()), "quarter", "value", "snapshot_tag", "first_tag"
    ) == [
        ("2020Q1", 5, LATE, OLD),
        ("2020Q2", 7, LATE, OLD),
    ]


def test_merge_is_idempotent_and_quarantines_rows_with_invalid_keys(
    spark, tables_of, tmp_path
):
    feed = [
        rate_row("A", "2020-01-02", "1"),
        rate_row("A", "soon", "2"),
        rate_row(None, "2020-01-02", "3"),
    ]
    merge.merge_rate_snapshots(spark, tables_of(rate_feed=feed), str(tmp_path))
    rate_table = merge.RateStore(spark, str(tmp_path)).table
    assert [
        rate_table.changes([commit_id]).count()
        for commit_id in rate_table.commits.numbers()
    ] == [1, 0, 0, 0]
    quarantined_df = merge.Quarantine(spark, f"{tmp_path}/quarantine_rates").read()
    assert collect_sorted(quarantined_df, "raw.obs_value") == [("2",), ("3",)]


def test_refresh_writes_only_changes_and_recovers_from_failure(
    spark, tables_of, tmp_path, monkeypatch
):
    mart = IncrementalMart(spark, str(tmp_path))
    ingested = {"hpi_wide": [], "cpi_wide": [], "rate_feed": []}

    def refresh(**rows_by_table):
        for table_name, new_rows in rows_by_table.items():
            ingested[table_name] += new_rows
        data_dir = tables_of(**rows_by_table)
        commit_id = mart.refresh(
            *[read_dataset(spark, data_dir, dataset) for dataset in DATASETS]
        )
        assert_same_rows(mart.table.read(), run_sql(tables_of(**ingested), MART))
        return {
            region
            for (region,) in collect_sorted(
                mart.table.commits.read([commit_id]), "region_code"
            )
        }

    initial_rows = [
        hpi_row(region, "00", OLD, [100, 101, 102])
        for region in ("kept", "revised", "gone")
    ]
    refresh(hpi_wide=initial_rows, cpi_wide=[cpi_row("g", "90", OLD, [50])])

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(mart.table, "replace", stop_on_purpose)
        refresh(hpi_wide=[hpi_row("gone", "00", LATE)])
    revision = [hpi_row("revised", "00", LATE, [100, 105])]
    assert refresh(hpi_wide=revision) == {"revised", "gone"}
    assert refresh(hpi_wide=revision) == set()
    assert refresh(rate_feed=[rate_row("A", "2014-01-02", "1", NEWEST)]) == {
        "kept",
        "revised",
    }


def test_rate_and_cpi_updates_rewrite_only_affected_rows(spark, tables_of, tmp_path):
    mart = IncrementalMart(spark, str(tmp_path))
    ingested = {
        "hpi_wide": [
            hpi_row("full", "00", OLD, [100] * 24),
            hpi_row("yearly", "00", OLD, [9, None, None, None] * 9),
        ],
        "cpi_wide": [cpi_row("g", "90", OLD, [50, 51, "..", 53, 54, 55, 56, 57, 58])],
        "rate_feed": [rate_row("A", f"{year}-01-02", "1") for year in (2014, 2015)],
    }
    mart.refresh(
        *[read_dataset(spark, tables_of(**ingested), dataset) for dataset in DATASETS]
    )

    def refresh_and_get_changes(arg_name, table_name, rows):
        ingested[table_name] += rows
        commit_id = mart.refresh(
            **{arg_name: read_table(spark, tables_of(**{table_name: rows}), table_name)}
        )
        assert_same_rows(mart.table.read(), run_sql(tables_of(**ingested), MART))
        return collect_sorted(mart.table.changes([commit_id]), "region_code", "quarter")

    # 2016 is forward-filled from 2015, and growth uses a four-row lag (four years in the yearly segment).
    revised_cpi = cpi_row("g", "90", LATE, [50, 52, "..", 53, 54, 55, 56, 57, 58])
    assert refresh_and_get_changes("cpi", "cpi_wide", [revised_cpi]) == [
        *[
            ("full", f"{year}Q{quarter}")
            for year in (2015, 2016, 2017)
            for quarter in range(1, 5)
        ],
        *[("yearly", f"{year}Q1") for year in (2015, 2016, 2019, 2020)],
    ]
    # A rate-only refresh must not read the stored HPI or CPI tables.
    for store_name in ("current_hpi", "current_cpi"):
        corrupt_data_files(tmp_path / store_name, keep=lambda rows: False)
    assert refresh_and_get_changes(
        "feed", "rate_feed", [rate_row("A", "2015-04-01", "2")]
    ) == [("full", "2015Q2")]
    new_benchmark_rows = [rate_row("B", f"2018-07-0{day}", "5") for day in range(1, 5)]
    quarters = {
        quarter
        for _, quarter in refresh_and_get_changes(
            "feed", "rate_feed", new_benchmark_rows
        )
    }
    assert quarters == {"2014Q1", "2015Q1", "2015Q2", "2018Q3"}


def test_combined_hpi_and_cpi_update_rebuilds_each_segment_once(
    spark, tables_of, tmp_path, monkeypatch
):
    mart = IncrementalMart(spark, str(tmp_path))
    hpi_rows = [
        hpi_row(region, "00", OLD, [100, 101]) for region in ("kept", "revised")
    ]
    cpi_rows = [cpi_row("g", "90", OLD, [50]), cpi_row("g", "90", LATE, [52])]
    data_dir = tables_of(
        hpi_wide=[*hpi_rows, hpi_row("revised", "00", LATE, [105])], cpi_wide=cpi_rows
    )
    raw_dfs = [read_dataset(spark, data_dir, dataset) for dataset in DATASETS]
    mart.refresh(*[df.filter(df.snapshot_tag == OLD) for df in raw_dfs])
    rebuilt_regions = []
    original_cells = mart._index.cells

    def cells_spy(histories):
        rebuilt_regions.extend(collect_sorted(histories, "region_code"))
        return original_cells(histories)

    monkeypatch.setattr(mart._index, "cells", cells_spy)
    mart.refresh(*[df.filter(df.snapshot_tag == LATE) for df in raw_dfs])
    assert sorted(rebuilt_regions) == [("kept",), ("revised",)]
    assert_same_rows(mart.table.read(), run_sql(data_dir, MART))


def test_rerunning_refresh_in_same_workspace_reports_same_changes(
    spark, tables_of, tmp_path
):
    snapshots = [hpi_row("0", "00", OLD, [1, 2]), hpi_row("0", "00", NEWEST, [1, 3, 4])]
    data_dir = tables_of(hpi_wide=snapshots)
    for _ in range(2):
        actual = collect_sorted(
            refresh_mart_incremental(spark, data_dir, str(tmp_path)),
            "hpi_index",
            "index_change",
        )
        assert actual == [(1, "same"), (3, "revised"), (4, "new")]


def test_single_series_batch_reads_only_matching_buckets(spark, tmp_path):
    def make_facts(series_ids, day, rate):
        rows = [(series_id, date(2020, 1, day), rate, OLD) for series_id in series_ids]
        return table(
            spark, "series_id string, date date, rate double, snapshot_tag string", rows
        )

    all_series = [f"s{n}" for n in range(40)]
    change_tracker = RateChangeTracker(spark, f"{tmp_path}/changes")
    quarterly_tracker = QuarterlyRateTracker(spark, f"{tmp_path}/quarters")
    for job in (change_tracker, quarterly_tracker):
        job.apply(
            make_facts(all_series, 1, 1.0).union(make_facts(all_series, 3, 3.0)), 0
        )
        assert (
            corrupt_data_files(
                job.root, keep=lambda rows: "s7" in rows["series_id"].to_pylist()
            )
            == 6
        )
        job.apply(make_facts(["s7"], 2, 2.0), 1)
    events = collect_sorted(
        change_tracker.events.changes([1]), "series_id", "new_rate", "delta_rate"
    )
    assert events == [("s7", 2, 1), ("s7", 3, 1)]
    assert collect_sorted(
        quarterly_tracker.quarters.changes([1]), "series_id", "policy_obs_count"
    ) == [("s7", 3)]


def test_single_segment_batch_reads_only_matching_buckets(spark, tmp_path, deliver):
    job = HeadlineTracker(spark, str(tmp_path))
    deliver(job, "hpi_wide", [hpi_row(f"r{n}", "00", OLD, [1, 2]) for n in range(40)])
    for name in ("current_hpi", "headlines"):
        assert (
            corrupt_data_files(
                tmp_path / name,
                keep=lambda rows: "r7" in rows["region_code"].to_pylist(),
            )
            == 3
        )
    deliver(job, "hpi_wide", [hpi_row("r7", "00", OLD, [1, 5, 6])])
    assert collect_sorted(job.headlines.changes([1]), "region_code", "hpi_qoq_pct") == [
        ("r7", 200)
    ]


def test_refresh_propagates_new_cpi_year_with_missing_values(
    spark, tables_of, tmp_path
):
    data_dir = tables_of(
        hpi_wide=[hpi_row("0", "00", OLD, [100])],
        rate_feed=[
            rate_row("A", f"2014-{month:02}-02", "1") for month in (1, 4, 7, 10)
        ],
    )
    hpi_df, _, feed_df = (
        read_dataset(spark, data_dir, dataset) for dataset in DATASETS
    )
    cpi_df = table(spark, "snapshot_tag string, kpi_2013 string", [(OLD, "50")])
    mart = IncrementalMart(spark, str(tmp_path))
    mart.refresh(hpi_df, cpi_df, feed_df)
    mart.refresh(
        hpi_df.limit(0), cpi_df.selectExpr("*", "'..' AS kpi_2014"), feed_df.limit(0)
    )
    assert collect_sorted(mart.table.read(), "cpi_index", "cpi_method") == [
        (None, REPEATED_METHOD)
    ]


def test_late_and_corrected_rates_insert_update_and_delete_events(
    spark, tmp_path, deliver, monkeypatch
):
    job = RateChangeTracker(spark, str(tmp_path))

    def ingest_and_get_events(*observations):
        deliver(
            job,
            "rate_feed",
            [
                rate_row("A", f"2020-01-{d:02}", rate, tag)
                for d, rate, tag in observations
            ],
        )
        return [
            (day.day, delta)
            for day, delta in collect_sorted(
                job.events.read(), "change_date", "delta_rate"
            )
        ]

    initial_observations = (
        (1, "0", OLD),
        (2, "1", MIDDLE),
        (20, "3", OLD),
        (21, "4", OLD),
    )
    assert ingest_and_get_events(*initial_observations) == [(2, 1), (20, 2), (21, 1)]
    assert ingest_and_get_events((10, "3", OLD), (2, "9", OLD)) == [
        (2, 1),
        (10, 2),
        (21, 1),
    ]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.events, "replace", stop_on_purpose)
        ingest_and_get_events((2, "..", LATE))
    assert ingest_and_get_events() == [(21, 1)]


def test_events_match_full_recompute_after_each_random_batch(spark, tmp_path):
    rng = random.Random(4)
    schema = "series_id string, date date, rate double, snapshot_tag string"
    job = RateChangeTracker(spark, str(tmp_path))
    ingested = []
    for batch_id, batch_size in enumerate([150, 40, 8, 8]):
        keys = [
            (f"s{rng.randrange(12)}", date(2020, 1, rng.randint(1, 20)))
            for _ in range(batch_size)
        ]
        batch = [
            (*key, rng.choice([1.0, 2.0, None]), rng.choice([OLD, LATE]))
            for key in keys
        ]
        job.apply(table(spark, schema, batch), batch_id)

        ingested += batch
        by_precedence = sorted(
            ingested, key=lambda row: (row[3], -(row[2] or math.inf))
        )
        current_rates = sorted(
            {(series, day): rate for series, day, rate, _ in by_precedence}.items()
        )
        assert collect_sorted(job.events.read()) == [
            (series, day, old_rate, new_rate, new_rate - old_rate)
            for ((prev_series, _), old_rate), ((series, day), new_rate) in pairwise(
                current_rates
            )
            if series == prev_series
            and None not in (old_rate, new_rate)
            and old_rate != new_rate
        ]


def test_superseded_rate_is_excluded_from_quarterly_aggregates(
    spark, tmp_path, deliver
):
    job = QuarterlyRateTracker(spark, str(tmp_path))
    rates_by_date = {"2020-01-02": "99", "2020-03-31": "2", "2020-04-01": "3"}
    deliver(
        job,
        "rate_feed",
        [rate_row("A", *observation) for observation in rates_by_date.items()],
    )
    deliver(job, "rate_feed", [rate_row("A", "2020-01-02", "1", LATE)])
    assert collect_sorted(job.quarters.read().drop("series_id")) == [
        ("2020Q1", 1.5, 2, 1, 2, 2),
        ("2020Q2", 3, 3, 3, 3, 1),
    ]
    assert collect_sorted(job.quarters.changes([1]), "quarter") == [("2020Q1",)]


def test_headline_can_revert_to_earlier_quarter_or_be_deleted(spark, tmp_path, deliver):
    job = HeadlineTracker(spark, str(tmp_path))
    deliver(
        job, "hpi_wide", [hpi_row(region, "00", MIDDLE, [1, 2, 3]) for region in "abc"]
    )
    revisions = [hpi_row("a", "00", LATE, [1, 4]), hpi_row("b", "00", LATE)]
    deliver(job, "hpi_wide", [*revisions, hpi_row("c", "00", OLD, [9] * 9)])
    assert collect_sorted(
        job.headlines.read(), "region_code", "snapshot_tag", "quarter", "hpi_qoq_pct"
    ) == [
        ("a", LATE, "2014Q2", 300),
        ("c", MIDDLE, "2014Q3", 50),
    ]


def test_health_monitor_deduplicates_across_batches_and_retries(
    spark, tmp_path, deliver, monkeypatch
):
    job = HealthMonitor(spark, str(tmp_path))
    first_entry = audit_log_row(1, "t", 0, warnings=["slow"])
    late_entry = audit_log_row(2, "t", -60 * 24 * 60)
    deliver(job, "run_log", [first_entry])

    original_upsert = job.days.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            job.days, "upsert", lambda *args: stop_on_purpose(original_upsert(*args))
        )
        deliver(job, "run_log", [first_entry, late_entry])
    deliver(job, "run_log", [late_entry, audit_log_row(3, "t", 1)])
    assert collect_sorted(job.days.read(), "log_date", "entries", "warned_entries") == [
        (date(2024, 1, 31), 1, 0),
        (date(2024, 3, 31), 2, 1),
    ]
    assert (
        "RocksDB"
        in (tmp_path / "checkpoints" / "daily_health" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_backfill_runs_in_multiple_batches_and_writes_facts_exactly_once(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        stream_rate_ingest(spark, odd_dir, str(tmp_path))
    root = tmp_path / "streams" / "rate_ingest"
    assert (
        len(
            list((root / "checkpoints" / "fact_policy_rate" / "commits").glob("[0-9]*"))
        )
        == 3
    )
    expected = rates.read_rate_facts(spark, odd_dir).filter(rates.HAS_KEY)
    assert_same_rows(spark.read.parquet(str(root / "fact_policy_rate")), expected)


FEED = [
    rate_row("A", f"2020-01-0{day}", rate)
    for day, rate in ((1, "1"), (2, "2"), (2, "2"), (3, "6"))
]
FETCHES = [("a", OLD), ("b", OLD), ("a", LATE), ("c", OLD)]
EXTRACTS = [
    hpi_row(region, "00", tag, [level]) for level, (region, tag) in enumerate(FETCHES)
]


@pytest.mark.parametrize(
    ("job", "name", "rows", "column", "expected"),
    [
        (stream_rate_ingest, "rate_feed", FEED, "row_count", [4]),
        (stream_rate_changes, "rate_feed", FEED, "delta_rate", [1, 4]),
        (stream_quarterly_rates, "rate_feed", FEED, "policy_rate_avg", [3]),
        (stream_segment_headlines, "hpi_wide", EXTRACTS, "hpi_index", [1, 2, 3]),
        (
            stream_run_health,
            "run_log",
            [audit_log_row(n, "t", 0) for n in (1, 2, 2, 3)],
            "entries",
            [3],
        ),
    ],
)
def test_stream_processes_new_rows_on_restart(
    spark, tables_of, tmp_path, job, name, rows, column, expected
):
    job(spark, tables_of(**{name: rows[:2]}), str(tmp_path))
    result_df = job(spark, tables_of(**{name: rows}), str(tmp_path))
    assert collect_sorted(result_df, column) == [(value,) for value in expected]
