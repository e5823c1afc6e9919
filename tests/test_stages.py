"""Tests for batch job behavior beyond the returned rows: persistence, logging and input validation."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col
from panelkit.operators.snapshots import filter_as_of, get_versions_as_of
from panelkit.plans import dashboard, downloads, house_prices, panel, rates
from panelkit.plans.download_mart import mart_from_downloads
from panelkit.plans.panel_sql import MART
from panelkit.plans.report import QUESTIONS, answer_all
from panelkit.sources.csv_files import read_typed_csv
from panelkit.sources.tables import create_literal_table, read_table
from panelkit.sources.workspace import Workspace
from tests.builders import (
    LATE,
    OLD,
    download_row,
    hpi_row,
    cpi_row,
    rate_row,
    table,
    collect_sorted,
)
from tests.compare import assert_same_rows


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def small_dir(tables_of):
    return tables_of(
        hpi_wide=[
            hpi_row("01", "00", OLD, [100, 110]),
            hpi_row("01", "00", LATE, [100, 120, -1, 9, 9]),
        ],
        cpi_wide=[cpi_row("all", "90", OLD, [50])],
        rate_feed=[
            rate_row("LONG", "2014-03-31", "1"),
            rate_row("LONG", "2014-04-01", "1.5"),
            *[rate_row("BUSY", "2014-01-02", "7")] * 5,
        ],
    )


def test_mart_matches_published_figures(spark, tables_of):
    data_dir = tables_of(
        hpi_wide=[hpi_row("0", "00", OLD, [18.8, 18.9, 18.5, 18.2, 17.8], year=1992)],
        cpi_wide=[cpi_row(None, "90", OLD, [63.4, 64.8], year=1992)],
    )
    rows = {row.quarter: row for row in panel.read_mart(spark, data_dir).collect()}
    assert rows["1992Q1"].real_hpi_proxy == pytest.approx(0.2965299684542587, abs=1e-12)
    assert rows["1992Q2"].hpi_qoq_pct == pytest.approx(0.5319148936170137, abs=1e-12)
    assert rows["1993Q1"].hpi_yoy_pct == pytest.approx(-5.319148936170215, abs=1e-12)
    assert rows["1993Q1"].cpi_yoy_pct_part2 == pytest.approx(
        2.208201892744488, abs=1e-12
    )
    assert rows["1993Q1"].real_hpi_proxy_yoy_pct == pytest.approx(
        -7.364722878907292, abs=1e-12
    )


def test_extra_series_adds_column_and_missing_series_is_null(spark):
    key_schema = "region_code string, boligtype_code string, snapshot_tag string"
    schema = f"{key_schema}, rent_2020k1 string, boligindeks_2020k1 string"
    extract_df = table(spark, schema, [("1", "01", OLD, "5", "7")])
    levels_df = house_prices.index_levels(extract_df)
    assert collect_sorted(levels_df, "hpi_index", "hpi_sa_index", "rent") == [
        (7, None, 5)
    ]
    assert_same_rows(
        house_prices.build_levels_from_facts(
            house_prices.build_index_facts(extract_df)
        ),
        levels_df,
    )


def test_rate_facts_require_time_and_value_but_not_descriptors(spark):
    schema = "time_period string, obs_value string, snapshot_tag string"
    feed = table(spark, schema, [("2020-01-02", "1", OLD)])
    assert collect_sorted(
        rates.build_rate_facts(feed), "series_id", "decimals", "date"
    ) == [(None, None, date(2020, 1, 2))]
    with pytest.raises(ValueError, match="obs_value"):
        rates.build_rate_facts(feed.drop("obs_value"))


def test_rate_context_counts_distinct_days_and_accepts_series_override(
    spark, small_dir
):
    columns = "series_id", "series_days", "quarter", "policy_change_events"
    assert collect_sorted(rates.dominant_rate_context(spark, small_dir), *columns) == [
        ("LONG.ON.PA.C", 2, "2014Q1", None),
        ("LONG.ON.PA.C", 2, "2014Q2", 1),
    ]
    override_df = rates.dominant_rate_context(spark, small_dir, "BUSY.ON.PA.C")
    assert collect_sorted(override_df, *columns) == [
        ("BUSY.ON.PA.C", 1, "2014Q1", None)
    ]


def test_version_history_supports_point_in_time_lookup(spark, odd_dir):
    expected = rates.get_current_observations(
        filter_as_of(rates.read_rate_facts(spark, odd_dir), LATE)
    )
    actual = get_versions_as_of(rates.rate_version_history(spark, odd_dir), LATE)
    assert_same_rows(actual.select(*expected.columns), expected)


def test_rerunning_report_overwrites_stored_results(spark, workspace):
    for growth_rates in ([1.0, 2.0], [3.0]):
        rows = [
            {"quarter": f"2020Q{n}", "hpi_qoq_pct": pct}
            for n, pct in enumerate(growth_rates, 1)
        ]
        answer_all(
            create_literal_table(spark, rows, panel.MART_SCHEMA), workspace.reports
        )
    assert collect_sorted(workspace.reports.read("top_qoq"), "rank", "hpi_qoq_pct") == [
        (1, 3)
    ]
    assert all(workspace.reports.has(question.name) for question in QUESTIONS)


def test_panel_join_rejects_duplicate_deflator_quarters(spark, small_dir):
    deflator = table(
        spark, f"quarter string, {panel.DEFLATOR_SCHEMA}", [("2014Q1", 1, "m")] * 2
    )
    with pytest.raises(Exception, match="2014Q1 occurs more than once"):
        panel.join_quarterly_context(
            house_prices.hpi_levels(spark, small_dir), deflator, None
        ).collect()


def test_decade_filter_is_applied_after_computing_growth(spark, tables_of):
    data_dir = tables_of(
        hpi_wide=[hpi_row("0", "00", OLD, [1, 1, 1, 100, 110], year=2009)]
    )
    growth_df = dashboard.yearly_growth(spark, data_dir, decades=(2010, 2020))
    assert collect_sorted(growth_df, "decade", "qoq_fraction_sum") == [
        (2010, pytest.approx(0.1))
    ]


def test_only_event_columns_are_null_when_events_table_is_missing(spark, small_dir):
    facts = rates.read_rate_facts(spark, small_dir)
    context = rates.build_context_from_tables(
        facts, None, rates.choose_benchmark(facts)
    )
    assert collect_sorted(context, "policy_rate_end", "policy_delta_sum") == [
        (1, None),
        (1.5, None),
    ]


def test_rerunning_acquire_ingests_only_new_downloads(spark, tables_of, tmp_path):
    # The truncated line and the line with too many fields are synthetic.
    responses = [
        download_row(1, "hpi", 'A;B\n01;"x;y"\n"cut\n1;2;3'),
        download_row(2, "cpi", "Busy", status=503),
        download_row(3, "cpi", "A\n7"),
    ]
    downloads_df = read_table(
        spark, tables_of(feed_downloads=responses), "feed_downloads"
    )
    archive = downloads.DownloadArchive(spark, str(tmp_path))
    archive.acquire(downloads_df.filter("download_id < 3"))
    archive.acquire(downloads_df)
    (tmp_path / "manifest" / "commit=1" / "_SUCCESS").unlink()
    assert archive.lines().count() == 1
    archive.acquire(downloads_df)

    assert collect_sorted(archive.lines()) == [
        (1, 1, ["A", "B"], ["01", "x;y"], "hpi", OLD),
        (3, 1, ["A"], ["7"], "cpi", OLD),
    ]
    assert collect_sorted(archive.quarantine()) == [
        (1, 2, '"cut', "open_quote"),
        (1, 3, "1;2;3", "field_count"),
    ]
    assert collect_sorted(archive.manifest(), "download_id", "warning") == [
        (1, None),
        (2, "no data with HTTP status 503"),
        (3, None),
    ]


def test_invalid_index_downloads_are_reported(spark, workspace, tables_of, caplog):
    responses = [
        download_row(1, "hpi", "Tid;Boligindeks\n2020K1;1"),
        download_row(2, "cpi", "X 2020\n1;2"),
    ]
    downloads.parse_wide_downloads(
        spark, tables_of(feed_downloads=responses), workspace.root
    )
    assert collect_sorted(
        workspace.reports.read("downloads_without_values"), "download_id"
    ) == [(1,)]
    assert collect_sorted(
        workspace.reports.read("bad_index_lines"), "download_id", "line"
    ) == [(2, "1;2")]
    assert any(
        r.levelname == "ERROR" and "without values: 1" in r.message
        for r in caplog.records
    )


def test_audit_log_append_is_idempotent(spark, workspace, odd_dir):
    entries = read_table(spark, odd_dir, "run_log")
    workspace.audit.append(entries.filter(col("entry_id") < 50))
    workspace.audit.append(entries)
    workspace.audit.append(entries)
    assert_same_rows(workspace.audit.read(), entries.distinct())
