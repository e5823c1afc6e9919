"""Boundary tests for reports, using small inputs with hand-calculated expected results."""

from datetime import date

from pytest import approx

from panelkit.plans import (
    archive,
    consumer_prices,
    downloads,
    house_prices,
    panel,
    questions,
)
from panelkit.plans import rate_effects, rates, segments
from panelkit.sources.tables import create_literal_table
from tests.builders import (
    LATE,
    MIDDLE,
    OLD,
    download_row,
    hpi_row,
    cpi_row,
    rate_row,
    collect_sorted,
)


def test_rate_cycle_continues_across_null_rate(spark, tables_of):
    levels = ["1", "2", "..", "5", "5.5", "5.5", "4"]
    feed = [
        rate_row("A", f"2020-01-0{day}", rate) for day, rate in enumerate(levels, 1)
    ]
    actual = rates.rate_cycles(
        spark, tables_of(rate_feed=[*feed, rate_row("FLAT", "2020-01-01", "1")])
    )
    assert collect_sorted(actual.drop("series_id")) == [
        (1, "tightening", date(2020, 1, 2), date(2020, 1, 5), 2, 1, 5.5, 1.5),
        (2, "easing", date(2020, 1, 7), date(2020, 1, 7), 1, 5.5, 4, -1.5),
    ]


def test_drawdown_ties_use_first_trough_and_latest_preceding_peak(spark, tables_of):
    histories = {
        "tied": [100, 100, 50, 100, 50],
        "open": [100, 0, 75, 99],
        "rising": [1, 1, 2],
    }
    data_dir = tables_of(
        hpi_wide=[
            hpi_row(name, "00", OLD, levels) for name, levels in histories.items()
        ]
    )
    assert collect_sorted(segments.price_drawdowns(spark, data_dir)) == [
        ("open", 0, "2014Q1", 100, "2014Q3", 75, -25, None),
        ("tied", 0, "2014Q2", 100, "2014Q3", 50, -50, "2014Q4"),
    ]


def test_zero_counts_as_growth_and_null_ends_regime_spell(spark, tables_of):
    levels = [100, 100, 100, 100, 100, 150, None, 125, 50]
    data_dir = tables_of(hpi_wide=[hpi_row("0", "00", OLD, levels, [1] * 9)])
    actual = segments.growth_regime_spells(spark, data_dir)
    assert collect_sorted(actual.drop(*house_prices.SEGMENT_KEY)) == [
        ("2015Q1", "2015Q2", "growth", 2, 25, 0, 50),
        ("2015Q4", "2015Q4", "growth", 1, 25, 25, 25),
        ("2016Q1", "2016Q1", "decline", 1, -50, -50, -50),
    ]


def test_event_window_spans_four_quarters_before_and_eight_after_each_rate_move(
    spark, tables_of
):
    # Growth starts in 2014Q2, five quarters before the rate moves, and ends nine quarters after them.
    data_dir = tables_of(
        hpi_wide=[
            hpi_row("flat", "00", OLD, [1] * 16),
            hpi_row("falls", "00", OLD, [2] * 14 + [1, 1]),
        ],
        rate_feed=[rate_row("A", f"2015-07-0{day}", str(day)) for day in (1, 2, 3)],
    )
    zero_growth_rows = [("rise", offset, 0, 4, 2, 0, 0) for offset in range(-4, 8)]
    actual = collect_sorted(rate_effects.growth_around_rate_moves(spark, data_dir))
    assert actual == [*zero_growth_rows, ("rise", 8, 0, 4, 2, -25, 0.5)]


def test_lagged_correlation_pairs_rates_with_later_growth(spark, tables_of):
    closing_rates = {"2014-10-01": "3", "2015-01-01": "2", "2015-04-01": "2"}
    data_dir = tables_of(
        hpi_wide=[hpi_row("0", "00", OLD, [100] * 4 + [100, 150, 200])],
        rate_feed=[
            rate_row("A", *observation) for observation in closing_rates.items()
        ],
    )
    actual = collect_sorted(
        rate_effects.lagged_rate_correlation(spark, data_dir).drop("series_id")
    )
    assert actual == [
        (0, 2, None),
        (1, 3, approx(-(0.75**0.5))),
        (2, 2, approx(-1)),
        (3, 1, None),
    ]


def test_coincidence_share_rounds_half_up(spark):
    # One price fall in 32 rate rises is 3.125%. The first row has no rate change; the last has null growth.
    growth = [-1.0, -1.0, *[0.0] * 31, None]
    rows = [
        {"region_code": "0", "boligtype_code": 0}
        | {"quarter": f"{1990 + n}Q1", "quarter_start": date(1990 + n, 1, 1)}
        | {"policy_rate_end": n, "hpi_qoq_pct": pct}
        for n, pct in enumerate(growth)
    ]
    assert collect_sorted(
        questions.coincidence(create_literal_table(spark, rows, panel.MART_SCHEMA))
    ) == [(32, 32, 1, 3.13)]


def test_quarterly_cpi_averages_available_months_and_inflation_requires_prior_year(
    spark, tables_of
):
    months = {"01": [100, 150, "..", 7], "03": [140], "04": [0, 5], "4": [9], "90": [9]}
    data_dir = tables_of(
        cpi_wide=[cpi_row("g", month, OLD, values) for month, values in months.items()]
    )
    assert collect_sorted(
        consumer_prices.cpi_months_to_quarters(spark, data_dir).drop(
            "group_code", "series"
        )
    ) == [
        ("2014Q1", 2, 120, None),
        ("2014Q2", 1, 0, None),
        ("2015Q1", 1, 150, 25),
        ("2015Q2", 1, 5, None),
        ("2017Q1", 1, 7, None),
    ]


def test_rebasing_accepts_partial_base_year_and_returns_null_if_missing(
    spark, tables_of
):
    data_dir = tables_of(
        hpi_wide=[
            hpi_row("half", "00", OLD, [None] * 3 + [50, 150, 250]),
            hpi_row("early", "00", OLD, [75]),
        ],
        cpi_wide=[cpi_row("g", "90", OLD, [25, 50])],
    )
    assert collect_sorted(
        segments.real_index_rebased(spark, data_dir).drop("boligtype_code")
    ) == [
        ("early", "2014Q1", 3, None, None),
        ("half", "2014Q4", 2, 25, 50),
        ("half", "2015Q1", 3, 75, 75),
        ("half", "2015Q2", 5, 125, 125),
    ]


def test_file_with_uppercase_extension_sets_snapshot_tag_but_is_not_selected(
    spark, tables_of
):
    file_names = {
        1: [f"hpi_{LATE}.CSV", f"cpi_{OLD}.csv"],
        2: [
            f"hpi_{OLD}.csv",
            f"hpi_{OLD}.parquet",
            f"cpi_{OLD}.csv",
            f"cpi_{LATE}.csv.part",
        ],
        3: ["notes.txt"],
    }
    listing = [
        {"workspace_id": n, "file_name": name, "size_bytes": 1}
        for n in file_names
        for name in file_names[n]
    ]
    assets = archive.resolve_raw_assets(spark, tables_of(raw_listing=listing))
    actual = assets.filter("dataset != 'policy_rate'")
    assert collect_sorted(
        actual, "workspace_id", "dataset", "snapshot_tag", "status"
    ) == [
        (1, "cpi", LATE, "missing"),
        (1, "hpi", LATE, "missing"),
        (2, "cpi", OLD, "csv"),
        (2, "hpi", OLD, "parquet"),
        (3, "cpi", None, "no_snapshot"),
        (3, "hpi", None, "no_snapshot"),
    ]


def test_download_profile_sorts_untrimmed_codes_but_parses_trimmed_dates(
    spark, tables_of
):
    # The invalid date and the truncated line are synthetic test data.
    responses = [
        download_row(
            1,
            "policy_rate",
            "date,Date\nx, 2020-05-01\nx,2020-02-30\nx,2020-01-02\nx,\ncut",
        ),
        download_row(2, "hpi", "Region;Tid\n01;2020K1\n1;\n;2019K4\n01;2020K1"),
        download_row(3, "policy_rate", "TIME_PERIOD,Region"),
    ]
    assert collect_sorted(
        downloads.profile_downloads(spark, tables_of(feed_downloads=responses))
    ) == [
        (
            1,
            4,
            "Date",
            " 2020-05-01",
            "2020-02-30",
            None,
            0.5,
            date(2020, 1, 2),
            date(2020, 5, 1),
        ),
        (2, 4, "Tid", "2019K4", "2020K1", 2, None, None, None),
        (3, 0, "TIME_PERIOD", None, None, 0, None, None, None),
    ]


def test_revisions_ignore_number_formatting_and_are_aggregated_by_observation_age(
    spark, tables_of
):
    data_dir = tables_of(
        hpi_wide=[
            hpi_row("a", "01", OLD, [100, 100, 100], year=2023),
            hpi_row("a", "1", MIDDLE, ["1e2", 150, "..", 7], year=2023),
            hpi_row("a", "1", MIDDLE, [101, 125], year=2023),
            hpi_row("b", "1", OLD, [None, 100], year=2023),
            hpi_row("b", "1", MIDDLE, [None, 50], year=2023),
        ]
    )
    revisions = house_prices.hpi_revisions(spark, data_dir)
    assert collect_sorted(revisions, "region_code", "quarter", "revision", "kind") == [
        ("a", "2023Q2", 25, "revised"),
        ("a", "2023Q3", None, "withdrawn"),
        ("a", "2023Q4", None, "published"),
        ("b", "2023Q2", -50, "revised"),
    ]
    assert collect_sorted(house_prices.hpi_revision_sizes(spark, data_dir)) == [
        ("boligindeks", 7, 2, 1, -12.5, 37.5)
    ]
