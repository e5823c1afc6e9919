"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from panelkit.plans import (
    cube_catalog,
    downloads,
    house_prices,
    panel,
    questions,
    rates,
    segments,
)
from panelkit.sources.tables import read_dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        house_prices.hpi_growth,
        questions.rolling_volatility,
        segments.growth_mismatch_rows,
        segments.growth_regime_spells,
        segments.price_drawdowns,
        segments.segment_growth_extremes,
    ],
    ids=lambda job: job.__name__,
)
def test_segment_jobs_use_one_shuffle_and_no_python_udfs(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert count(plan, "Exchange") == 1
    assert "Python" not in plan


def test_mart_does_not_reshuffle_hpi_levels(spark, sample_dir, plan_of):
    plan = plan_of(panel.read_mart(spark, sample_dir))
    assert plan.count("hashpartitioning(region_code") == 1
    assert count(plan, "BroadcastHashJoin") == 2
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|SortMergeJoin|Python", plan
    )


def test_tag_filter_is_pushed_down_to_all_three_scans(spark, sample_dir, plan_of):
    plan = plan_of(panel.read_mart(spark, sample_dir, tag="20250601_0000"))
    assert plan.count("LessThanOrEqual(snapshot_tag,20250601_0000)") == 3


def test_rate_context_pushes_down_series_filter_and_prunes_label_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(rates.dominant_rate_context(spark, sample_dir))
    assert re.search(r"PushedFilters: .*In\(instrument_type_code", plan)
    assert "_label" not in plan


def test_rates_are_partially_aggregated_before_first_shuffle(
    spark, sample_dir, plan_of
):
    plan_details = plan_of(rates.rate_change_events(spark, sample_dir)).partition(
        "\n(1) "
    )[2]
    assert plan_details.index("partial_max") < plan_details.index("Exchange")


def test_unadjusted_levels_prune_seasonally_adjusted_columns(
    spark, sample_dir, plan_of
):
    assert "sesjust" not in plan_of(
        house_prices.get_unadjusted_levels(read_dataset(spark, sample_dir, "hpi"))
    )


def test_documents_and_downloads_are_parsed_once_without_hash_partitioning(
    spark, sample_dir, plan_of
):
    members_plan = plan_of(cube_catalog.cube_total_members(spark, sample_dir))
    cells_plan = plan_of(
        downloads.unpivot_wide_cells(downloads.read_downloads(spark, sample_dir))
    )
    assert members_plan.count("parseJson") == 1
    assert cells_plan.count("array_remove") == 1
    assert "hashpartitioning" not in members_plan + cells_plan
