"""Test sketches and models for error bounds, brute-force parity, held-out accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import expr, lit

from panelkit.models import (
    clusters,
    effects,
    inflation,
    outlook,
    regimes,
    seasonal,
    trend,
)
from panelkit.plans import consumer_prices, house_prices, profiling, rates
from panelkit.plans.consumer_prices_sql import CURRENT_PRICES
from panelkit.plans.house_prices import SEGMENT_KEY
from panelkit.plans.house_prices_sql import INDEX_GROWTH
from panelkit.plans.panel_sql import MART
from panelkit.plans.profiling_sql import EXACT_CARDINALITY, MEASURE_VALUES
from panelkit.sources.tables import read_dataset
from panelkit.sources.workspace import Workspace
from tests.builders import OLD, hpi_row, cpi_row, collect_sorted
from tests.compare import assert_same_rows, run_sql

KEY = [*SEGMENT_KEY, "quarter"]


def compute_exact_result(data_dir, sql) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def compute_exact_growth(data_dir) -> pd.DataFrame:
    return compute_exact_result(data_dir, INDEX_GROWTH).sort_values(KEY)


def get_sorted_keys(df, key_cols=KEY):
    return sorted(df[key_cols].itertuples(index=False, name=None))


def assert_rank_within(values, estimate, probability, relative_error):
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def test_approximate_quartiles_are_within_rank_error(spark, odd_dir):
    measures = compute_exact_result(odd_dir, MEASURE_VALUES).groupby("measure")["value"]
    rows = profiling.approx_value_sanity(spark, odd_dir).collect()
    assert {row.measure for row in rows} == set(measures.groups)
    for row in rows:
        values = measures.get_group(row.measure)
        assert_rank_within(values.dropna(), row.q1, 0.25, 0.001)
        assert_rank_within(values.dropna(), row.q3, 0.75, 0.001)
        assert (row.missing_count, row.min_value) == (values.isna().sum(), values.min())
        assert (
            row.outlier_count
            == ((values < row.fence_low) | (values > row.fence_high)).sum()
        )


def test_growth_bands_are_within_rank_error(spark):
    values = np.random.default_rng(1).standard_t(3, 50_000)
    growth = spark.createDataFrame(
        pd.DataFrame({"quarter": "2020Q1", "hpi_yoy_pct": values})
    )
    row = profiling.compute_growth_percentiles(growth.repartition(16)).first()
    assert (row.segments, row.falling_segments) == (len(values), (values < 0).sum())
    for estimate, probability in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
        assert_rank_within(values, estimate, probability, 0.01)


def test_growth_bands_cover_every_quarter_with_growth(spark, odd_dir):
    growth_by_quarter = (
        compute_exact_growth(odd_dir)
        .dropna(subset="hpi_yoy_pct")
        .groupby("quarter")
        .hpi_yoy_pct
    )
    rows = profiling.approx_growth_bands(spark, odd_dir).collect()
    assert {
        row.quarter: row.segments for row in rows
    } == growth_by_quarter.size().to_dict()
    for row in rows:
        assert row.p10 <= row.p50 <= row.p90
        assert_rank_within(growth_by_quarter.get_group(row.quarter), row.p50, 0.5, 0.01)


def test_distinct_counts_are_within_five_percent(spark, odd_dir, tables_of):
    expected = {
        period: (
            row_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )
        for period, row_count, *distinct_counts in compute_exact_result(
            odd_dir, EXACT_CARDINALITY
        ).itertuples(index=False)
    }
    actual = profiling.approx_feed_cardinality(spark, odd_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected
    assert collect_sorted(profiling.approx_feed_cardinality(spark, tables_of())) == [
        ("all", 0, 0, 0)
    ]


def test_hp_filter_trend_matches_dense_solution(spark, odd_dir):
    actual = trend.hpi_trend_gap(spark, odd_dir).toPandas().sort_values(KEY)
    observed = (
        compute_exact_growth(odd_dir)
        .query("hpi_index > 0")
        .groupby(SEGMENT_KEY)
        .filter(lambda group: len(group) >= 3)
    )
    assert get_sorted_keys(actual.dropna(), [*KEY, "hpi_index"]) == get_sorted_keys(
        observed, [*KEY, "hpi_index"]
    )
    assert actual.hpi_index.isna().any()
    for _, group in actual.groupby(SEGMENT_KEY):
        assert list(group.quarter) == list(
            pd.period_range(*group.quarter.iloc[[0, -1]], freq="Q").astype(str)
        )
        y = 100 * np.log(group.hpi_index.to_numpy())
        second_diff = np.diff(np.eye(len(y)), 2, axis=0)
        expected = np.linalg.solve(
            np.diag(~np.isnan(y)) + 1600 * second_diff.T @ second_diff, np.nan_to_num(y)
        )
        np.testing.assert_allclose(
            100 * np.log(group.trend_index), expected, rtol=0, atol=1e-6
        )
        np.testing.assert_allclose(group.gap_pct, y - expected, rtol=0, atol=1e-6)


def test_common_growth_matches_dense_fit_per_connected_component(spark, tables_of):
    rng = np.random.default_rng(2)
    spans = [(1995, 9), (1996, 12), (1998, 7), (2010, 6), (2011, 9), (2020, 2)]
    data_dir = tables_of(
        hpi_wide=[
            hpi_row(str(year), "00", OLD, rng.uniform(90, 110, num_quarters), year=year)
            for year, num_quarters in spans
        ]
    )
    observed = compute_exact_growth(data_dir).dropna(subset="hpi_qoq_pct")
    expected = {}
    for _, group in observed.groupby(observed.quarter.str[:3]):
        quarter_dummies, segment_dummies = (
            pd.get_dummies(group[name], dtype=float)
            for name in ("quarter", "region_code")
        )
        coefficients = np.linalg.lstsq(
            np.hstack([quarter_dummies, segment_dummies]), group.hpi_qoq_pct
        )[0]
        quarter_effects, segment_effects = np.split(
            coefficients, [quarter_dummies.shape[1]]
        )
        expected |= dict(
            zip(
                quarter_dummies.columns,
                quarter_effects + (segment_dummies @ segment_effects).mean(),
            )
        )
    actual = effects.common_growth_effects(spark, data_dir)
    assert dict(collect_sorted(actual, "quarter", "common_qoq_pct")) == pytest.approx(
        expected, abs=1e-8
    )
    means = observed.groupby("quarter").hpi_qoq_pct.mean().to_dict()
    assert dict(collect_sorted(actual, "quarter", "mean_qoq_pct")) == pytest.approx(
        means
    )


def test_clusters_are_compact_and_independent_of_partitioning(spark, odd_dir, tmp_path):
    clipped_growth = (
        compute_exact_growth(odd_dir)
        .pivot_table("hpi_yoy_pct", SEGMENT_KEY, "quarter")
        .clip(-30, 30)
    )
    profiles = (clipped_growth - clipped_growth.mean()).fillna(0)
    clusters_df = clusters.cluster_segments(spark, odd_dir, str(tmp_path))
    actual = clusters_df.toPandas().set_index(SEGMENT_KEY).sort_index()
    assert actual.quarters.to_dict() == clipped_growth.count(axis=1).to_dict()

    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster], atol=1e-9
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    saved_profiles = collect_sorted(
        Workspace(spark, str(tmp_path)).models.read("cluster_profiles")
    )
    np.testing.assert_allclose(
        [profile for *_, profile in saved_profiles], centroids, atol=1e-9
    )
    assert {first_quarter for _, first_quarter, *_ in saved_profiles} == {
        profiles.columns[0]
    }

    repartitioned = house_prices.hpi_growth(spark, odd_dir).repartition(7)
    assert_same_rows(
        clusters.cluster(repartitioned, Workspace(spark).models), clusters_df
    )


def test_regimes_detect_simulated_high_volatility(spark, tables_of):
    rng = np.random.default_rng(3)
    is_turbulent = np.arange(120) // 30 % 2 == 1

    def simulate_prices(scale):
        growth = np.resize([3, 0, -2, 1], 120) + scale * rng.normal(
            0, np.where(is_turbulent, 4, 0.5)
        )
        return [100, *(100 * np.cumprod(1 + growth / 100))]

    simulated_rows = [
        hpi_row(f"planted {n}", "00", OLD, simulate_prices(n / 4), year=1992)
        for n in range(1, 9)
    ]
    edge_case_rows = [
        hpi_row("flat", "00", OLD, [5] * 30),
        hpi_row("short", "00", OLD, [5, 6, None, None, 7]),
    ]
    actual = (
        regimes.volatility_regimes(
            spark, tables_of(hpi_wide=simulated_rows + edge_case_rows)
        )
        .toPandas()
        .sort_values(KEY)
    )
    assert (
        actual.notna().all(axis=None)
        and actual.turbulent_probability.between(0, 1).all()
    )

    is_simulated = actual.region_code.str.startswith("planted")
    assert (
        (actual[is_simulated].regime == "turbulent") == np.tile(is_turbulent, 8)
    ).mean() >= 0.9
    assert 3 <= actual[is_simulated].switched.sum() / 8 <= 5
    assert list(actual[~is_simulated].regime) == ["calm"] * 31


def test_regimes_are_stable_once_converged_and_flag_non_convergence(spark, sample_dir):
    converged_result = regimes.volatility_regimes(spark, sample_dir).toArrow()
    assert all(converged_result["converged"].to_pylist())
    assert_same_rows(
        regimes.volatility_regimes(spark, sample_dir, max_iterations=10**6),
        converged_result,
    )
    assert (
        regimes.volatility_regimes(spark, sample_dir, max_iterations=20)
        .where("NOT converged")
        .count()
        > 0
    )


def test_seasonal_adjustment_halves_error_without_data_leakage(spark, odd_dir):
    levels = house_prices.hpi_levels(spark, odd_dir)
    estimates = seasonal.apply_seasonal_adjustment(levels)
    actual = estimates.toPandas()
    assert get_sorted_keys(actual) == get_sorted_keys(
        compute_exact_growth(odd_dir).query("hpi_index > 0")
    )
    assert (actual.estimated_sa_index > 0).all() and np.isfinite(
        actual.estimated_sa_index
    ).all()
    test_df = actual[actual.held_out].set_index(KEY)
    assert len(test_df) == len(actual.query("quarter >= '2020Q1' and hpi_sa_index > 0"))

    def compute_median_relative_error(predicted):
        return (predicted / test_df.hpi_sa_index - 1).abs().median()

    assert compute_median_relative_error(
        test_df.estimated_sa_index
    ) <= 0.5 * compute_median_relative_error(test_df.hpi_index)
    fallback_estimates = seasonal.apply_seasonal_adjustment(
        levels.withColumn("hpi_sa_index", lit(None).cast("double"))
    )
    assert compute_median_relative_error(
        fallback_estimates.toPandas().set_index(KEY).estimated_sa_index
    ) <= 0.5 * compute_median_relative_error(test_df.hpi_index)

    perturbed = levels.withColumn(
        "hpi_sa_index", expr("if(quarter >= '2020Q1', 1, hpi_sa_index)")
    )
    compare_cols = *KEY, "estimated_sa_index"
    assert_same_rows(
        seasonal.apply_seasonal_adjustment(perturbed).select(*compare_cols),
        estimates.select(*compare_cols),
    )


def test_cpi_forecasts_beat_naive_baseline_without_look_ahead(
    spark, odd_dir, sample_dir
):
    key_cols = [*consumer_prices.ITEM_KEY, "series", "year"]
    observed = (
        compute_exact_result(odd_dir, CURRENT_PRICES)
        .dropna()
        .query("value > 0 and 2014 <= year < 2025")
    )
    forecasts = inflation.forecast_missing_cpi(spark, odd_dir).toPandas()
    expected = observed.assign(year=observed.year + 1)
    assert get_sorted_keys(forecasts, [*key_cols, "previous_value"]) == get_sorted_keys(
        expected, [*key_cols, "value"]
    )
    assert (forecasts.predicted_value > 0).all() and np.isfinite(
        forecasts.predicted_value
    ).all()

    prices = consumer_prices.get_current_prices(read_dataset(spark, sample_dir, "cpi"))
    test_df = inflation.forecast_prices(prices).toPandas().query("actual_value > 0")
    errors = (
        (
            test_df[["predicted_value", "previous_value"]].div(
                test_df.actual_value, axis=0
            )
            - 1
        )
        .abs()
        .mean()
    )
    assert errors.predicted_value < errors.previous_value

    perturbed = prices.withColumn("value", expr("if(year >= 2020, 1, value)"))
    assert_same_rows(
        *[
            inflation.forecast_prices(df).where("year <= 2020").drop("actual_value")
            for df in (perturbed, prices)
        ]
    )


def test_real_prices_use_forecast_only_when_cpi_is_missing(spark, sample_dir):
    actual = (
        inflation.real_prices_to_date(spark, sample_dir)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )
    mart = compute_exact_result(sample_dir, MART).set_index(KEY).sort_index()
    missing = mart.cpi_index.isna()
    assert missing.any() and actual.cpi_is_forecast.equals(missing)
    np.testing.assert_allclose(
        actual.real_hpi_proxy[~missing], mart.real_hpi_proxy[~missing]
    )
    last_published = mart.cpi_index.xs("2024Q4", level="quarter").max()
    assert (actual.cpi_index[missing] / last_published).between(1.0, 1.06).all()


@pytest.mark.parametrize(
    ("items", "level"),
    [
        (
            {"coded": [100, 100], None: [300, 300], "zero": [0, 0], "ended": [900]},
            400 / 3,
        ),
        ({None: [80, 80]}, 80),
    ],
)
def test_flat_prices_give_zero_real_growth_in_forecast_year(
    spark, tables_of, items, level
):
    data_dir = tables_of(
        hpi_wide=[hpi_row("0", "00", OLD, [100] * 5, year=2024)],
        cpi_wide=[
            cpi_row(group, "90", OLD, values, year=2023)
            for group, values in items.items()
        ],
    )
    forecasts = inflation.real_prices_to_date(spark, data_dir).where("cpi_is_forecast")
    actual = collect_sorted(forecasts, "quarter", "cpi_index", "real_hpi_proxy_yoy_pct")
    assert actual == [("2025Q1", pytest.approx(level), pytest.approx(0))]


def test_growth_forecasts_beat_both_baselines_and_match_reloaded_model(
    spark, odd_dir, tmp_path
):
    forecasts = outlook.forecast_next_growth(spark, odd_dir, str(tmp_path))
    forecasts_pdf = forecasts.toPandas()
    growth = compute_exact_growth(odd_dir)
    growth["previous"] = growth.groupby(SEGMENT_KEY).hpi_qoq_pct.shift()
    expected = growth.dropna(subset=["hpi_qoq_pct", "previous"]).query(
        "quarter >= '2020'"
    )
    assert get_sorted_keys(forecasts_pdf) == get_sorted_keys(expected)

    train_median = growth.query("quarter < '2020'").hpi_qoq_pct.median()
    predictions = (
        forecasts_pdf.predicted_qoq_pct,
        forecasts_pdf.previous_qoq_pct,
        train_median,
    )
    errors = [
        np.median(np.abs(forecasts_pdf.actual_qoq_pct - predicted))
        for predicted in predictions
    ]
    assert errors[0] <= 0.9 * min(errors[1:])
    workspace = Workspace(spark, str(tmp_path))
    assert list(workspace.reports.read("next_growth_errors").first()) == pytest.approx(
        errors, rel=0.02
    )

    loaded_model = outlook.Outlook.load(
        workspace.models, outlook.GROWTH_MODEL, LinearRegressionModel
    )
    scored = loaded_model.score(
        house_prices.hpi_growth(spark, odd_dir), rates.read_rate_facts(spark, odd_dir)
    )
    assert_same_rows(
        scored.join(forecasts, KEY, "left_semi").select(*forecasts.columns), forecasts
    )


def test_growth_forecast_uses_only_prior_quarters(spark, sample_dir):
    growth = house_prices.hpi_growth(spark, sample_dir)
    rate_facts = rates.read_rate_facts(spark, sample_dir)
    perturbed = (
        growth.withColumn(
            "hpi_qoq_pct", expr("if(quarter >= '2020Q1', -hpi_qoq_pct, hpi_qoq_pct)")
        ),
        rate_facts.withColumn("rate", expr("if(date >= '2020-01-01', 9 - rate, rate)")),
    )
    first_quarter_forecasts = [
        outlook.forecast_growth(*inputs, Workspace(spark))
        .where("quarter = '2020Q1'")
        .drop("actual_qoq_pct")
        for inputs in (perturbed, (growth, rate_facts))
    ]
    assert_same_rows(*first_quarter_forecasts)


def test_fall_probabilities_separate_falls_from_rises(spark, odd_dir, tmp_path):
    predictions = outlook.predict_price_falls(spark, odd_dir, str(tmp_path)).toPandas()
    test_df = (
        compute_exact_growth(odd_dir)
        .dropna(subset="hpi_qoq_pct")
        .query("quarter >= '2020'")
    )
    assert get_sorted_keys(predictions, [*KEY, "fell"]) == get_sorted_keys(
        test_df.assign(fell=test_df.hpi_qoq_pct < 0), [*KEY, "fell"]
    )
    assert predictions.fall_probability.between(0, 1).all()

    fall_scores, rise_scores = (
        predictions.fall_probability[predictions.fell == fell].to_numpy()
        for fell in (True, False)
    )
    auc = (np.sign(fall_scores[:, None] - rise_scores).mean() + 1) / 2
    assert auc >= 0.7
    workspace = Workspace(spark, str(tmp_path))
    assert workspace.reports.read("price_falls_score").first()[0] == pytest.approx(
        auc, abs=0.005
    )
    assert outlook.Outlook.load(
        workspace.models, outlook.FALL_MODEL, LogisticRegressionModel
    ).series_id


@pytest.mark.parametrize(
    "job",
    [
        trend.hpi_trend_gap,
        effects.common_growth_effects,
        clusters.cluster_segments,
        regimes.volatility_regimes,
        outlook.forecast_next_growth,
        outlook.predict_price_falls,
    ],
    ids=lambda job: job.__name__,
)
def test_model_returns_no_rows_without_growth_data(spark, tables_of, job):
    assert (
        job(spark, tables_of(hpi_wide=[hpi_row("0", "00", OLD, [100])])).collect() == []
    )
