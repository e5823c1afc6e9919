"""Detect calm and turbulent volatility regimes in each segment's quarterly growth.

Seasonally adjusted growth is modelled as noise whose variance follows a two-state hidden Markov
model. Each segment gets its own model, fitted to convergence by expectation maximization
(Baum-Welch) within the task that processes the segment, so the job runs in a single pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lag,
    median,
    pandas_udf,
    posexplode,
    quarter,
    when,
)

from panelkit.functions.periods import quarter_number, quarter_number_label
from panelkit.models.batches import to_histories, to_matrix
from panelkit.operators.windows import ordered_window, build_dense_histories
from panelkit.plans.house_prices import SEGMENT_KEY, hpi_growth

MAX_ITERATIONS = 5000
# A fit has converged once no variance or transition probability changes by more than this.
_TOLERANCE = 1e-6
# Shocks are clipped to this many robust standard deviations.
_SHOCK_LIMIT = 6.0
_MIN_SCALE = 1e-3
_MAD_TO_STD = 1.4826

# Weak priors, expressed as pseudo-observations, stabilize fits on short histories. State 0 is calm.
_PRIOR_VARIANCES = np.array([[0.5], [4.0]])
_PRIOR_QUARTERS = 2.0
_PRIOR_TRANSITIONS = np.array([[9.0, 1.0], [1.0, 9.0]])[:, :, None]

_FIT_SCHEMA = """turbulence array<double>, calm_std double, turbulent_std double,
    calm_persistence double, turbulent_persistence double, converged boolean"""


def _infer_states(
    likelihood: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return posteriors by period, state and segment, and expected transition counts."""
    filtered = np.empty_like(likelihood)
    predicted = np.full_like(likelihood[0], 0.5)
    for t, emission in enumerate(likelihood):
        joint = predicted * emission
        filtered[t] = joint / joint.sum(axis=0)
        predicted = (filtered[t][:, None] * transitions).sum(axis=0)

    posteriors = filtered.copy()
    transition_counts = np.zeros_like(transitions)
    for t in reversed(range(len(likelihood) - 1)):
        predicted_joint = filtered[t][:, None] * transitions
        pair_posteriors = (
            predicted_joint * posteriors[t + 1] / predicted_joint.sum(axis=0)
        )
        posteriors[t] = pair_posteriors.sum(axis=1)
        transition_counts += pair_posteriors * (t + 1 < lengths)
    return posteriors, transition_counts


def _em_step(
    sq_shocks: np.ndarray,
    observed: np.ndarray,
    lengths: np.ndarray,
    variances: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one EM step and return the state posteriors and the updated variances and transition probabilities."""
    likelihood = np.where(
        observed, np.exp(-sq_shocks / (2 * variances)) / np.sqrt(variances), 1.0
    )
    posteriors, transition_counts = _infer_states(likelihood, transitions, lengths)
    sum_squares = (posteriors * sq_shocks).sum(
        axis=0
    ) + _PRIOR_QUARTERS * _PRIOR_VARIANCES
    state_counts = (posteriors * observed).sum(axis=0) + _PRIOR_QUARTERS
    return (
        posteriors,
        sum_squares / state_counts,
        _normalize_counts(transition_counts + _PRIOR_TRANSITIONS),
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def _fit_regime_models(histories: pd.Series, max_iterations: int) -> pd.DataFrame:
    shocks, lengths = to_matrix(histories)
    scale = np.maximum(np.nanmedian(np.abs(shocks), axis=0) * _MAD_TO_STD, _MIN_SCALE)
    observed = ~np.isnan(shocks)[:, None]
    sq_shocks = np.nan_to_num(
        np.clip(shocks / scale, -_SHOCK_LIMIT, _SHOCK_LIMIT) ** 2
    )[:, None]

    variances = np.tile(_PRIOR_VARIANCES, len(lengths))
    transitions = np.tile(_normalize_counts(_PRIOR_TRANSITIONS), len(lengths))
    converged = np.zeros(len(lengths), bool)
    for _ in range(max_iterations):
        active_idx = np.flatnonzero(~converged)
        if not len(active_idx):
            break
        active_data = [
            array.take(active_idx, axis=-1) for array in (sq_shocks, observed, lengths)
        ]
        old_variances = variances.take(active_idx, axis=-1)
        old_transitions = transitions.take(active_idx, axis=-1)
        _, new_variances, new_transitions = _em_step(
            *active_data, old_variances, old_transitions
        )
        deltas = np.vstack(
            [new_variances - old_variances, *(new_transitions - old_transitions)]
        )
        variances[..., active_idx], transitions[..., active_idx] = (
            new_variances,
            new_transitions,
        )
        converged[active_idx] = np.abs(deltas).max(axis=0) <= _TOLERANCE

    posteriors, _, _ = _em_step(sq_shocks, observed, lengths, variances, transitions)
    (calm, turbulent), segment_idx = np.argsort(variances, axis=0), np.arange(
        len(lengths)
    )
    return pd.DataFrame(
        {
            "turbulence": to_histories(
                np.clip(posteriors[:, turbulent, segment_idx], 0.0, 1.0), lengths
            ),
            "calm_std": np.sqrt(variances[calm, segment_idx]) * scale,
            "turbulent_std": np.sqrt(variances[turbulent, segment_idx]) * scale,
            "calm_persistence": transitions[calm, calm, segment_idx],
            "turbulent_persistence": transitions[turbulent, turbulent, segment_idx],
            "converged": converged,
        }
    )


def detect_regimes(
    growth: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the most likely regime for each segment and quarter with non-null growth.

    ``shock_pct`` is growth minus its seasonal median. ``regime_std`` is the standard deviation of shocks
    in that regime, and ``stay_probability`` is the probability that the regime persists next quarter.
    ``converged`` is false for segments whose fit did not converge within ``max_iterations``.
    """

    @pandas_udf(_FIT_SCHEMA)
    def fit(histories: pd.Series) -> pd.DataFrame:
        return _fit_regime_models(histories, max_iterations)

    season_window = Window.partitionBy(*SEGMENT_KEY, quarter("quarter_start"))
    observed = growth.where("hpi_qoq_pct IS NOT NULL")
    shocks = observed.withColumn(
        "shock", col("hpi_qoq_pct") - median("hpi_qoq_pct").over(season_window)
    )
    histories = build_dense_histories(
        shocks, SEGMENT_KEY, quarter_number("quarter_start"), "shock"
    )
    fitted = histories.withColumn("fit", fit("history")).select("*", "fit.*")
    exploded = fitted.select("*", posexplode(arrays_zip("history", "turbulence")))

    is_turbulent = col("col.turbulence") > 0.5

    def get_regime_metric(metric: str) -> Column:
        return when(is_turbulent, col(f"turbulent_{metric}")).otherwise(
            col(f"calm_{metric}")
        )

    labelled = exploded.where("col.history IS NOT NULL").select(
        *SEGMENT_KEY,
        quarter_number_label(col("first_period") + col("pos")).alias("quarter"),
        col("col.history").alias("shock_pct"),
        when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
        col("col.turbulence").alias("turbulent_probability"),
        get_regime_metric("std").alias("regime_std"),
        get_regime_metric("persistence").alias("stay_probability"),
        "converged",
    )
    previous_regime = lag("regime").over(ordered_window(SEGMENT_KEY, "quarter"))
    return labelled.withColumn(
        "switched", (previous_regime != col("regime")).eqNullSafe(True)
    )


def volatility_regimes(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Label each segment's quarters as calm or turbulent, and flag regime switches."""
    return detect_regimes(hpi_growth(spark, data_dir), max_iterations)
