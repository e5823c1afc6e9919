"""Market-wide growth per quarter, adjusted for changes in which segments are published.

Growth is fitted with a two-way fixed effects model: a quarter effect plus a segment effect. A segment's
effect is its mean residual, so it can be eliminated from the normal equations. This leaves one equation
per quarter, whose coefficients are sums over segments and are computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelkit.functions.periods import quarter_number_label
from panelkit.models.batches import to_matrix
from panelkit.models.histories import build_aligned_histories
from panelkit.plans.house_prices import hpi_growth
from panelkit.sources.tables import create_literal_table


def _equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one partition's partial sums of the normal equations, as a flattened augmented matrix."""
    total = None
    for batch in batches:
        growth, _ = to_matrix(batch["history"])
        observed = ~np.isnan(growth)
        coefficients = (
            np.diag(observed.sum(axis=1))
            - (observed / observed.sum(axis=0)) @ observed.T
        )
        terms = np.column_stack(
            [coefficients, np.nansum(growth - np.nanmean(growth, axis=0), axis=1)]
        )
        total = terms if total is None else total + terms
    if total is not None:
        yield pd.DataFrame({"place": np.arange(total.size), "term": total.ravel()})


def _label_connected_quarters(adjacency: np.ndarray) -> np.ndarray:
    """Label each quarter with its connected component, where quarters are adjacent if they share a segment."""
    labels, previous = np.arange(len(adjacency)), None
    while not np.array_equal(labels, previous):
        previous = labels
        labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
    return labels


def _solve_quarter_effects(
    equations: np.ndarray, counts: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Solve for the quarter effects, constraining segment effects to average zero per connected component.

    Equivalently, a component's quarter effects have the same weighted mean as its unadjusted means.
    Adding this constraint to each of the component's equations makes the system nonsingular.
    """
    coefficients = equations[:, :-1]
    rhs = equations[:, -1]
    components = _label_connected_quarters(coefficients != 0)
    weights = (components[:, None] == components) * np.maximum(counts, 1)
    constraint = weights * weights.T / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(coefficients + constraint, rhs + constraint @ means)


def estimate_quarter_effects(growth: DataFrame) -> DataFrame:
    """Return the segment count, unadjusted mean growth and fitted common growth for each quarter."""
    histories = build_aligned_histories(growth, col("hpi_qoq_pct"))
    effects = []
    if num_periods := len(histories.counts):
        partial_sums = histories.rows.select("history").mapInPandas(
            _equation_terms, "place long, term double"
        )
        totals = partial_sums.groupBy("place").agg(F.sum("term").alias("term"))
        terms = totals.toArrow().sort_by("place")["term"].to_numpy()
        effects = _solve_quarter_effects(
            terms.reshape(num_periods, -1),
            np.array(histories.counts),
            np.array(histories.means),
        )
    rows = [
        {
            "number": period,
            "segments": count,
            "mean_qoq_pct": mean,
            "common_qoq_pct": effect,
        }
        for period, (count, mean, effect) in enumerate(
            zip(histories.counts, histories.means, effects), histories.first_period
        )
        if count
    ]
    schema = "number int, segments bigint, mean_qoq_pct double, common_qoq_pct double"
    quarter = quarter_number_label("number").alias("quarter")
    return (
        create_literal_table(growth.sparkSession, rows, schema)
        .select(quarter, "*")
        .drop("number")
    )


def common_growth_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide growth for each quarter."""
    return estimate_quarter_effects(hpi_growth(spark, data_dir))
