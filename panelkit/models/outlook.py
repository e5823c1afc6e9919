"""Predict next quarter's house price growth and the probability of a fall from past growth and rates.

Both models are trained on the quarters before a cutoff and tested on the rest. To avoid leakage,
features use only earlier quarters, and the rate series is selected using only data before the cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    get,
    lit,
    percentile_approx,
    quarter,
    when,
    zeroifnull,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions.measures import clip
from panelkit.functions.periods import period_start, quarter_number
from panelkit.operators.windows import ordered_window
from panelkit.plans import rates
from panelkit.plans.house_prices import SEGMENT_KEY, hpi_growth
from panelkit.sources.scratch import materialize
from panelkit.sources.tables import create_literal_table
from panelkit.sources.warehouse import Warehouse
from panelkit.sources.workspace import Workspace

TEST_FROM = "2020Q1"
GROWTH_MODEL = "next_growth"
FALL_MODEL = "price_falls"

# Growth and rate changes are clipped to these magnitudes, so that bad values do not distort the fit.
_GROWTH_LIMIT = 10.0
_RATE_CHANGE_LIMIT = 2.0
_LAGS = (1, 2, 3, 4)
_FEATURE_COUNT = 2 * len(_LAGS)
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class Outlook:
    """A fitted model, with the rate series that its features must be built from."""

    model: Model
    series_id: str | None

    def save(self, models: Warehouse, name: str) -> None:
        """Save the model and its series id, so that later quarters can be scored without retraining."""
        series = create_literal_table(
            models.spark, [{"series_id": self.series_id}], "series_id string"
        )
        run_concurrently(
            models.spark,
            lambda: self.model.write().overwrite().save(models.path(name, "model")),
            lambda: models.write(f"{name}_series", series),
        )

    @classmethod
    def load(
        cls, models: Warehouse, name: str, model_type: type[MLReadable]
    ) -> Outlook:
        """Load a model written by :meth:`save`."""
        series_id = models.read(f"{name}_series").first()["series_id"]
        return cls(model_type.load(models.path(name, "model")), series_id)

    def score(self, growth: DataFrame, rate_facts: DataFrame) -> DataFrame:
        """Score every row of ``growth``, including rows whose actual growth is unknown."""
        return self.model.transform(with_features(growth, rate_facts, self.series_id))


def _lagged_rate_changes(rate_facts: DataFrame, series_id: str | None) -> DataFrame:
    """Return the lagged quarter-over-quarter changes in the closing rate for each quarter ``number``."""
    closing_rates = rates.get_closing_rates(
        rates.filter_by_series(rate_facts, series_id)
    )
    lagged = closing_rates.withColumn("lag", explode(lit(list(_LAGS))))
    target_period = (col("number") + col("lag")).alias("number")
    rate_by_lag = {
        lag: F.max(when(col("lag") == lag, col("policy_rate_end"))) for lag in _LAGS
    }
    rate_changes = [
        clip(rate_by_lag[lag] - rate_by_lag[lag + 1], _RATE_CHANGE_LIMIT)
        for lag in _LAGS[:-1]
    ]
    return lagged.groupBy(target_period).agg(array(*rate_changes).alias("rate_moves"))


def with_features(
    growth: DataFrame, rate_facts: DataFrame, series_id: str | None
) -> DataFrame:
    """Add ``features``: seasonal mean growth, lagged seasonal residuals and lagged rate changes; 0 if null."""
    segment_window = ordered_window(SEGMENT_KEY, "quarter")
    season_window = ordered_window([*SEGMENT_KEY, quarter("quarter_start")], "quarter")
    seasonal_mean = avg("limited").over(
        season_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    features = [
        col("usual"),
        *[F.lag("surprise", lag).over(segment_window) for lag in _LAGS],
        *[get("rate_moves", index) for index in range(len(_LAGS) - 1)],
    ]
    # Safe to broadcast: the rate changes have only one row per quarter.
    return (
        growth.withColumns(
            {
                "limited": clip("hpi_qoq_pct", _GROWTH_LIMIT),
                "number": quarter_number("quarter_start"),
            }
        )
        .withColumn("usual", seasonal_mean)
        .withColumn("surprise", col("limited") - col("usual"))
        .join(broadcast(_lagged_rate_changes(rate_facts, series_id)), "number", "left")
        .select(
            *SEGMENT_KEY,
            "quarter",
            col("hpi_qoq_pct").alias("actual_qoq_pct"),
            F.lag("hpi_qoq_pct").over(segment_window).alias("previous_qoq_pct"),
            array_to_vector(array(*map(zeroifnull, features))).alias("features"),
        )
    )


@dataclass(frozen=True)
class _TrainTestSplit:
    training: DataFrame
    test: DataFrame
    series_id: str | None

    def fit(
        self, estimator: Estimator, label: Column, prior_labels: tuple[float, float]
    ) -> Outlook:
        """Fit the estimator. Two all-zero rows with ``prior_labels`` act as a prior, so any history can be fitted."""
        prior_rows = [
            {"label": value, "features": [0.0] * _FEATURE_COUNT}
            for value in prior_labels
        ]
        prior = create_literal_table(
            self.training.sparkSession,
            prior_rows,
            "label double, features array<double>",
        )
        labelled = self.training.select(label.alias("label"), "features")
        train_df = labelled.union(
            prior.withColumn("features", array_to_vector(col("features")))
        )
        return Outlook(estimator.fit(train_df), self.series_id)


def _build_train_test_split(
    growth: DataFrame, rate_facts: DataFrame, test_from: str
) -> _TrainTestSplit:
    train_rates = rate_facts.filter(col("date") < period_start(lit(test_from)))
    series_id = rates.choose_benchmark(train_rates).series_id
    features_df = materialize(
        with_features(growth, rate_facts, series_id).filter(
            "actual_qoq_pct IS NOT NULL"
        )
    )
    is_test = col("quarter") >= test_from
    return _TrainTestSplit(
        features_df.filter(~is_test), features_df.filter(is_test), series_id
    )


def _forecast_errors(forecasts: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the median absolute error of the model and of the previous-quarter and training-median baselines."""
    actual = col("actual_qoq_pct")
    with_baseline = forecasts.withColumn(
        "typical", train_df.agg(percentile_approx(actual, 0.5)).scalar()
    )
    prediction_cols = {
        "model": "predicted_qoq_pct",
        "previous": "previous_qoq_pct",
        "training_median": "typical",
    }
    abs_errors = {
        f"{name}_error": F.abs(col(column) - actual)
        for name, column in prediction_cols.items()
    }
    return with_baseline.agg(
        *[
            percentile_approx(error, 0.5).alias(name)
            for name, error in abs_errors.items()
        ]
    )


def forecast_growth(
    growth: DataFrame,
    rate_facts: DataFrame,
    workspace: Workspace,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Fit and save a linear regression model of growth, and return its forecasts for the test quarters.

    Writes the errors of the model and two baselines to the ``next_growth_errors`` report.
    """
    split = _build_train_test_split(growth, rate_facts, test_from)
    estimator = LinearRegression(
        regParam=_RIDGE_PENALTY, predictionCol="predicted_qoq_pct"
    )
    outlook = split.fit(estimator, clip("actual_qoq_pct", _GROWTH_LIMIT), (-1.0, 1.0))
    forecasts = outlook.model.transform(
        split.test.filter("previous_qoq_pct IS NOT NULL")
    ).drop("features")
    errors = _forecast_errors(forecasts, split.training)
    run_concurrently(
        workspace.spark,
        lambda: outlook.save(workspace.models, GROWTH_MODEL),
        lambda: workspace.reports.write(f"{GROWTH_MODEL}_errors", errors),
    )
    return forecasts


def predict_fall_probabilities(
    growth: DataFrame,
    rate_facts: DataFrame,
    workspace: Workspace,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Fit and save a logistic regression model of price falls, and return probabilities for the test quarters.

    Writes the area under the ROC curve to the ``price_falls_score`` report.
    """
    split = _build_train_test_split(growth, rate_facts, test_from)
    price_fell = col("actual_qoq_pct") < 0
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
    outlook = split.fit(estimator, price_fell.cast("double"), (0.0, 1.0))
    scored = outlook.model.transform(split.test)

    def write_auc_report() -> None:
        auc = BinaryClassificationEvaluator().evaluate(
            scored.withColumn("label", price_fell.cast("double"))
        )
        report = create_literal_table(
            workspace.spark, [{"area_under_roc": auc}], "area_under_roc double"
        )
        workspace.reports.write(f"{FALL_MODEL}_score", report)

    run_concurrently(
        workspace.spark,
        lambda: outlook.save(workspace.models, FALL_MODEL),
        write_auc_report,
    )
    probability = vector_to_array(col("probability"))[1].alias("fall_probability")
    return scored.select(*SEGMENT_KEY, "quarter", price_fell.alias("fell"), probability)


def forecast_next_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast growth one quarter ahead, and evaluate it on data from 2020 onward."""
    inputs = hpi_growth(spark, data_dir), rates.read_rate_facts(spark, data_dir)
    return forecast_growth(*inputs, Workspace(spark, output_dir))


def predict_price_falls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for next-quarter price falls, and evaluate it on data from 2020 onward."""
    inputs = hpi_growth(spark, data_dir), rates.read_rate_facts(spark, data_dir)
    return predict_fall_probabilities(*inputs, Workspace(spark, output_dir))
