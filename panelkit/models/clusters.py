"""Cluster segments into local market types by how their growth deviates from the average."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    zip_with,
)

from panelkit.functions.columns import constant
from panelkit.functions.measures import clip
from panelkit.functions.periods import quarter_number_label
from panelkit.models.histories import build_aligned_histories
from panelkit.plans.house_prices import SEGMENT_KEY, hpi_growth
from panelkit.sources.warehouse import Warehouse
from panelkit.sources.workspace import Workspace

# Year-over-year growth is clipped to this percentage, so that one bad value cannot form its own cluster.
GROWTH_LIMIT = 30.0
_MIN_TASKS = 8
_SEGMENTS_PER_TASK = 20_000

_log = logging.getLogger(__name__)


def build_growth_profiles(growth: DataFrame) -> DataFrame:
    """Build each segment's ``profile`` from ``first_quarter`` on: YoY growth minus the quarter's mean, 0 if missing.

    Rows are partitioned and sorted by segment key only, because k-means initialization depends on the layout.
    """
    histories = build_aligned_histories(growth, clip("hpi_yoy_pct", GROWTH_LIMIT))
    means = constant(histories.means, "array<double>")
    profile = zip_with(
        "history", means, lambda value, mean: coalesce(value - mean, lit(0.0))
    )
    num_partitions = _MIN_TASKS + max(histories.counts, default=0) // _SEGMENTS_PER_TASK
    partitioned = histories.rows.repartition(
        num_partitions, *SEGMENT_KEY
    ).sortWithinPartitions(*SEGMENT_KEY)
    quarters = col("observations").cast("bigint").alias("quarters")
    first_quarter = quarter_number_label(lit(histories.first_period)).alias(
        "first_quarter"
    )
    return partitioned.select(
        *SEGMENT_KEY, quarters, first_quarter, profile.alias("profile")
    )


def cluster(
    growth: DataFrame,
    models: Warehouse,
    k: int = 6,
    seed: int = 0,
    max_iterations: int = 300,
) -> DataFrame:
    """Return each segment's cluster and distance to its centroid, and write centroids to ``cluster_profiles``."""
    profiles = build_growth_profiles(growth).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if k == 1 or profiles.isEmpty():
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iterations, predictionCol="cluster"
        ).fit(profiles)
        if model.summary.numIter >= max_iterations:
            _log.warning(
                "k-means used all of its %d iterations and may not have converged",
                max_iterations,
            )
        assignments = model.transform(profiles)
    mean_profile = vector_to_array(Summarizer.mean(col("features"))).alias(
        "mean_profile"
    )
    summary = assignments.groupBy("cluster", "first_quarter").agg(
        count("*").alias("segments"), mean_profile
    )
    centroids = models.write("cluster_profiles", summary)
    diffs = zip_with("profile", "mean_profile", lambda value, mean: value - mean)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    # Safe to broadcast: there are at most k centroids.
    joined = assignments.join(broadcast(centroids), "cluster")
    return joined.select(
        *SEGMENT_KEY, "quarters", "cluster", distance.alias("distance")
    )


def cluster_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster the segments into ``k`` local market types by their growth profiles."""
    return cluster(
        hpi_growth(spark, data_dir), Workspace(spark, output_dir).models, k, seed
    )
