"""Spark sessions for the command line, notebooks and tests."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SINGLE_MACHINE_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    # A packed extract row explodes into hundreds of rows, so even small inputs benefit from more partitions.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Compile generated code once and share it across all jobs and streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Stack of values to restore for each (session, config key), with one entry per active override.
_OVERRIDDEN: dict[tuple[SparkSession, str], list[str | None]] = {}
_OVERRIDE_LOCK = threading.Lock()


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``."""
    options = {**_COMMON_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("panelkit").config(map=options).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given number of cores."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return cluster_session(
        {**_SINGLE_MACHINE_SETTINGS, **parallelism_settings, **(settings or {})}
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. If contexts overlap, the last to exit restores the original."""
    with _OVERRIDE_LOCK:
        for key, value in settings.items():
            _OVERRIDDEN.setdefault((spark, key), []).append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            for key in settings:
                if (previous_value := _OVERRIDDEN[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)
