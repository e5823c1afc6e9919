"""Intermediate tables stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FOLDER_LOCK = threading.Lock()
_TEMPORARY_PATHS: ContextVar[list[str]] = ContextVar("temporary_paths")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, falls back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        configured_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="panelkit-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates lineage, freezes partition-dependent values, and gives the planner accurate size
    statistics for its broadcast decisions.
    """
    spark = df.sparkSession
    path = new_folder(spark, "intermediate")
    _TEMPORARY_PATHS.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` created inside this context.

    A job's result may still depend on them, so write it out before leaving the context.
    """
    temp_paths: list[str] = []
    token = _TEMPORARY_PATHS.set(temp_paths)
    try:
        yield
    finally:
        _TEMPORARY_PATHS.reset(token)
        for path in temp_paths:
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)
