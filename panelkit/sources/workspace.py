"""Directory layout for a single deployment of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelkit.sources import files
from panelkit.sources.landing import LandingArea
from panelkit.sources.logs import AuditLog, RunHistory
from panelkit.sources.scratch import new_folder
from panelkit.sources.warehouse import Warehouse


class Workspace:
    """Job output locations under ``root``, which defaults to a new scratch directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, workspace_id: int = 0
    ):
        self.spark = spark
        self.root = (
            files.qualify_path(spark, root) if root else new_folder(spark, "workspace")
        )
        self.raw = LandingArea(spark, f"{self.root}/raw")
        self.tables = Warehouse(spark, f"{self.root}/processed")
        self.reports = Warehouse(spark, f"{self.root}/reports")
        self.exports = Warehouse(spark, f"{self.root}/exports")
        self.results = Warehouse(spark, f"{self.root}/results")
        self.models = Warehouse(spark, f"{self.root}/models")
        self.audit = AuditLog(spark, f"{self.root}/audit_log", workspace_id)
        self.history = RunHistory(spark, f"{self.root}/run_history")

    def stream_folder(self, name: str) -> str:
        """Return the directory for a streaming job's inbox, checkpoints and tables."""
        return f"{self.root}/streams/{name}"
