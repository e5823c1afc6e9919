"""Named tables that are fully overwritten on each run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources import files
from panelkit.sources.csv_files import GZIP_OPTIONS, WRITE_OPTIONS

_log = logging.getLogger(__name__)


class Warehouse:
    """Stores table ``name`` in the directories ``<root>/<name>.parquet`` and ``<root>/<name>.csv``.

    A directory is treated as a table only after its write has completed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str, file_format: str = "parquet") -> str:
        """Return the table's path for a file format. The name is validated to prevent path traversal."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is no table name")
        return f"{self.root}/{name}.{file_format}"

    def has(self, name: str, file_format: str = "parquet") -> bool:
        """Return whether the table has been fully written."""
        return files.is_complete(self.spark, self.path(name, file_format))

    def complete_path(self, name: str, file_format: str = "parquet") -> str:
        """Return the table's path, or raise ``FileNotFoundError`` if it is missing or partially written."""
        if not self.has(name, file_format):
            raise FileNotFoundError(
                f"No complete table at {self.path(name, file_format)}"
            )
        return self.path(name, file_format)

    def read(self, name: str) -> DataFrame:
        """Read the table from Parquet."""
        return self.spark.read.parquet(self.complete_path(name))

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist. A partially written table still raises."""
        return self.read(name) if files.exists(self.spark, self.path(name)) else None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's Parquet files and return a DataFrame that reads from them."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def retract(self, name: str) -> None:
        """Invalidate any stale Parquet copy by overwriting it with an empty table with no success marker."""
        if files.exists(self.spark, self.path(name)):
            writer = self.spark.range(0).toDF("retracted").write.mode("overwrite")
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame, gzip: bool = True) -> None:
        """Overwrite the table's CSV files, compressed as ``.csv.gz`` unless ``gzip`` is False."""
        options = GZIP_OPTIONS if gzip else WRITE_OPTIONS
        df.write.mode("overwrite").options(**options).csv(self.path(name, "csv"))

    def report(
        self, name: str, findings: DataFrame, level: int = logging.WARNING
    ) -> None:
        """Overwrite a table of findings and log its row count if it is not empty."""
        if count := self.write(name, findings).count():
            _log.log(
                level,
                "%s: %d, listed in %s",
                name.replace("_", " "),
                count,
                self.path(name),
            )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and register it in the catalog so it can be queried by name in SQL."""
        df.write.saveAsTable(
            name, format="parquet", mode="overwrite", path=self.path(name)
        )
        return self.spark.table(name)
