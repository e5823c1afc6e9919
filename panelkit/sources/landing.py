"""Landing area that archives raw extracts by dataset and snapshot tag."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from panelkit.concurrency import run_concurrently
from panelkit.operators.execution import is_clustered
from panelkit.operators.snapshots import TAG
from panelkit.session import overridden
from panelkit.sources import files
from panelkit.sources.csv_files import (
    GZIP_OPTIONS,
    csv_reader,
    read_header,
    build_string_schema,
)

# Snapshot file formats, in priority order.
FORMATS = ("parquet", "csv")

# One concurrent writer per tag lets a task skip sorting. Parquet writers use far more memory than CSV writers.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES, _OPEN_CSV_FILES = 32, 128


class MissingSnapshotError(FileNotFoundError):
    """Raised when no files exist for the requested dataset or snapshot."""


@dataclass(frozen=True)
class Snapshot:
    """A stored snapshot, identified by dataset, tag and file format."""

    dataset: str
    tag: str
    file_format: str
    path: str


def _select_preferred_by_tag(snapshots: Sequence[Snapshot]) -> dict[str, Snapshot]:
    return {
        s.tag: s for fmt in reversed(FORMATS) for s in snapshots if s.file_format == fmt
    }


class LandingArea:
    """Stores each snapshot as string columns in ``<root>/<dataset>/<format>/snapshot_tag=<tag>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def land(
        self, dataset: str, df: DataFrame, formats: Sequence[str] = FORMATS
    ) -> None:
        """Write ``df`` partitioned by snapshot tag, overwriting only the partitions it contains."""
        already_clustered = is_clustered(df, TAG)
        # Rebalancing writes a small snapshot as one file and still splits a large one across many tasks.
        clustered_df = df if already_clustered else df.hint("rebalance", TAG)
        with overridden(df.sparkSession, {_OPEN_FILES_SETTING: str(_OPEN_FILES)}):
            if already_clustered or set(formats) != set(FORMATS):
                run_concurrently(
                    self.spark,
                    *[
                        partial(self._write, dataset, clustered_df, fmt)
                        for fmt in formats
                    ],
                )
                return
            self._write(dataset, clustered_df, "parquet")
        self._copy_to_csv(dataset, df)

    def snapshots(self, dataset: str = "*", file_format: str = "*") -> list[Snapshot]:
        """List the landed snapshots using only their directory names."""
        snapshots = []
        for path in files.glob_paths(
            self.spark, f"{self._folder(dataset, file_format)}/{TAG}=*"
        ):
            dataset_name, fmt, partition_dir = path.split("/")[-3:]
            snapshots.append(
                Snapshot(
                    dataset_name, unquote(partition_dir.partition("=")[2]), fmt, path
                )
            )
        return snapshots

    def latest_tag(self) -> str:
        """Return the latest tag across all datasets."""
        tags = [snapshot.tag for snapshot in self.snapshots()]
        if not tags:
            raise MissingSnapshotError(f"No snapshot has been landed in {self.root}")
        return max(tags)

    def resolve(self, dataset: str, tag: str | None = None) -> Snapshot:
        """Return the dataset's snapshot for ``tag`` (the latest by default) in the preferred format.

        A missing snapshot raises ``MissingSnapshotError`` instead of falling back to an older one.
        """
        tag = tag or self.latest_tag()
        if snapshot := _select_preferred_by_tag(self.snapshots(dataset)).get(tag):
            return snapshot
        raise MissingSnapshotError(
            f"Dataset {dataset} has no snapshot {tag} in {self.root}"
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read one snapshot without listing or opening any others."""
        return self._read(snapshot.dataset, [snapshot])

    def read_history(self, dataset: str, file_format: str = "*") -> DataFrame:
        """Read all snapshots of a dataset, merging schemas by name since later ones add period columns."""
        snapshots = _select_preferred_by_tag(self.snapshots(dataset, file_format))
        if not snapshots:
            raise MissingSnapshotError(
                f"Dataset {dataset} has not been landed in {self.root}"
            )
        return self._read(dataset, list(snapshots.values()))

    def _folder(self, dataset: str, file_format: str) -> str:
        return f"{self.root}/{dataset}/{file_format}"

    def _write(self, dataset: str, df: DataFrame, file_format: str) -> None:
        options = GZIP_OPTIONS if file_format == "csv" else {}
        writer = df.write.options(**options, partitionOverwriteMode="dynamic")
        writer.save(self._folder(dataset, file_format), file_format, "overwrite", TAG)

    def _copy_to_csv(self, dataset: str, df: DataFrame) -> None:
        """Write CSV from the landed Parquet files, which are already partitioned by tag, to avoid a shuffle."""
        tag_col = coalesce(col(TAG).cast("string"), lit(""))
        if not (tags := [tag for (tag,) in df.select(tag_col).distinct().collect()]):
            return
        # Use a separate session so that the higher concurrent writer limit does not affect other writes.
        session = self.spark.newSession()
        session.conf.set(_OPEN_FILES_SETTING, _OPEN_CSV_FILES)
        session.conf.set(
            "spark.sql.caseSensitive",
            df.sparkSession.conf.get("spark.sql.caseSensitive"),
        )
        landed_df = session.read.schema(df.schema).parquet(
            self._folder(dataset, "parquet")
        )
        self._write(dataset, landed_df.filter(tag_col.isin(tags)), "csv")

    def _read(self, dataset: str, snapshots: Sequence[Snapshot]) -> DataFrame:
        parquet_paths, csv_paths = (
            [s.path for s in snapshots if s.file_format == fmt] for fmt in FORMATS
        )
        headers = run_concurrently(
            self.spark, *[partial(read_header, self.spark, path) for path in csv_paths]
        )
        paths_by_header = defaultdict(list)
        for path, (col_names, _) in zip(csv_paths, headers):
            paths_by_header[tuple(col_names)].append(path)
        dfs = [
            csv_reader(self.spark, build_string_schema([*col_names, TAG])).load(
                paths, basePath=self._folder(dataset, "csv")
            )
            for col_names, paths in paths_by_header.items()
        ]
        if parquet_paths:
            base_path = self._folder(dataset, "parquet")
            dfs.append(
                self.spark.read.options(basePath=base_path, mergeSchema=True).parquet(
                    *parquet_paths
                )
            )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
