"""Parquet tables with atomic, numbered commits, for jobs that must recover from a failure at any point.

Each commit is a directory that becomes visible only after its write completes. An interrupted job
leaves the table unchanged and retries the same commit on restart. Each table has a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_set, isnull, lead, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from panelkit.operators.execution import get_shuffle_partitions
from panelkit.session import overridden
from panelkit.sources import files
from panelkit.sources.tables import create_literal_table

COMMIT = "commit"
_DELETED = "deleted"
_TIERS = 3
_BUCKET = "bucket"
_BUCKET_COUNTS = [2**power for power in range(13)]

# Write options that commits require, regardless of cluster defaults.
_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
# Avoid a shuffle when join inputs are already partitioned by a subset of the join keys.
_COLOCATED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Scope:
    """A subset of a table: ``keys`` drives bucket pruning, and ``narrow`` filters rows by key columns."""

    keys: DataFrame
    narrow: Callable[[DataFrame], DataFrame]


def scope_to_keys(keys_df: DataFrame) -> Scope:
    """Return a scope for the rows that match ``keys_df`` on all of its columns."""
    return Scope(keys_df, lambda df: df.join(keys_df, keys_df.columns, "left_semi"))


def scope_excluding_keys(keys_df: DataFrame) -> Scope:
    """Return the complement of :func:`scope_to_keys`. Its rows may be in any bucket, so no bucket is pruned."""
    return Scope(
        keys_df.select(), lambda df: df.join(keys_df, keys_df.columns, "left_anti")
    )


class CommitTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def numbers(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        markers = files.glob_paths(
            self.spark, f"{self.folder('*')}/{files.SUCCESS_MARKER}"
        )
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def next_number(self) -> int:
        """Return the ID that follows the last completed commit."""
        return max(self.numbers(), default=-1) + 1

    def has(self, commit_id: int) -> bool:
        """Return whether the given commit has completed."""
        return files.is_complete(self.spark, self.folder(commit_id))

    def write(
        self, commit_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as the given commit, overwriting any earlier attempt."""
        writer = (
            df.write.options(**_COMMIT_OPTIONS)
            .mode("overwrite")
            .partitionBy(*partition_by)
        )
        writer.parquet(self.folder(commit_id))

    def read(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), including the ``commit`` column."""
        commit_ids = self.numbers() if commit_ids is None else commit_ids
        schema = f"{self.schema}, {COMMIT} bigint"
        if not commit_ids:
            return create_literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[self.folder(commit_id) for commit_id in commit_ids])

    def folder(self, commit_id: int | str) -> str:
        """Return the directory of the given commit."""
        return f"{self.path}/{COMMIT}={commit_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each commit stores only the changed rows.

    Commits are partitioned by a hash of ``bucket_by`` and sorted by key, so a read whose scope includes
    those columns scans only the matching buckets.

    Every ``fan_in`` commits are compacted into one directory, and every ``fan_in`` of those are compacted
    again. This tiered compaction keeps read amplification low and rarely rewrites a large initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        fan_in: int = 16,
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        storage_schema = f"{schema}, {_DELETED} boolean, {_BUCKET} int"
        self._tiers = [
            CommitTable(spark, f"{path}/tier{tier}", storage_schema)
            for tier in range(_TIERS)
        ]
        self._bucket_by = list(bucket_by)
        self._fan_in = fan_in
        self.commits = self._tiers[0]

    def read(self, scope: Scope | None = None, as_of: int | None = None) -> DataFrame:
        """Read the current state, or the state after commit ``as_of``. ``scope`` applies before any shuffle."""
        live_commits = self._live_folders(as_of)
        df = self._read_folders(live_commits, scope)
        return self._upserted(
            self._newest(df) if sum(map(len, live_commits)) > 1 else df
        )

    def versions(self, scope: Scope | None = None) -> DataFrame:
        """Read without the deduplication shuffle, returning current rows and possibly superseded versions."""
        return self._upserted(self._read_folders(self._live_folders(), scope))

    def changes(self, commit_ids: Sequence[int]) -> DataFrame:
        """Return the rows inserted or updated by the given commits."""
        return self._upserted(self.commits.read(commit_ids))

    def upsert(self, commit_id: int, df: DataFrame) -> None:
        """Insert or update the rows of ``df``, which must have unique keys."""
        self._commit(commit_id, self._as_upserts(df))

    def replace(
        self,
        commit_id: int,
        df: DataFrame,
        scope: Scope | None = None,
        extra_upserts: DataFrame | None = None,
    ) -> None:
        """Replace the rows in ``scope`` with ``df``, writing only the changes.

        ``extra_upserts`` holds rows outside the scope to upsert in the same commit. Input that is already
        partitioned by ``bucket_by`` is compared without being reshuffled.
        """
        payload = struct(*[name for name in self.columns if name not in self.keys])
        new_df = df.select(*self.keys, payload.alias("_new"))
        old_df = self.read(scope).select(*self.keys, payload.alias("_old"))
        join_keys = sorted(self.keys, key=lambda name: name not in self._bucket_by)
        diff_df = new_df.join(old_df, join_keys, "full").filter("NOT _new <=> _old")
        changes = diff_df.select(*self.keys, "_new.*", isnull("_new").alias(_DELETED))
        if extra_upserts is not None:
            changes = changes.unionByName(self._as_upserts(extra_upserts))
        with overridden(df.sparkSession, _COLOCATED_JOIN_SETTINGS):
            self._commit(commit_id, changes)

    def superseded_folders(self) -> list[str]:
        """List the directories needed only for time travel, which a retention policy can expire.

        The latest ``fan_in`` commits are always retained, since a restarted job may read their changes.
        """
        retained_commits = self._live_folders()
        retained_commits[0] += self.commits.numbers()[-self._fan_in :]
        tiers = zip(self._tiers, retained_commits)
        return [
            tier.folder(n)
            for tier, retained_ids in tiers
            for n in tier.numbers()
            if n not in retained_ids
        ]

    def _as_upserts(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, lit(False).alias(_DELETED))

    def _commit(self, commit_id: int, df: DataFrame) -> None:
        if not self.commits.has(commit_id):
            self._write(self.commits, commit_id, df)
        live_commits = self._live_folders()
        for tier, (source, target) in enumerate(pairwise(self._tiers)):
            if len(live_commits[tier]) >= self._fan_in:
                self._write(
                    target,
                    live_commits[tier][-1],
                    self._newest(source.read(live_commits[tier])).drop(COMMIT),
                )
                live_commits = self._live_folders()

    def _write(self, tier: CommitTable, commit_id: int, df: DataFrame) -> None:
        """Write about one bucket per shuffle partition. Bucket i of n has ID n + i, so n can vary by commit."""
        if not self._bucket_by:
            tier.write(commit_id, df)
            return
        num_partitions = get_shuffle_partitions(df)
        num_buckets = max(count for count in _BUCKET_COUNTS if count <= num_partitions)
        bucketed_df = df.withColumn(
            _BUCKET, num_buckets + self._hash() % num_buckets
        ).hint("rebalance", _BUCKET)
        tier.write(
            commit_id, bucketed_df.sortWithinPartitions(_BUCKET, *self.keys), [_BUCKET]
        )

    def _hash(self) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(_BUCKET_COUNTS[-1])).cast("int")

    def _live_folders(self, as_of: int | None = None) -> list[list[int]]:
        """Return, for each tier, the IDs of commits not yet compacted into a higher tier."""
        live_commits, compacted_through = [], -1
        for tier in reversed(self._tiers):
            commit_ids = [
                n
                for n in tier.numbers()
                if n > compacted_through and (as_of is None or n <= as_of)
            ]
            compacted_through = max(commit_ids, default=compacted_through)
            live_commits.insert(0, commit_ids)
        return live_commits

    def _read_folders(
        self, commits_by_tier: list[list[int]], scope: Scope | None
    ) -> DataFrame:
        tier_dfs = [
            tier.read(commit_ids)
            for tier, commit_ids in zip(self._tiers, commits_by_tier)
            if commit_ids
        ]
        if not tier_dfs:
            return self.commits.read([])
        df = reduce(DataFrame.unionByName, tier_dfs)
        if (
            scope
            and self._bucket_by
            and set(self._bucket_by) <= set(scope.keys.columns)
        ):
            hashes = scope.keys.agg(collect_set(self._hash())).collect()[0][0]
            bucket_ids = {
                count + key_hash % count
                for count in _BUCKET_COUNTS
                for key_hash in hashes
            }
            df = df.filter(
                f"{_BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
            )
        return scope.narrow(df) if scope else df

    def _newest(self, df: DataFrame) -> DataFrame:
        # Filtering on row_number would add a pre-shuffle sort, which is wasted as keys are unique per commit.
        next_commit = lead(COMMIT).over(Window.partitionBy(*self.keys).orderBy(COMMIT))
        return (
            df.withColumn("_successor", next_commit)
            .filter("_successor IS NULL")
            .drop("_successor")
        )

    def _upserted(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {_DELETED}").select(*self.columns)
