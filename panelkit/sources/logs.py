"""Append-only audit log and run history tables."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from panelkit.sources.commits import COMMIT, CommitTable
from panelkit.sources.tables import create_literal_table

AUDIT_SCHEMA = """entry_id bigint, workspace_id bigint, run_id bigint, logged_at timestamp_ntz,
    snapshot_tag string, stage string, table_name string, output_files array<string>,
    warnings array<string>, validation string"""

HISTORY_SCHEMA = """entry_id bigint, run_id bigint, logged_at timestamp_ntz, snapshot_tag string,
    stage string"""


class _AppendOnlyLog:
    """Log table that supports concurrent appends from the stages of a run.

    Each append writes a commit directory numbered by timestamp. :meth:`compact` merges older commits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = CommitTable(spark, path, schema)
        self._archive = CommitTable(spark, f"{path}_archive", schema)
        self._lock = threading.Lock()
        self._last_number = 0

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self._read_folders(*self._live_folders())

    def compact(self, older_than: timedelta = timedelta(days=1)) -> None:
        """Compact entries at least ``older_than`` old into one directory to reduce file listing on read.

        Concurrent appends are safe as long as every write takes less time than ``older_than``.
        """
        archived, recent = self._live_folders()
        cutoff = time.time_ns() - older_than // timedelta(microseconds=1) * 1000
        if eligible := [commit_id for commit_id in recent if commit_id <= cutoff]:
            self._archive.write(
                eligible[-1], self._read_folders(archived, eligible).hint("rebalance")
            )

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by compaction, which a retention policy can expire."""
        tables = self._archive, self._table
        commit_ids = [table.numbers() for table in tables]
        table_commits = zip(tables, commit_ids, self._live_folders())
        return [
            table.folder(n)
            for table, ids, live_ids in table_commits
            for n in ids
            if n not in live_ids
        ]

    def _live_folders(self) -> tuple[list[int], list[int]]:
        """Return the commit IDs of the latest archive, if any, and of the appends it does not cover."""
        archived = self._archive.numbers()[-1:]
        return archived, [
            commit_id
            for commit_id in self._table.numbers()
            if commit_id > max(archived, default=-1)
        ]

    def _read_folders(self, archived: list[int], recent: list[int]) -> DataFrame:
        entries = self._table.read(recent)
        return (
            entries.union(self._archive.read(archived)) if archived else entries
        ).drop(COMMIT)

    def _new_number(self) -> int:
        with self._lock:
            self._last_number = max(self._last_number + 1, time.time_ns())
            return self._last_number

    def _add(self, **fields: Any) -> None:
        commit_id = self._new_number()
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        entry = {"entry_id": commit_id, "logged_at": now, **fields}
        self._table.write(
            commit_id,
            create_literal_table(self._table.spark, [entry], self._table.schema),
        )


class AuditLog(_AppendOnlyLog):
    """Log of table writes, with the output files, warnings and validation metrics of each."""

    def __init__(self, spark: SparkSession, path: str, workspace_id: int = 0):
        super().__init__(spark, path, AUDIT_SCHEMA)
        self.workspace_id = workspace_id

    def record(
        self,
        *,
        run_id: int,
        snapshot_tag: str | None,
        stage: str,
        table_name: str,
        output_files: Sequence[str],
        validation: Mapping[str, Any],
        warnings: Sequence[str] = (),
    ) -> None:
        """Record a completed table write."""
        self._add(
            workspace_id=self.workspace_id,
            run_id=run_id,
            snapshot_tag=snapshot_tag,
            stage=stage,
            table_name=table_name,
            output_files=output_files,
            warnings=warnings,
            validation=json.dumps(validation, default=str),
        )

    def append(self, entries: DataFrame) -> None:
        """Append external entries, deduplicated by ``entry_id``. Their content is not validated."""
        existing = self.read()
        new_entries = entries.dropDuplicates(["entry_id"]).join(
            existing, "entry_id", "left_anti"
        )
        self._table.write(self._new_number(), new_entries.select(*existing.columns))


class RunHistory(_AppendOnlyLog):
    """Log with one entry per completed stage of a run."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_SCHEMA)

    def record(self, run_id: int, snapshot_tag: str | None, stage: str) -> None:
        """Record that a stage has written all of its output."""
        self._add(run_id=run_id, snapshot_tag=snapshot_tag, stage=stage)

    def finished_stages(self, run_id: int) -> set[str]:
        """Return the completed stages of a run, which can be skipped on resume."""
        stages = self.read().filter(col("run_id") == run_id).agg(collect_set("stage"))
        return set(stages.first()[0])
