"""Tests for file and table storage: round trips, overwrites, and recovery from interrupted writes."""

import itertools
from contextlib import ExitStack
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, rand

from panelkit.concurrency import run_concurrently
from panelkit.session import overridden
from panelkit.sources import csv_files, extracts, files, scratch
from panelkit.sources.commits import KeyedTable, scope_to_keys
from panelkit.sources.landing import FORMATS, LandingArea, MissingSnapshotError
from panelkit.sources.logs import RunHistory
from panelkit.sources.warehouse import Warehouse
from tests.builders import LATE, MIDDLE, OLD, table, collect_sorted
from tests.compare import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def area(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "raw"))


def inject_failure(df):
    return df.filter(assert_true(rand() < 0, "stopped on purpose").isNull())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_temporary_tables_cleans_up_only_tables_created_in_context(spark):
    def exists(df):
        return files.exists(spark, df.inputFiles()[0])

    existing_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables(spark):
        (temp_df,) = run_concurrently(spark, lambda: scratch.materialize(existing_df))
        assert exists(temp_df)
    assert exists(existing_df) and not exists(temp_df)


def test_overlapping_overrides_restore_original_config(spark):
    first, second = (overridden(spark, {"panelkit.example": "on"}) for _ in range(2))
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("panelkit.example") == "on"
    assert spark.conf.get("panelkit.example", None) is None


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_reading_table_without_success_marker_raises(spark, warehouse):
    assert warehouse.read_if_present("numbers") is None
    warehouse.write("numbers", spark.range(3))
    Path(warehouse.path("numbers"), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        warehouse.read_if_present("numbers")


def test_warehouse_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="no table name"):
        warehouse.write("../elsewhere", spark.range(1))


def test_landing_round_trips_special_characters_in_both_formats(spark, area):
    special_chars = ' ",;\\\r\n#ø\t'
    values = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    df = table(
        spark,
        "a string, b string, snapshot_tag string",
        [(v, v, OLD) for v in [*values, None]],
    )
    area.land("words", df)
    for file_format in FORMATS:
        assert_same_rows(area.read_history("words", file_format), df)


def test_landing_overwrites_only_matching_snapshot_and_allows_new_columns(spark, area):
    area.land(
        "hpi",
        table(
            spark,
            "a string, snapshot_tag string",
            [("1", OLD), ("2", LATE), ("3", LATE)],
        ),
    )
    area.land(
        "hpi",
        table(spark, "b string, a string, snapshot_tag string", [("new", "4", LATE)]),
    )
    for file_format in FORMATS:
        history_df = area.read_history("hpi", file_format)
        assert collect_sorted(history_df, "a", "b", "snapshot_tag") == [
            ("1", None, OLD),
            ("4", "new", LATE),
        ]


def test_resolve_prefers_parquet_and_never_falls_back_to_older_snapshot(spark, area):
    with pytest.raises(MissingSnapshotError):
        area.latest_tag()
    df = table(spark, "a string, snapshot_tag string", [("1", OLD), ("2", LATE)])
    area.land("hpi", df, ["csv"])
    area.land("cpi", df.filter("a = '1'"))

    latest_df = area.read(area.resolve("hpi"))
    assert collect_sorted(latest_df) == [("2", LATE)]
    assert all(LATE in path for path in latest_df.inputFiles())
    assert area.resolve("cpi", OLD).file_format == "parquet"
    with pytest.raises(MissingSnapshotError, match="cpi"):
        area.resolve("cpi")


def test_failed_landing_raises_and_preserves_existing_files(spark, area):
    df = table(spark, "a string, snapshot_tag string", [("1", OLD)])
    area.land("hpi", df)
    with pytest.raises(Exception, match="stopped on purpose"):
        area.land("hpi", inject_failure(df.repartition(1)))
    assert_same_rows(area.read_history("hpi"), df)


@pytest.mark.parametrize("separator", [";", ","])
def test_source_csv_preserves_leading_zeros_and_disambiguates_headers(
    spark, tmp_path, separator
):
    path = tmp_path / "rates.csv"
    path.write_bytes(
        '\ufeff"TENOR"|Tenor\r\n00|"a|""b"""\r\n'.replace("|", separator).encode()
    )
    df = csv_files.read_source_csv(spark, str(path))
    assert df.columns == ["TENOR", "Tenor_2"]
    assert collect_sorted(df) == [("00", f'a{separator}"b"')]


def test_import_folder_prefers_parquet_and_ignores_unmatched_files(area, tmp_path):
    for filename in (
        f"bank_{OLD}.csv",
        f"bank_{MIDDLE}.csv",
        f"bank_{LATE}.csv.part",
        "bank_latest.csv",
    ):
        (tmp_path / filename).write_text(
            "Tenor,TENOR,Date,OBS_VALUE\nOvernight,ON,2020-01-02,1\n"
        )
    parquet_data = {
        "TENOR": ["1W"],
        "Tenor": ["One week"],
        "TIME_PERIOD": ["2020-01-03"],
        "OBS_VALUE": [2.5],
    }
    pq.write_table(pa.table(parquet_data), tmp_path / f"bank_{MIDDLE}.parquet")

    assert (
        len(extracts.import_folder(area, str(tmp_path), {"policy_rate": "bank"})) == 2
    )
    columns = "snapshot_tag", "tenor_code", "tenor_label", "time_period", "obs_value"
    assert collect_sorted(area.read_history("policy_rate"), *columns) == [
        (OLD, "ON", "Overnight", "2020-01-02", "1"),
        (MIDDLE, "1W", "One week", "2020-01-03", "2.5"),
    ]


def test_typed_csv_rejects_invalid_numbers_but_parses_invalid_dates_as_null(
    spark, tmp_path
):
    def write_and_read(filename, content):
        (tmp_path / filename).write_text(content)
        return collect_sorted(
            csv_files.read_typed_csv(
                spark, str(tmp_path / filename), "x double, day date", ["day"]
            )
        )

    assert write_and_read("dates.csv", "day,more,x\n2020-01-01,a,1\nsoon,b,\n") == [
        (None, None),
        (1, date(2020, 1, 1)),
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        write_and_read("numbers.csv", "day,x\n2020-01-01,many\n")
    with pytest.raises(ValueError, match="lacks"):
        write_and_read("columns.csv", "day\n2020-01-01\n")


def test_interrupted_log_compaction_does_not_lose_or_duplicate_entries(spark, tmp_path):
    log = RunHistory(spark, str(tmp_path / "history"))
    log.record(1, OLD, "hpi")
    log.record(1, OLD, "cpi")
    log.compact()
    assert log.superseded_folders() == []

    log.compact(timedelta(0))
    log.record(2, LATE, "hpi")
    expected = [(1, "cpi"), (1, "hpi"), (2, "hpi")]
    log.compact(timedelta(0))
    max(tmp_path.glob("history_archive/*/_SUCCESS")).unlink()
    assert (
        collect_sorted(log.read(), "run_id", "stage") == expected
        and len(log.superseded_folders()) == 2
    )

    log.compact(timedelta(0))
    assert (
        collect_sorted(log.read(), "run_id", "stage") == expected
        and len(log.superseded_folders()) == 4
    )
    (compacted_file,) = log.read().inputFiles()
    assert "history_archive" in compacted_file


SCHEMA = "key string, x int"


def test_keyed_table_supports_time_travel_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], bucket_by=["key"], fan_in=2
    )
    states = [{"a": 1, "b": None}, {"a": 2, "b": None, "c": 3}, {"c": 3}, {}, {"a": 1}]
    for commit, state in enumerate(states):
        keyed_table.replace(commit, table(spark, SCHEMA, state.items()))

    assert [
        dict(keyed_table.read(as_of=commit).collect()) for commit in range(len(states))
    ] == states
    assert collect_sorted(keyed_table.changes([1])) == [("a", 2), ("c", 3)]
    folders = {Path(path).parts[-4:-2] for path in keyed_table.read().inputFiles()}
    assert folders == {("tier2", "commit=3"), ("tier0", "commit=4")}
    superseded = [
        "/".join(Path(folder).parts[-2:]) for folder in keyed_table.superseded_folders()
    ]
    assert superseded == [
        *[f"tier0/commit={n}" for n in range(3)],
        "tier1/commit=1",
        "tier1/commit=3",
    ]


def test_replace_preserves_keys_outside_scope(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.upsert(0, table(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)]))
    keyed_table.replace(
        1,
        table(spark, SCHEMA, [("a", 9)]),
        scope_to_keys(table(spark, "key string", ["a", "b"])),
    )
    assert collect_sorted(keyed_table.read()) == [("a", 9), ("c", 3)]


def test_incomplete_commit_is_ignored_and_completed_commit_is_not_reapplied(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.upsert(0, table(spark, SCHEMA, [("a", 1)]))
    keyed_table.upsert(1, table(spark, SCHEMA, [("a", 2), ("half", 2)]))
    (tmp_path / "tier0" / "commit=1" / "_SUCCESS").unlink()
    assert collect_sorted(keyed_table.read()) == [("a", 1)]

    keyed_table.upsert(
        keyed_table.commits.next_number(), table(spark, SCHEMA, [("a", 3)])
    )
    keyed_table.upsert(1, table(spark, SCHEMA, [("a", 4)]))
    assert collect_sorted(keyed_table.read()) == [("a", 3)]
