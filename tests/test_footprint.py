"""Tests for the disk and memory footprint of the jobs' writes."""

import gzip
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from panelkit.operators import execution
from panelkit.plans import archive, rates
from panelkit.session import overridden
from panelkit.sources.csv_files import read_typed_csv
from panelkit.sources.landing import FORMATS, LandingArea
from panelkit.sources.warehouse import Warehouse
from panelkit.streaming.rates import QuarterlyRateTracker, RateChangeTracker
from tests.builders import LATE, OLD, hpi_row, cpi_row, rate_row, table, collect_sorted


@pytest.fixture
def daily_dir(tables_of):
    daily_rates = [
        rate_row("K", str(date(2014, 1, 1) + timedelta(n)), str(n % 2))
        for n in range(1000)
    ]
    hpi = hpi_row("1", "00", OLD, ["100"])
    cpi = cpi_row("01", "01", OLD, ["50"])
    return tables_of(hpi_wide=[hpi], cpi_wide=[cpi], rate_feed=daily_rates)


def read_compressed_lines(directory) -> list[str]:
    """Return the data lines of a gzipped CSV directory, asserting a compression ratio above 4:1."""
    compressed = [path.read_bytes() for path in sorted(Path(directory).rglob("part-*"))]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert 4 * sum(map(len, compressed)) < sum(map(len, decompressed))
    return [
        line for content in decompressed for line in content.decode().splitlines()[1:]
    ]


def test_csv_export_is_compressed_and_round_trips(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    df = spark.range(2000).selectExpr("id", "'Per cent a year, at midday' AS label")
    warehouse.write_csv("facts", df)
    path = warehouse.complete_path("facts", "csv")
    assert len(read_compressed_lines(path)) == 2000
    assert collect_sorted(
        read_typed_csv(spark, path, "id bigint, label string")
    ) == collect_sorted(df)


def test_landing_in_both_formats_shuffles_once(spark, tmp_path, monkeypatch, capsys):
    original_save = DataFrameWriter.save

    def explain_and_save(writer, *args):
        writer._df.explain()
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    landing = LandingArea(spark, str(tmp_path))
    df = table(
        spark,
        "code string, snapshot_tag string",
        [("01", OLD), ("", LATE), (" 3", OLD)],
    )
    landing.land("hpi", df.coalesce(1))
    assert capsys.readouterr().out.count("Exchange") == 1
    for file_format in FORMATS:
        assert collect_sorted(
            landing.read_history("hpi", file_format)
        ) == collect_sorted(df)


def test_archive_stays_compressed_when_snapshot_is_reingested(
    spark, daily_dir, tmp_path
):
    inventory = archive.land_raw_snapshots(spark, daily_dir, str(tmp_path)).filter(
        "dataset = 'policy_rate'"
    )
    assert collect_sorted(inventory, "file_format", "row_count") == [
        ("csv", 1000),
        ("parquet", 1000),
    ]
    assert len(read_compressed_lines(tmp_path / "raw/policy_rate/csv")) == 1000


def test_latest_snapshot_is_read_from_compressed_csv(spark, daily_dir, tmp_path):
    landing = LandingArea(spark, str(tmp_path))
    landing.land(
        "policy_rate", spark.read.parquet(f"{daily_dir}/rate_feed.parquet"), ["csv"]
    )
    assert len(read_compressed_lines(tmp_path)) == 1000
    totals = archive.snapshot_totals(landing, ["policy_rate"])
    assert collect_sorted(totals) == [("policy_rate", OLD, "csv", 1000, 1000, 500)]


def test_version_history_task_count_scales_with_row_count(
    spark, daily_dir, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 50)
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        history = rates.rate_version_history(spark, daily_dir)
    rows_per_task = [
        n
        for (n,) in collect_sorted(
            history.groupBy("_metadata.file_name").count(), "count"
        )
    ]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) <= 125


def explain_rate_correction(
    spark, job, target, method_name, monkeypatch, capsys
) -> str:
    """Apply three daily rates, then a correction, and return the plan for its write to ``target``."""
    schema = "series_id string, date date, rate double, snapshot_tag string"
    days = date(2020, 1, 1), date(2020, 4, 1), date(2020, 7, 1)
    job.apply(table(spark, schema, [("K", day, 1.0, OLD) for day in days]), 0)
    original_write = getattr(target, method_name)

    def explain_and_write(batch_id, df, *args):
        df.explain()
        original_write(batch_id, df, *args)

    monkeypatch.setattr(target, method_name, explain_and_write)
    job.apply(table(spark, schema, [("K", day, 2.0, LATE) for day in days[::2]]), 1)
    return capsys.readouterr().out


def test_events_are_recomputed_without_shuffling_by_date(
    spark, tmp_path, monkeypatch, capsys
):
    job = RateChangeTracker(spark, str(tmp_path))
    plan = explain_rate_correction(
        spark, job, job.events, "replace", monkeypatch, capsys
    )
    assert not re.search(r"hashpartitioning\(series_id#\d+, date", plan)
    assert collect_sorted(job.events.read(), "delta_rate") == [(-1,), (1,)]


def test_upserts_only_changed_quarters_without_shuffling_by_date(
    spark, tmp_path, monkeypatch, capsys
):
    job = QuarterlyRateTracker(spark, str(tmp_path))
    plan = explain_rate_correction(
        spark, job, job.quarters, "upsert", monkeypatch, capsys
    )
    assert "WindowGroupLimit" not in plan
    assert plan.count("REPARTITION_BY_COL") == 1
    assert collect_sorted(job.quarters.changes([1]), "quarter", "policy_rate_end") == [
        ("2020Q1", 2),
        ("2020Q3", 2),
    ]


def test_landing_skips_shuffle_when_input_is_clustered_by_tag(
    spark, tmp_path, monkeypatch, capsys
):
    original_save = DataFrameWriter.save

    def explain_and_save(writer, *args):
        writer._df.explain()
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    landing = LandingArea(spark, str(tmp_path))
    tag_expr = "concat(20240101 + id div 5, '_0900') AS snapshot_tag"
    df = spark.range(60, numPartitions=2).selectExpr("string(id) AS code", tag_expr)
    landing.land("hpi", df)
    assert "Exchange" not in capsys.readouterr().out
    assert len(list(tmp_path.rglob("part-*"))) == 12 * len(FORMATS)
    for file_format in FORMATS:
        assert collect_sorted(
            landing.read_history("hpi", file_format)
        ) == collect_sorted(df)


def test_landing_does_not_sort_by_tag(spark, tmp_path, monkeypatch):
    original_save, plans = DataFrameWriter.save, []
    ddl_clauses = (
        f"USING csv PARTITIONED BY (snapshot_tag) LOCATION '{tmp_path}/planned'"
    )
    spark.sql(
        f"CREATE TABLE planned_landing (code string, snapshot_tag string) {ddl_clauses}"
    )

    def explain_and_save(writer, *args):
        explain_sql = "EXPLAIN INSERT INTO planned_landing SELECT * FROM {rows}"
        plans.append(
            writer._df.sparkSession.sql(explain_sql, rows=writer._df).first()[0]
        )
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    landing = LandingArea(spark, f"{tmp_path}/raw")
    df = table(
        spark,
        "code string, snapshot_tag string",
        [("01", OLD), ("02", LATE), ("03", OLD)],
    )
    landing.land("hpi", df, ["csv"])
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in plans] == [(True, False)]
    assert collect_sorted(landing.read(landing.resolve("hpi"))) == [("02", LATE)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
