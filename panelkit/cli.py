"""Command-line interface. Run ``python -m panelkit`` or pass ``panelkit/__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from panelkit import models, plans, streaming
from panelkit.plans import mart, rebuild, report, transform
from panelkit.session import cluster_session, local_session
from panelkit.sources.extracts import import_folder
from panelkit.sources.scratch import temporary_tables
from panelkit.sources.tables import DATASETS
from panelkit.sources.workspace import Workspace

_log = logging.getLogger(__name__)


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function):
        return False
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _get_dataset_prefixes(options: argparse.Namespace) -> dict[str, str]:
    return {dataset: getattr(options, f"{dataset}_prefix") for dataset in DATASETS}


def _import_files(workspace: Workspace, options: argparse.Namespace) -> None:
    for path in import_folder(
        workspace.raw, options.folder, _get_dataset_prefixes(options)
    ):
        _log.info("Landed %s", path)


def _transform(workspace: Workspace, options: argparse.Namespace) -> None:
    run = transform.run_transform(
        workspace, options.data_dir, options.stage, options.tag, options.series
    )
    run.validation_records().show(truncate=False)


def _snapshot(workspace: Workspace, options: argparse.Namespace) -> None:
    snapshot_args = (
        options.folder,
        options.tag,
        options.series,
        _get_dataset_prefixes(options),
    )
    mart.summarize(transform.transform_snapshot(workspace, *snapshot_args)).show()


def _mart(workspace: Workspace, options: argparse.Namespace) -> None:
    mart_df = mart.publish(
        workspace, build=options.build and options.build.read_text(encoding="utf-8")
    )
    workspace.reports.read("mart_summary").show()
    if options.validate:
        mart.validate(workspace, mart_df).show(vertical=True)
    if options.report:
        report.answer_all(mart_df, workspace.reports).show(truncate=False)
    for path in options.sql:
        workspace.spark.sql(path.read_text(encoding="utf-8")).show(truncate=False)
    destination = options.export_dir, options.export_name
    mart.export(
        workspace,
        mart_df,
        not options.no_parquet,
        *destination,
        plain=options.plain_csv,
    )


def _rebuild(workspace: Workspace, options: argparse.Namespace) -> None:
    run_id = time.time_ns() if options.run_id is None else options.run_id
    _log.info("If this rebuild stops, resume it with --run-id %d", run_id)
    stages = rebuild.Rebuild(workspace, options.data_dir, run_id).run(
        options.stop_after
    )
    _log.info("Finished the stages %s", stages)


def _compact_logs(workspace: Workspace, options: argparse.Namespace) -> None:
    for log in (workspace.audit, workspace.history):
        log.compact(timedelta(days=options.older_than_days))
        for folder in log.superseded_folders():
            print(folder)


def _run_job(workspace: Workspace, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": workspace.root} if accepts_output_dir else {}
    result = job(workspace.spark, options.data_dir, **job_kwargs)
    workspace.results.write(options.job, result).show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="panelkit", description="Build and query the quarterly mart."
    )
    parser.add_argument(
        "--workspace", required=True, help="folder for everything that the jobs store"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine and not under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(action=action)
        return command_parser

    import_parser = add_command(
        "import", _import_files, "land files named <prefix>_<tag>.csv or .parquet"
    )
    import_parser.add_argument("folder")

    transform_parser = add_command(
        "transform", _transform, "store the fact tables and the panel"
    )
    transform_parser.add_argument(
        "--data-dir", help="folder of raw tables; by default the landed files"
    )
    transform_parser.add_argument(
        "--stage", choices=[*transform.STAGES, "all"], default="all"
    )
    transform_parser.add_argument("--tag", help="ignore later snapshots")

    snapshot_parser = add_command(
        "snapshot",
        _snapshot,
        "transform exactly one snapshot, which every dataset must have",
    )
    snapshot_parser.add_argument(
        "--folder", help="folder of publishers' files; by default the landed ones"
    )
    snapshot_parser.add_argument("--tag", help="by default the greatest")
    for subparser in (import_parser, snapshot_parser):
        for dataset in DATASETS:
            subparser.add_argument(
                f"--{dataset.replace('_', '-')}-prefix", default=dataset
            )
    for subparser in (transform_parser, snapshot_parser):
        subparser.add_argument(
            "--series", help="rate series to use in place of the most observed one"
        )

    mart_parser = add_command(
        "mart", _mart, "publish and export the mart from the stored panel"
    )
    mart_parser.add_argument(
        "--build", type=Path, help="file with a query that defines the mart"
    )
    mart_parser.add_argument(
        "--validate", action="store_true", help="run the quality checks"
    )
    mart_parser.add_argument(
        "--report", action="store_true", help="answer the analyst questions"
    )
    mart_parser.add_argument(
        "--sql", type=Path, nargs="+", default=[], help="files of one statement each"
    )
    mart_parser.add_argument(
        "--no-parquet", action="store_true", help="export only CSV"
    )
    mart_parser.add_argument(
        "--plain-csv", action="store_true", help="never gzip the export, however long"
    )
    mart_parser.add_argument(
        "--export-dir", help="by default the workspace's exports folder"
    )
    mart_parser.add_argument(
        "--export-name", default=mart.MART, help="gives <name>.csv and <name>.parquet"
    )

    rebuild_parser = add_command(
        "rebuild", _rebuild, "run every stage, or resume a stopped rebuild"
    )
    rebuild_parser.add_argument("data_dir")
    rebuild_parser.add_argument("--run-id", type=int)
    rebuild_parser.add_argument("--stop-after", choices=rebuild.STEPS, default="export")

    compact_parser = add_command(
        "compact-logs",
        _compact_logs,
        "gather old log entries; print the unneeded folders",
    )
    compact_parser.add_argument("--older-than-days", type=float, default=1)

    run_parser = add_command(
        "run", _run_job, "run any job by name and store its result"
    )
    run_parser.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run_parser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    spark = local_session(options.cores) if options.cores else cluster_session()
    with temporary_tables(spark):
        options.action(Workspace(spark, options.workspace), options)
