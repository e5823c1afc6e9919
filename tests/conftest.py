"""Shared fixtures for the Spark session and raw test data directories."""

import os
from pathlib import Path

import pytest

from panelkit.session import local_session
from tests import odd_rows
from tests.builders import write_tables
from tests.compare import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory with the sample tables plus the edge-case rows from :mod:`tests.odd_rows`."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.ROWS, sample_dir)


@pytest.fixture
def tables_of(tmp_path_factory):
    """Return a factory that writes the given rows to a new data directory, leaving other tables empty."""

    def create_data_dir(**rows_by_table) -> str:
        return write_tables(
            tmp_path_factory.mktemp("tables"), dict.fromkeys(TABLES, ()) | rows_by_table
        )

    return create_data_dir
