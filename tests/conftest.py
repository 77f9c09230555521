"""Shared fixtures for the Spark session and landing directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brinkwatch import build_session
from brinkwatch.schemas import LANDING_SCHEMAS
from tests.odd_rows import edge_case_rows
from tests.support import copy_landing_tables, append_landing_file


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A non-UTC Spark session with partition coalescing disabled, to expose time zone and partitioning bugs."""
    overrides = {
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with build_session(local_cores=4, overrides=overrides) as session:
        yield session


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A landing directory with about ten issuers."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A landing directory with about a hundred issuers, enough for statistical assertions."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A copy of ``small_dir`` with edge-case rows appended to each table."""
    landing_dir = tmp_path_factory.mktemp("odd")
    copy_landing_tables(small_dir, landing_dir, *LANDING_SCHEMAS)
    for table_name, rows in edge_case_rows().items():
        append_landing_file(landing_dir, table_name, rows)
    return str(landing_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A landing directory in which every table is empty except the risk models and the lexicon."""
    landing_dir = tmp_path_factory.mktemp("empty")
    copy_landing_tables(small_dir, landing_dir, "risk_models", "lexicon")
    for table_name in LANDING_SCHEMAS:
        append_landing_file(landing_dir, table_name, [])
    return str(landing_dir)
