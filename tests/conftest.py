"""Shared pytest fixtures."""

import os
from itertools import count
from pathlib import Path

import pytest

from beatwatch.operators import components
from beatwatch.session import build_session
from tests.builders import write_tables
from tests.village import generate_village_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("beatwatch tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def city():
    """Return the directory containing all input tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def town():
    """Return the directory containing all input tables at scale factor 0.001."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def village(tmp_path_factory):
    """Generate a synthetic dataset of incidents, events and stations, including edge cases."""
    return write_tables(tmp_path_factory.mktemp("village"), **generate_village_tables())


@pytest.fixture(params=["village", "town", "city"])
def place(request):
    """Parametrize a test over the three source datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source_of(tmp_path):
    """Return a factory that creates a source directory from lists of rows keyed by table name."""
    source_ids = count()
    return lambda **tables: write_tables(
        tmp_path / f"source-{next(source_ids)}", **tables
    )


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"
