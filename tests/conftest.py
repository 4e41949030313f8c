"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from riskframe.session import get_session
from tests.awkward_data import write_edge_case_tables


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("riskframe tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with a few hundred applicants."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Dataset with enough applicants to train the models."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset large enough for the models to reach their full accuracy."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    """Copy of ``data_dir`` with NaNs, nulls, edge-case strings, duplicates and one very hot key."""
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("awkward"))
