from __future__ import annotations

import os

import pytest

from epitally.session import build_session
from tests.awkward import make_edge_case_tables, make_minimal_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset with about 400 locations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tiny"), make_minimal_tables(seed=9))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
