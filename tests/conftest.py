from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from stallbook.session import build_session
from stallbook.sinks.store import Store

# Each example runs a Spark job over many values, so use only a few examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder under TEST_DATA_DIR to run on"
    )
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run all jobs on the sample and on no rows",
    )
    parser.addoption(
        "--odd-seed", default=1, type=int, help="the seed of the generated odd tables"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone enters DST within the test data's date range; results must not be affected."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(params=[pytest.param("sample", marks=pytest.mark.thorough), "odd"])
def data_dir(request) -> str:
    """Parametrize a test over small edge-case tables and, with ``--thorough``, the realistic sample dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))
