import os
from pathlib import Path

import pytest

from linkmill import build_session
from tests import odd_tables, worked_example
from tests.tables import DataFolder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "linkmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the generated sample dataset of about 1,000 companies."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """An empty folder for input tables."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset with edge-case rows in every input table."""
    folder = DataFolder(tmp_path_factory.mktemp("odd"))
    for name, rows in odd_tables.TABLES.items():
        folder.land(name, rows)
    return folder.path


@pytest.fixture(scope="session")
def worked_dir(spark, tmp_path_factory) -> str:
    """Path to the worked example dataset, which has hand-computed expected results."""
    folder = DataFolder(tmp_path_factory.mktemp("worked"))
    for name, rows in worked_example.TABLES.items():
        folder.land(name, rows)
    return folder.path


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset in which every input table is empty."""
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for name in odd_tables.TABLES:
        folder.land(name, [])
    return folder.path


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
