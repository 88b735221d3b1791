import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables
from tillflow.lake import Lake
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.outputs import Output


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone (half-hour offset, DST) must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topics" / "orders"))


@pytest.fixture
def output(lake):
    return Output.in_lake(lake, "monitors/under_test")


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sparse(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables_dir(request):
    """Return the dataset directory selected by ``parametrize_tables``."""
    return request.getfixturevalue(request.param)
