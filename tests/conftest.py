import os

import pytest

from riskframe.schemas import TABLES
from riskframe.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import add_input_file

# The tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler only adds overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_JIT_OPTIONS}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of sample tables used by most comparison tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a directory of small tables with hot keys, nulls, duplicates and malformed text."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a directory with an empty version of every input table."""
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        add_input_file(folder, table, [])
    return str(folder)


@pytest.fixture
def target(tmp_path):
    """Return a fresh output path for a job."""
    return str(tmp_path / "target")
