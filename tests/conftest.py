import os
from contextlib import chdir

import pytest

from frostline.session import HOT_KEY_ROWS, build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.broker import FakeBroker
from tests.support import create_isolated_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession started outside the repository, so that its Python workers cannot import the package.

    The session time zone has a DST transition within the test data's date range, to catch time zone dependence.
    """
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("frostline-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def skew_spark(spark):
    """A SparkSession with a low hot-key threshold, so that small inputs trigger skew handling."""
    return create_isolated_session(spark, {HOT_KEY_ROWS.key: 80})


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def broker(spark, awkward_dir, tmp_path):
    return FakeBroker(
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": 2}),
        awkward_dir,
        tmp_path,
    )
