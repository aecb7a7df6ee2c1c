"""Shared SparkSession and test data fixtures."""

import os

import pytest

from cellcast.session import create_session
from tests.builders import make_dirty_tables, write_data_folder
from tests.support import LARGE_TABLE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def untidy_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("untidy"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield
