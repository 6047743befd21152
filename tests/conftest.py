"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from clickforge.runtime import build_session
from clickforge.sources.stored import OutputFolder
from tests import support


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def as_if_large(spark):
    with support.large_table_routes(spark):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))
