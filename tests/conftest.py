import os
from pathlib import Path

import pytest

from tests.hostile import write_adversarial_tables
from tracegrade.runtime.session import build_session
from tracegrade.sources.sinks import OutputDirectory


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(data_dir, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(Path(data_dir), target_dir)
    return str(target_dir)


@pytest.fixture
def output(spark, tmp_path) -> OutputDirectory:
    return OutputDirectory(spark, str(tmp_path / "output"))
