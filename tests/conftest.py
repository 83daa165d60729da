"""Shared fixtures for the Spark session and the jobs' input data directories."""

import os
import time
from pathlib import Path

import pytest

from mobility_mart.session import create_session
from tests.tables import LARGE_SCALE_SETTINGS, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories: three scale factors, plus synthetic edge-case and empty datasets."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Force small tables to use large-table execution plans for one test."""
    configure(LARGE_SCALE_SETTINGS)
