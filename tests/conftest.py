import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.samples import write_tables
from viewtide.session import build_session
from viewtide.sources import storage


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler is not worth its overhead on tiny datasets.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # viewfs://disk/data is accessible to Hadoop but not to Arrow.
        "spark.hadoop.fs.viewfs.mounttable.disk.link./data": tmp_path_factory.mktemp(
            "mounted"
        ).as_uri(),
    }
    # Use four cores and retry each failed task once.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def restart(monkeypatch):
    """Return a function that simulates a restart, so all stored data is treated as written by a previous run."""
    return lambda: monkeypatch.setattr(storage, "_own", set())


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case input tables with nulls, ties, duplicates and malformed files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
