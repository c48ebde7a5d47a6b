import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from ridegauge.session import build_session, overridden
from ridegauge.storage.warehouse import Warehouse
from tests.samples import write_dirty_tables

# Inputs are tiny, so the optimizing JIT compiler would cost more time than it saves.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms1g -XX:MetaspaceSize=400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # On a local disk, these settings avoid spawning dozens of subprocesses per micro-batch.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_tables(tables, tmp_path_factory) -> str:
    """Return the path to a copy of the test tables with extra nulls and duplicate rows."""
    return write_dirty_tables(tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(overridden(spark, name, value))


@pytest.fixture
def no_broadcasts(setting) -> None:
    """Disable automatic broadcast joins to exercise the code paths used for large inputs."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
