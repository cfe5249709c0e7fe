"""Shared fixtures: the Spark session and the input extracts."""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallylake.session import build_session
from tallylake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_extract

# The suite runs thousands of tiny Spark jobs, so tune the JVM for fast warm-up rather than peak throughput.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
    # Hadoop spawns a subprocess for every local file it creates.
    *(
        ["-Djdk.lang.Process.launchMechanism=VFORK", "-XX:+UseTransparentHugePages"]
        if sys.platform == "linux"
        else []
    ),
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with DST and a half-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow two attempts per task, so failed tasks are retried as they would be after executor loss.
    session = build_session("tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extract sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))
