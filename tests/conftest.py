from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_archive import write_dirty_archive
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Test inputs are tiny, so compilation dominates the run time.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        # Use a non-UTC zone to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_ansi_mode(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    archive_dir = tmp_path_factory.mktemp("odd-archive")
    write_dirty_archive(archive_dir)
    return str(archive_dir)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    archive_dir = tmp_path_factory.mktemp("empty-archive")
    write_dirty_archive(archive_dir, size=0)
    return str(archive_dir)
