"""Shared pytest fixtures, including the Spark session and the shop datasets."""

import uuid

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import EDGE_CASE_TABLES
from tests.support import write_archive
from tillworks.operators import joins
from tillworks.session import settings
from tillworks.sources.database import SETTING_PREFIX, Database
from tillworks.storage.versioned import VersionedTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with one task retry and a time zone whose DST change skips midnight."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd-shop"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty-shop"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: disable auto broadcast and treat repeated keys as hot keys."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def database(spark):
    """Yield a fresh in-memory Derby database in Spark's JVM, configured through session settings."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    with settings(
        spark, {SETTING_PREFIX + "url": url, SETTING_PREFIX + "connections": "4"}
    ):
        yield Database.from_settings(spark)


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that injects a failure before or after a named versioned table's next write."""
    original_write = VersionedTable._write

    def inject_failure(name, after_writing=False):
        def failing_write(table, *args):
            if not table.path.endswith(name):
                return original_write(table, *args)
            monkeypatch.setattr(VersionedTable, "_write", original_write)
            if after_writing:
                original_write(table, *args)
            raise ConnectionError("stopped for the test")

        monkeypatch.setattr(VersionedTable, "_write", failing_write)

    return inject_failure
