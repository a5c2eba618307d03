"""The shared work folder for intermediate tables and outputs with no explicit target."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import SettingsError
from tillworks.session import set_defaults
from tillworks.storage.paths import join_path, remove, remove_at_exit

WORK_FOLDER_SETTING = "spark.checkpoint.dir"
# By default, shuffle files stay on disk until their plan is garbage-collected, and long strings are
# sent to Python in 64 MB Arrow batches, with the JVM and the worker each buffering several.
LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}

Materializer = Callable[[DataFrame, str], DataFrame]


def get_work_folder(spark: SparkSession) -> str:
    """Return the shared work folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(WORK_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {WORK_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the work folder."""
    return join_path(get_work_folder(spark), "tillworks", _unique_name(label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the work folder and read it back, truncating its lineage.

    The data is computed once, survives executor loss, and gives Spark accurate size statistics for
    choosing a join strategy. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_work_path(spark, label)
    rows.write.parquet(folder)
    remove_at_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a scoped version of `materialize` that limits resource usage in multi-step jobs.

    Each step's shuffle files are deleted once its table is written. The tables are deleted when
    the context exits.
    """
    scratch_root = new_work_path(spark, "scratch")

    def materialize_scratch(rows: DataFrame, label: str) -> DataFrame:
        folder = join_path(scratch_root, _unique_name(label))
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    try:
        with frugally(spark):
            yield materialize_scratch
    finally:
        remove(spark, scratch_root)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any LOW_RESOURCE_SETTINGS not already set on the session."""
    applied_keys = set_defaults(spark, LOW_RESOURCE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillworks-")
