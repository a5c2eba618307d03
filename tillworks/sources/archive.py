"""Readers for archives: folders with one Parquet table, `<name>.parquet`, per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.storage.paths import join_path, exists


def archive_path(archive: str, table: str) -> str:
    """Return the path of an archived table, which may be a single file or a folder."""
    return join_path(archive, f"{table}.parquet")


def is_archived(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether `source` is an archive containing the table."""
    return exists(spark, archive_path(source, table))


def read_archived(
    spark: SparkSession, archive: str, table: str, schema: StructType
) -> DataFrame:
    """Read an archived table with an explicit schema."""
    return spark.read.schema(schema).parquet(archive_path(archive, table))
