"""Queries over stored job output."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.storage.folders import read_folder
from tillworks.storage.versioned import VersionedTable


def query_folder(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    sql: str = "FROM records",
) -> DataFrame:
    """Register a Parquet, ORC, JSON, CSV or text folder as the temp view `records` and run `sql`.

    Columns are inferred from the files. CSV is read without a header, giving `_c0`, `_c1`, ...
    """
    read_folder(spark, folder, file_format).createOrReplaceTempView("records")
    return spark.sql(sql)


def stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of a versioned table maintained by a load or streaming job.

    `folder` is the job's target or, for the customer summary, its `summary` subfolder.
    """
    return VersionedTable.open(spark, folder).read()
