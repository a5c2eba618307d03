"""Size estimates for partitioning and broadcast decisions. None of these triggers a Spark job."""

from pyspark.sql import DataFrame

MIN_PARTITIONS = 8
STORED_BYTES_PER_PARTITION = 16 * 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return `spark.sql.shuffle.partitions` for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(table: DataFrame) -> int:
    """Estimate a partition count for a stored table, which may be far smaller than the input."""
    num_partitions = estimate_size_in_bytes(table) // STORED_BYTES_PER_PARTITION
    return min(max(num_partitions, MIN_PARTITIONS), get_shuffle_partitions(table))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_in_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark derives from input file sizes."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_stored_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the input files for a plan that scans a single table."""
    return (
        df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
