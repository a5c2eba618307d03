"""Helpers for running streaming queries and writing to sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillworks.session import set_defaults
from tillworks.storage.folders import read_folder
from tillworks.storage.paths import join_path
from tillworks.storage.versioned import VersionedTable

CHECKPOINT_FOLDER = "_checkpoint"
# State grows with the data, so keep it on disk in RocksDB and checkpoint only each batch's changes.
# Row count tracking is disabled because it requires a read before every write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_folder(
    df: DataFrame, target: str, trigger_interval: str | None
) -> DataFrame:
    """Append each row exactly once to a Parquet sink, whose commit log hides uncommitted files."""
    spark = df.sparkSession
    _run_streaming_query(
        spark,
        df.writeStream.format("parquet").option("path", target),
        target,
        trigger_interval,
    )
    return read_folder(spark, target, schema=df.schema)


def upsert_into_table(
    updates: DataFrame, key: str, target: str, trigger_interval: str | None
) -> DataFrame:
    """Upsert a streaming aggregate into a versioned table, writing only the changed rows."""
    table = VersionedTable(updates.sparkSession, target, updates.schema, (key,))
    for_each_batch(updates, table.add, "update", target, trigger_interval)
    return table.read()


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str,
    target: str,
    trigger_interval: str | None,
) -> None:
    """Call `process_batch(batch_df, batch_id)` per batch. A restart may replay the last batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    _run_streaming_query(df.sparkSession, writer, target, trigger_interval)


def _run_streaming_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: str,
    trigger_interval: str | None,
) -> None:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config at startup, so these defaults can be unset afterwards.
    temp_conf_keys = set_defaults(spark, STATE_STORE_SETTINGS)
    try:
        query = writer.option(
            "checkpointLocation", join_path(target, CHECKPOINT_FOLDER)
        ).start()
    finally:
        for key in temp_conf_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
