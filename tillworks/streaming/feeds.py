"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillworks.schemas import DATABASE_SCHEMAS, LINE_SCHEMA
from tillworks.sources.archive import archive_path, is_archived
from tillworks.sources.lines import LINE_TABLES, with_file_name
from tillworks.sources.tables import archived_name, select_table_columns

# Limit the batch size on a large backlog so that an interruption loses little work.
FILES_PER_BATCH = 5000
# By default, Spark skips files modified more than a week before the newest file, which could
# drop late-arriving files that retain their original timestamps.
UNLIMITED_FILE_AGE = "36500d"


def stream_lines(
    spark: SparkSession, source: str, feed: str, files_per_batch: int
) -> DataFrame:
    """Stream text lines from a feed's directory or its archived table."""
    reader = _build_stream_reader(spark, files_per_batch)
    if is_archived(spark, source, LINE_TABLES[feed]):
        return _stream_archived(reader, source, LINE_TABLES[feed], LINE_SCHEMA)
    return with_file_name(reader.text(source, recursiveFileLookup=True), [source])


def stream_table(
    spark: SparkSession,
    archive: str,
    table: str,
    *columns: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream a database table's new rows from Parquet files in an archive."""
    reader = _build_stream_reader(spark, files_per_batch)
    df = _stream_archived(
        reader, archive, archived_name(table), DATABASE_SCHEMAS[table]
    )
    return select_table_columns(df, table, *columns)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _stream_archived(
    reader: DataStreamReader, archive: str, table: str, schema: StructType
) -> DataFrame:
    # A file stream requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.schema(schema).parquet(archive_path(archive, f"{{{table}}}"))
