"""Streaming word counts over log files."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.words import count_words
from tillworks.storage.workspace import new_work_path
from tillworks.streaming.feeds import FILES_PER_BATCH, stream_lines
from tillworks.streaming.runner import upsert_into_table


def stream_log_word_count(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of running word counts across all ingested log lines."""
    counts = count_words(stream_lines(spark, source, "logs", files_per_batch))
    return upsert_into_table(
        counts, "word", target or new_work_path(spark, "word-counts"), every
    )
