"""Word counts over the user logs. Words are matched exactly, and empty tokens are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc

from tillworks.operators.ranking import top_n
from tillworks.operators.words import count_words
from tillworks.sources.lines import LineSource, read_lines
from tillworks.storage.folders import publish


def log_word_count(spark: SparkSession, source: LineSource) -> DataFrame:
    """Count the occurrences of each word in a log file or folder."""
    return count_words(read_lines(spark, source, "logs"))


def log_word_count_export(
    spark: SparkSession, source: LineSource, target: str | None = None
) -> DataFrame:
    """Save the word counts to a new text folder, as unquoted lines of the form 'word, count'."""
    lines = log_word_count(spark, source).select(
        concat_ws(", ", "word", "count").alias("value")
    )
    return publish(lines, target, "text")


def top_log_words(
    spark: SparkSession, source: LineSource, count: int = 100
) -> DataFrame:
    """Return the `count` most frequent words with their share of the total word count.

    Ties are broken lexicographically.
    """
    counts = log_word_count(spark, source)
    share = col("count") / counts.agg(F.sum("count")).scalar()
    return top_n(counts, count, desc("count"), "word").withColumn("share", share)
