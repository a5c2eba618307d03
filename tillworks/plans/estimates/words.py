"""Find frequent log words (heavy hitters) without shuffling the long tail of rare words."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.operators.heavy_words import summarize_words
from tillworks.sources.lines import LineSource, read_lines
from tillworks.storage.workspace import materialize


def approx_frequent_log_words(
    spark: SparkSession, source: LineSource, share: float = 0.001
) -> DataFrame:
    """Return all words with a relative frequency of at least `share`, and none below `share` / 2.

    Counts are never overestimated, and are underestimated by at most `total_words` * `share` / 4.
    """
    summaries = summarize_words(
        read_lines(spark, source, "logs"), counters=math.ceil(4 / share)
    )
    counts = summaries.groupBy("word").agg(F.sum("count").alias("count_estimate"))
    counts = materialize(counts, "word-summaries")
    return (
        counts.withColumn("total_words", counts.agg(F.sum("count_estimate")).scalar())
        .filter("word IS NOT NULL")
        .filter(col("count_estimate") >= col("total_words") * (share * 3 / 4))
    )
