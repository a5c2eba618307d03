"""Word counting and line splitting for free text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, posexplode, split

WORD_SEPARATOR = " "


def count_words(lines: DataFrame) -> DataFrame:
    """Return each `word` and its `count` for a batch or streaming DataFrame of lines.

    Lines are split on single spaces, so consecutive spaces produce an empty word.
    """
    words = lines.select(explode(split("value", WORD_SEPARATOR)).alias("word"))
    return words.groupBy("word").count()


def split_into_lines(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per line with a 1-based `line_no`, dropping null text."""
    other_columns = [name for name in df.columns if name != column]
    exploded = df.select(
        *other_columns, posexplode(split(column, "\n")).alias("line_no", "line")
    )
    return exploded.withColumn("line_no", col("line_no") + 1)
