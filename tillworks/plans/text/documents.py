"""Preprocessing of multi-line documents for line-based parsing."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.words import split_into_lines
from tillworks.schemas import DOCUMENT_SCHEMA
from tillworks.sources.archive import read_archived


def document_lines(spark: SparkSession, source: str) -> DataFrame:
    """Explode each archived document into one row per line.

    Joining a document's lines with line feeds restores its original text.
    """
    return split_into_lines(
        read_archived(spark, source, "documents", DOCUMENT_SCHEMA), "text"
    )
