"""Audits of the export folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, octet_length

from tillworks.functions.fields import field_count
from tillworks.operators.joins import lookup_join
from tillworks.operators.parsing import with_record_id
from tillworks.sources.lines import read_all_exports
from tillworks.storage.workspace import materialize


def export_file_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Report line, byte and field counts per data file in an export root, to check completeness."""
    return (
        read_all_exports(spark, source)
        .withColumns({"fields": field_count("value"), "bytes": octet_length("value")})
        .groupBy("folder", "file_name")
        .agg(
            count("*").alias("line_num"),
            count_if(col("bytes") == 0).alias("empty_line_num"),
            F.sum(col("bytes") + 1).alias("byte_num"),
            F.min("fields").alias("min_fields"),
            F.max("fields").alias("max_fields"),
        )
    )


def repeated_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate ids within each export folder, which would inflate joins and counts.

    `version_num` counts distinct lines, so 1 means exact duplicates. Most ids are unique, so ids
    are counted first and lines are compared only for the duplicated ones.
    """
    key_columns = ["folder", "record_id"]
    lines = with_record_id(read_all_exports(spark, source))
    line_counts = lines.groupBy(key_columns).agg(count("*").alias("line_num"))
    duplicate_keys = materialize(line_counts.filter("line_num > 1"), "repeated-ids")
    return (
        lookup_join(lines, duplicate_keys, key_columns, "inner")
        .groupBy(*key_columns, "line_num")
        .agg(
            count_distinct("value").alias("version_num"),
            count_distinct("file_name").alias("file_num"),
        )
    )
