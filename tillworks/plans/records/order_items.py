"""Typed and lenient parsing of the order items export."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.parsing import split_lines_lenient, parse_lines
from tillworks.schemas import EXPORT_SCHEMAS
from tillworks.sources.lines import LineSource, read_lines

ORDER_ITEMS_SCHEMA = EXPORT_SCHEMAS["order_items"]


def order_items_typed(
    spark: SparkSession, source: LineSource, strict: bool = False
) -> DataFrame:
    """Parse item lines into typed columns; malformed fields become null, or raise if `strict`."""
    return parse_lines(
        read_lines(spark, source, "order_items"), ORDER_ITEMS_SCHEMA, strict=strict
    )


def order_items_loose_fields(spark: SparkSession, source: LineSource) -> DataFrame:
    """Split each item line into six non-null string columns, for inspecting malformed records."""
    return split_lines_lenient(
        read_lines(spark, source, "order_items"), ORDER_ITEMS_SCHEMA.names
    )
