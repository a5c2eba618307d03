"""Parse order export lines into records. All functions support batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.operators.parsing import get_latest_records, parse_lines
from tillworks.schemas import COMPLETE, EXPORT_SCHEMAS, ORDER_RECORD_SCHEMA


def parse_order_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line into a record with four string fields."""
    return parse_lines(lines, ORDER_RECORD_SCHEMA, strict=strict)


def parse_completed_orders(lines: DataFrame) -> DataFrame:
    """Return the order records whose status is exactly COMPLETE."""
    # Prefilter by substring to avoid splitting most non-matching lines.
    candidates = lines.filter(col("value").contains(COMPLETE))
    return parse_order_records(candidates).filter(col("status") == COMPLETE)


def with_count_marker(records: DataFrame) -> DataFrame:
    """Add `marker`, a constant 1 that downstream consumers sum to count orders."""
    return records.withColumn("marker", lit(1))


def get_latest_orders(lines: DataFrame) -> DataFrame:
    """Return the latest record per order. Orders are redelivered when their status changes."""
    return get_latest_records(lines, EXPORT_SCHEMAS["orders"])
