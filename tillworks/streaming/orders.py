"""Streaming jobs over order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit
from pyspark.sql.types import BooleanType, DateType

from tillworks.functions.dates import to_calendar_date
from tillworks.operators.order_lines import (
    parse_completed_orders,
    get_latest_orders,
    with_count_marker,
)
from tillworks.operators.parsing import parse_lines
from tillworks.schemas import COMPLETE, EXPORT_SCHEMAS, INTEGER, build_schema
from tillworks.storage.paths import join_path
from tillworks.storage.versioned import VersionedTable
from tillworks.storage.workspace import new_work_path, scratch_tables
from tillworks.streaming.feeds import FILES_PER_BATCH, stream_lines
from tillworks.streaming.runner import (
    append_to_folder,
    for_each_batch,
    upsert_into_table,
)

DAILY_COUNTS_SCHEMA = build_schema(
    order_day=DateType(), order_num=INTEGER, completed_num=INTEGER
)
ORDER_FACT_SCHEMA = build_schema(
    order_id=INTEGER, order_day=DateType(), is_completion=BooleanType()
)


def stream_completed_orders_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each completed order line, with a count marker of 1, to Parquet exactly once."""
    lines = stream_lines(spark, source, "orders", files_per_batch)
    completed = with_count_marker(parse_completed_orders(lines))
    return append_to_folder(
        completed, target or new_work_path(spark, "completed-orders"), every
    )


def stream_order_latest_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest record for each order; late-arriving files never overwrite newer data."""
    latest = get_latest_orders(stream_lines(spark, source, "orders", files_per_batch))
    return upsert_into_table(
        latest, "order_id", target or new_work_path(spark, "order-states"), every
    )


def stream_daily_order_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain distinct counts of orders and completed orders per order date.

    Late-arriving records update past days. Each batch is deduplicated against the facts stored
    by earlier batches, so duplicates do not affect the counts.
    """
    table = VersionedTable(
        spark, target or new_work_path(spark, "daily-orders"), DAILY_COUNTS_SCHEMA
    )
    facts_table = VersionedTable(
        spark, join_path(table.path, "facts"), ORDER_FACT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch_df.sparkSession) as materialize:
            new_facts = facts_table.add_unseen(
                materialize(_extract_order_facts(batch_df), "facts"),
                batch_id,
                *ORDER_FACT_SCHEMA.names
            )
        is_completion = col("is_completion")
        batch_counts = new_facts.groupBy("order_day").agg(
            count_if(~is_completion), count_if(is_completion)
        )
        daily_counts = (
            table.read(before=batch_id).union(batch_counts).groupBy("order_day").sum()
        )
        table.replace(daily_counts.toDF(*DAILY_COUNTS_SCHEMA.names), batch_id)

    lines = stream_lines(spark, source, "orders", files_per_batch)
    for_each_batch(lines, process_batch, "append", table.path, every)
    return table.read()


def _extract_order_facts(lines: DataFrame) -> DataFrame:
    """Return deduplicated facts: one per order and day, plus a completion fact if completed."""
    return (
        parse_lines(lines, EXPORT_SCHEMAS["orders"])
        .select(
            "order_id",
            to_calendar_date("order_date").alias("order_day"),
            explode(array(lit(False), col("order_status") == COMPLETE)),
        )
        .toDF(*ORDER_FACT_SCHEMA.names)
        .distinct()
        .dropna()
    )
