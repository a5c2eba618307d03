"""Order change history, modeled as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from tillworks.operators.parsing import get_latest_records
from tillworks.schemas import EXPORT_SCHEMAS
from tillworks.sources.lines import LineSource, read_lines
from tillworks.storage.folders import publish

TRACKED_COLUMNS = ("order_date", "order_customer_id", "order_status")


def order_version_history(
    spark: SparkSession, source: LineSource, target: str | None = None
) -> DataFrame:
    """Publish every version of each order, with the range of export files in which it was valid.

    A version starts at `from_file`, where the order first appears or differs from its previous
    record, and ends before `until_file`, which is null for the current version. Lines are first
    deduplicated per order and file, which keeps windows small for heavily duplicated orders.
    """
    lines = read_lines(spark, source, "orders")
    order_window = Window.partitionBy("order_id").orderBy("file_name")
    state = struct(*TRACKED_COLUMNS)
    versions = (
        get_latest_records(lines, EXPORT_SCHEMAS["orders"], per_file=True)
        .withColumn("is_repeat", state.eqNullSafe(lag(state).over(order_window)))
        .filter("NOT is_repeat")
        .select(
            "order_id",
            row_number().over(order_window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("file_name").alias("from_file"),
            lead("file_name").over(order_window).alias("until_file"),
        )
    )
    return publish(versions, target)
