"""Queries over the orders export, parsed as four strings: order ID, date, customer ID, status."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import DATE_FUNCTION, register_date_function
from tillworks.operators.order_lines import parse_order_records
from tillworks.operators.parsing import with_record_id, parse_lines
from tillworks.operators.ranking import top_n
from tillworks.schemas import ORDER_RECORD_SCHEMA
from tillworks.sources.lines import LineSource, read_lines


def query_orders(spark: SparkSession, source: LineSource, sql: str) -> DataFrame:
    """Register the `orders` temp view and the `datetime_to_date` function, then run `sql`."""
    parse_order_records(read_lines(spark, source, "orders")).createOrReplaceTempView(
        "orders"
    )
    register_date_function(spark)
    return spark.sql(sql)


def orders_per_customer_from_files(
    spark: SparkSession, source: LineSource
) -> DataFrame:
    """Count order lines per raw customer ID string, so '7' and '007' are distinct keys."""
    sql = "SELECT customer_id, count(*) AS order_num FROM orders GROUP BY customer_id"
    return query_orders(spark, source, sql)


def order_date_conversion(spark: SparkSession, source: LineSource) -> DataFrame:
    """Truncate each order line's timestamp to a date; invalid timestamps become null."""
    columns = f"order_id, {DATE_FUNCTION}(order_date) AS order_day, customer_id, status"
    return query_orders(spark, source, f"SELECT {columns} FROM orders")


def first_orders(spark: SparkSession, source: LineSource, count: int = 10) -> DataFrame:
    """Preview the first `count` lines with a valid ID, deterministically ranked by ID then text."""
    lines = with_record_id(read_lines(spark, source, "orders")).select(
        "record_id", "value"
    )
    first_lines = top_n(lines, count, "record_id", "value")
    return parse_lines(
        first_lines, ORDER_RECORD_SCHEMA, keep=["place", "record_id"]
    ).selectExpr(
        "place", "record_id AS order_id", "order_date", "customer_id", "status"
    )
