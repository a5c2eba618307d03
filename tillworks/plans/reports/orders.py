"""Order reports covering customers, items, revenue and statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lit

from tillworks.functions.dates import to_calendar_date, to_year_month
from tillworks.functions.money import coalesce_zero, total
from tillworks.operators.customers import with_customer_name, with_order_amount
from tillworks.operators.joins import lookup_join
from tillworks.operators.order_lines import get_latest_orders
from tillworks.schemas import COMPLETE
from tillworks.sources.lines import LineSource, read_lines
from tillworks.sources.tables import TableSource, read_table

ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "subtotal")


def orders_with_customer_name(spark: SparkSession, source: TableSource) -> DataFrame:
    """Add the customer's first name to each order, using a placeholder for unmatched customers."""
    orders = read_table(spark, source, "orders", "order_id", "customer_id")
    customers = read_table(spark, source, "customers", "customer_id", "customer_fname")
    return with_customer_name(orders, customers)


def order_items_with_customer(spark: SparkSession, source: TableSource) -> DataFrame:
    """Add the customer ID to each order item; `order_found` flags whether its order exists."""
    items = read_table(spark, source, "order_items", *ITEM_COLUMNS)
    orders = read_table(spark, source, "orders", "order_id", "customer_id")
    joined = lookup_join(items, orders.withColumn("order_found", lit(True)), "order_id")
    return joined.select(*ITEM_COLUMNS, "order_found", "customer_id").fillna(
        {"order_found": False}
    )


def order_totals(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each order's item count, unit count and amount; all are 0 if it has no items."""
    items = read_table(spark, source, "order_items", "order_id", "quantity", "subtotal")
    totals = items.groupBy("order_id").agg(
        count("*").alias("item_num"),
        F.sum("quantity").alias("unit_num"),
        F.sum("subtotal").alias("order_total"),
    )
    return (
        read_table(spark, source, "orders", "order_id", "customer_id")
        .join(totals, "order_id", "left")
        .fillna({"item_num": 0, "unit_num": 0})
        .withColumn("order_total", coalesce_zero("order_total"))
    )


def daily_completed_revenue(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute the daily order count, distinct customer count and revenue for completed orders.

    Orders without a date are grouped under a null `order_day`.
    """
    columns = ("order_id", "order_date", "customer_id", "order_status")
    orders = read_table(
        spark, source, "orders", *columns, where=col("order_status") == COMPLETE
    )
    items = read_table(spark, source, "order_items", "order_id", "subtotal")
    return (
        with_order_amount(orders, items)
        .groupBy(to_calendar_date("order_date").alias("order_day"))
        .agg(
            count("*").alias("order_num"),
            count_distinct("customer_id").alias("customer_num"),
            total("amount").alias("revenue"),
        )
    )


def order_status_by_month(spark: SparkSession, source: LineSource) -> DataFrame:
    """Compute the count and share of each month's exported orders by latest status."""
    status_counts = (
        get_latest_orders(read_lines(spark, source, "orders"))
        .groupBy(to_year_month("order_date").alias("order_month"), "order_status")
        .agg(count("*").alias("order_num"))
    )
    # Status is free text, so its cardinality is unbounded. The monthly totals are safe to
    # broadcast because four-digit years span only 108,000 months.
    monthly_totals = (
        status_counts.groupBy("order_month")
        .agg(F.sum("order_num"))
        .toDF("month", "month_num")
    )
    return status_counts.join(
        broadcast(monthly_totals), expr("order_month <=> month")
    ).selectExpr(*status_counts.columns, "order_num / month_num AS share")
