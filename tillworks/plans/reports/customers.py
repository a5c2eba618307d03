"""Customer reports on order frequency, spend and products purchased.

Items are attributed to their order's customer regardless of order status. Orphaned items and
orders without a customer ID are excluded. The customer need not exist in the customers table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count_distinct, desc

from tillworks.functions.money import total
from tillworks.operators.catalog import Catalog
from tillworks.operators.customers import (
    customer_spend,
    join_purchases,
    spend_by_product,
    summarize_customers,
    filter_orders_with_customer,
    with_customer_name,
)
from tillworks.operators.ranking import top_n
from tillworks.schemas import COMPLETE
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.workspace import materialize


def customer_summary(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each customer's order count, total spend and distinct product count, sorted by ID."""
    return compute_customer_measures(spark, source).orderBy("customer_id")


def compute_customer_measures(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute the unsorted customer summary for use by downstream jobs."""
    orders = read_table(spark, source, "orders", "order_id", "customer_id")
    items = read_table(
        spark, source, "order_items", "order_id", "product_id", "subtotal"
    )
    return summarize_customers(orders, spend_by_product(join_purchases(items, orders)))


def orders_per_customer(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count orders for each customer with at least one order."""
    orders = filter_orders_with_customer(
        read_table(spark, source, "orders", "customer_id")
    )
    return orders.groupBy("customer_id").agg(F.count("*").alias("order_num"))


def spend_per_customer(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each customer's order count and total spend.

    This is cheaper than `customer_summary`, which also counts distinct products.
    """
    orders = read_table(spark, source, "orders", "order_id", "customer_id")
    return customer_spend(
        orders, read_table(spark, source, "order_items", "order_id", "subtotal")
    )


def customer_product_pairs(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the distinct (customer, product) purchase pairs; refunds also count as purchases."""
    orders = read_table(spark, source, "orders", "order_id", "customer_id")
    items = read_table(spark, source, "order_items", "order_id", "product_id")
    purchases = join_purchases(items.filter("product_id IS NOT NULL"), orders)
    return purchases.select("customer_id", "product_id").distinct()


def products_per_customer(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the exact distinct product count for each customer with at least one purchase."""
    pairs = customer_product_pairs(spark, source)
    return pairs.groupBy("customer_id").agg(F.count("*").alias("product_num"))


def top_customers_by_spend(
    spark: SparkSession, source: TableSource, count: int = 10
) -> DataFrame:
    """Return the top `count` customers by spend with their names, breaking ties by lowest ID."""
    top_customers = top_n(
        spend_per_customer(spark, source), count, desc("total_spend"), "customer_id"
    )
    top_customers = materialize(top_customers, "top-customers")
    customers = read_table(spark, source, "customers", "customer_id", "customer_fname")
    # Broadcast the top `count` rows in a semi join to avoid shuffling the full customers table.
    enriched = with_customer_name(
        top_customers,
        customers.join(broadcast(top_customers), "customer_id", "left_semi"),
    )
    return enriched.select(
        "place", "customer_id", "customer_name", "order_num", "total_spend"
    )


def customer_department_spend(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute spend and distinct category and product counts per customer and department.

    Purchases with no matching department are grouped under a null `department_id`.
    """
    orders = read_table(spark, source, "orders", "order_id", "customer_id")
    items = read_table(
        spark, source, "order_items", "order_id", "product_id", "subtotal"
    )
    product_spend = spend_by_product(join_purchases(items, orders))
    enriched = Catalog.read(spark, source).place(product_spend, origin=items)
    return enriched.groupBy("customer_id", "department_id").agg(
        total("subtotal").alias("total_spend"),
        count_distinct("category_id").alias("category_num"),
        F.count("product_id").alias("product_num"),
    )


def customers_without_completed_orders(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Filter the customers table to those with no completed order, including any with no orders."""
    orders = read_table(
        spark, source, "orders", "customer_id", "order_date", "order_status"
    )
    order_history = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_num"),
        F.max("order_date").alias("last_order_date"),
        bool_or(col("order_status") == COMPLETE).alias("completed"),
    )
    return (
        read_table(spark, source, "customers", "customer_id", "customer_fname")
        .join(order_history, "customer_id", "left")
        .filter("completed IS NOT TRUE")
        .drop("completed")
        .fillna({"order_num": 0})
    )
