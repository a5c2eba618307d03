"""Customer metrics computed from orders (`order_id`, `customer_id`) and their items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillworks.functions.money import total
from tillworks.operators.joins import lookup_join
from tillworks.schemas import UNKNOWN_CUSTOMER


def filter_orders_with_customer(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null `customer_id`."""
    return orders.filter("customer_id IS NOT NULL")


def join_purchases(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join items to their orders, excluding orders without a customer."""
    return lookup_join(items, filter_orders_with_customer(orders), "order_id", "inner")


def with_order_amount(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add `amount`, the sum of each order's subtotals; null if it has none."""
    amounts = items.groupBy("order_id").agg(F.sum("subtotal").alias("amount"))
    return orders.join(amounts, "order_id", "left")


def customer_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute `order_num` and `total_spend` for each customer with an order."""
    return (
        with_order_amount(filter_orders_with_customer(orders), items)
        .groupBy("customer_id")
        .agg(count("*").alias("order_num"), total("amount").alias("total_spend"))
    )


def spend_by_product(purchases: DataFrame) -> DataFrame:
    """Sum `subtotal` per customer and product."""
    return purchases.groupBy("customer_id", "product_id").agg(
        F.sum("subtotal").alias("subtotal")
    )


def summarize_customers(orders: DataFrame, product_spend: DataFrame) -> DataFrame:
    """Compute `order_num`, `total_spend` and `product_num` from orders and `spend_by_product`.

    The two inputs have different grains. Using a union instead of a join keeps orders without
    items, avoids double counting orders, and lets one partial aggregation handle customer skew.
    """
    return (
        filter_orders_with_customer(orders)
        .unionByName(product_spend, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("order_num"),
            total("subtotal").alias("total_spend"),
            count("product_id").alias("product_num"),
        )
    )


def with_customer_name(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_name`: the first name, even if null, or UNKNOWN_CUSTOMER if unmatched."""
    joined = lookup_join(df, customers.withColumn("on_file", lit(True)), "customer_id")
    name = when(col("on_file"), col("customer_fname")).otherwise(UNKNOWN_CUSTOMER)
    return joined.select(*df.columns, name.alias("customer_name"))
