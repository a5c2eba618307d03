"""Incrementally update a persisted customer summary without reprocessing earlier orders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, zeroifnull

from tillworks.functions.money import total
from tillworks.operators.customers import (
    join_purchases,
    spend_by_product,
    filter_orders_with_customer,
)
from tillworks.schemas import INTEGER, TOTAL, build_schema
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.paths import join_path
from tillworks.storage.versioned import VersionedTable
from tillworks.storage.workspace import new_work_path, scratch_tables

ORDER_CUSTOMER_SCHEMA = build_schema(order_id=INTEGER, customer_id=INTEGER)
CUSTOMER_PRODUCT_SCHEMA = build_schema(customer_id=INTEGER, product_id=INTEGER)
SUMMARY_SCHEMA = build_schema(
    customer_id=INTEGER, order_num=INTEGER, total_spend=TOTAL, product_num=INTEGER
)


class CustomerLedger:
    """The customer summary and its incremental state: processed orders and customer-product pairs.

    Each batch writes the same version of all three tables, the summary last, and reads only
    earlier versions. A partially written batch is therefore superseded by the next one. Only rows
    relevant to the batch are read back, and only new or changed rows are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.orders = VersionedTable(
            spark, join_path(path, "orders"), ORDER_CUSTOMER_SCHEMA
        )
        self.bought = VersionedTable(
            spark, join_path(path, "bought"), CUSTOMER_PRODUCT_SCHEMA
        )
        self.summary = VersionedTable(
            spark, join_path(path, "summary"), SUMMARY_SCHEMA, key=("customer_id",)
        )

    def merge(self, orders: DataFrame, items: DataFrame) -> None:
        """Merge a batch of orders and their matching `items` into the summary.

        Orders that were already processed are skipped, so the merge is idempotent.
        """
        version = self.summary.last_version() + 1
        with scratch_tables(orders.sparkSession) as materializer:
            new_orders = self.orders.add_unseen(orders, version, "order_id")
            product_spend = materializer(
                spend_by_product(join_purchases(items, new_orders)), "product-spend"
            )
            self.book(new_orders, product_spend, version)

    def book(
        self, new_orders: DataFrame, product_spend: DataFrame, version: int
    ) -> None:
        """Add new orders and new spend (one row per customer and product) to the summary."""
        pairs = product_spend.select(*CUSTOMER_PRODUCT_SCHEMA.names).dropna()
        first_purchases = self.bought.add_unseen(
            pairs, version, *CUSTOMER_PRODUCT_SCHEMA.names
        )
        deltas = _union_by_name(
            filter_orders_with_customer(new_orders).selectExpr(
                "customer_id", "1L AS order_num"
            ),
            product_spend.selectExpr("customer_id", "subtotal AS total_spend"),
            first_purchases.selectExpr("customer_id", "1L AS product_num"),
        )
        previous_totals = self.summary.read_for(deltas, "customer_id", before=version)
        updated_totals = (
            _union_by_name(previous_totals, deltas.withColumn("in_batch", lit(True)))
            .groupBy("customer_id")
            .agg(
                zeroifnull(F.sum("order_num")).alias("order_num"),
                total("total_spend").alias("total_spend"),
                zeroifnull(F.sum("product_num")).alias("product_num"),
                bool_or("in_batch").alias("in_batch"),
            )
            .filter("in_batch")
        )
        self.summary.add(updated_totals, version)


def update_customer_summary(
    spark: SparkSession, source: TableSource, target: str | None = None
) -> DataFrame:
    """Incrementally update the customer summary at `target` with the orders in `source`.

    `source` may contain only new orders and their items, or earlier ones too. Each order is
    processed once, with the items available at that time; for late-arriving items, use
    stream_customer_summary.
    """
    ledger = CustomerLedger(spark, target or new_work_path(spark, "customer-ledger"))
    ledger.merge(
        read_table(spark, source, "orders", "order_id", "customer_id"),
        read_table(spark, source, "order_items", "order_id", "product_id", "subtotal"),
    )
    return ledger.summary.read()


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
