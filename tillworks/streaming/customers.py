"""Incremental customer summary built from the orders and order items streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillworks.functions.money import total
from tillworks.operators.customers import filter_orders_with_customer
from tillworks.operators.joins import lookup_join
from tillworks.plans.loads.ledger import ORDER_CUSTOMER_SCHEMA, CustomerLedger
from tillworks.schemas import INTEGER, TOTAL, build_schema
from tillworks.storage.paths import join_path
from tillworks.storage.versioned import VersionedTable
from tillworks.storage.workspace import new_work_path, scratch_tables
from tillworks.streaming.feeds import stream_table
from tillworks.streaming.runner import for_each_batch

PENDING_ITEM_SCHEMA = build_schema(order_id=INTEGER, product_id=INTEGER, subtotal=TOTAL)


def stream_customer_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's orders, spend and products from new archive rows.

    An item may arrive any time before or after its order, so a stream-stream join would have to
    keep every item in state indefinitely. Instead, only early-arriving items are stored, once
    each, and joined when their order arrives. By default, a batch reads all available files.
    """
    target = target or new_work_path(spark, "customer-ledger")
    ledger = CustomerLedger(spark, target)
    pending_table = VersionedTable(
        spark, join_path(target, "early-items"), PENDING_ITEM_SCHEMA
    )

    def read_stream(table: str, *columns: str) -> DataFrame:
        df = stream_table(
            spark, source, table, *columns, files_per_batch=files_per_batch
        )
        return df.filter("order_id IS NOT NULL").withColumn(
            "is_order", lit(table == "orders")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch_df.sparkSession) as materialize:
            batch_df = materialize(batch_df, "arrivals")
            new_orders = ledger.orders.add(batch_df.filter("is_order"), batch_id)
            pending = pending_table.read_for(new_orders, "order_id", before=batch_id)
            matched = lookup_join(pending, new_orders, "order_id", "left_semi")
            items = (
                batch_df.filter("NOT is_order")
                .select(*PENDING_ITEM_SCHEMA.names)
                .union(matched)
            )
            known_orders = ledger.orders.read_for(
                batch_df, "order_id", before=batch_id
            ).union(new_orders)
            item_totals = materialize(
                _match_and_aggregate_items(items, known_orders), "settled-items"
            )
            pending_table.add(item_totals.filter("order_id IS NOT NULL"), batch_id)
            ledger.book(new_orders, filter_orders_with_customer(item_totals), batch_id)

    orders = read_stream("orders", *ORDER_CUSTOMER_SCHEMA.names)
    items = read_stream("order_items", *PENDING_ITEM_SCHEMA.names)
    events = orders.unionByName(items, allowMissingColumns=True)
    for_each_batch(events, process_batch, "append", target, every)
    return ledger.summary.read()


def _match_and_aggregate_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum subtotals per customer and product; only unmatched items retain their `order_id`."""
    return (
        lookup_join(items, orders.withColumn("arrived", lit(True)), "order_id")
        .groupBy(
            "customer_id", expr("if(arrived, NULL, order_id) AS order_id"), "product_id"
        )
        .agg(total("subtotal").alias("subtotal"))
    )
