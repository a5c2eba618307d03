"""Denormalized order item fact table that analysts can query without joins."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import to_year_month
from tillworks.operators.catalog import Catalog
from tillworks.operators.joins import lookup_join
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.folders import repartition_for_write, read_folder, write_folder
from tillworks.storage.workspace import new_work_path

ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "subtotal")
ORDER_COLUMNS = ("customer_id", "order_status")
CATALOG_COLUMNS = ("category_id", "category_name", "department_id", "department_name")
MONTH_COLUMN = "order_month"


def order_item_fact_table(
    spark: SparkSession, source: TableSource, target: str | None = None
) -> DataFrame:
    """Publish every item with its order, category and department, overwriting any existing table.

    The table is Parquet, partitioned by `order_month`, which is null for items with no dated order.
    """
    target = target or new_work_path(spark, "order-item-facts")
    items = read_table(spark, source, "order_items", *ITEM_COLUMNS)
    orders = read_table(
        spark, source, "orders", "order_id", "order_date", *ORDER_COLUMNS
    )
    orders = orders.withColumn(MONTH_COLUMN, to_year_month("order_date")).drop(
        "order_date"
    )
    items_with_orders = lookup_join(items, orders, "order_id")
    catalog = Catalog.read(spark, source)
    # Join a small catalog after the last shuffle to avoid shuffling the name columns.
    if catalog.is_small():
        facts = catalog.place(
            repartition_for_write(items_with_orders, MONTH_COLUMN, "order_item_id")
        )
    else:
        facts = repartition_for_write(
            catalog.place(items_with_orders, origin=items),
            MONTH_COLUMN,
            "order_item_id",
        )
    facts = facts.select(*ITEM_COLUMNS, *ORDER_COLUMNS, *CATALOG_COLUMNS, MONTH_COLUMN)
    write_folder(facts, target, mode="overwrite", partition_by=[MONTH_COLUMN])
    return read_folder(spark, target, schema=facts.schema)
