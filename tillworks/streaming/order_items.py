"""Streaming jobs over order item files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import DecimalType

from tillworks.functions.money import total
from tillworks.operators.catalog import ExportedCatalog, sales_by_product
from tillworks.operators.parsing import parse_lines
from tillworks.schemas import EXPORT_SCHEMAS, INTEGER, build_schema
from tillworks.sources.lines import resolve_export_source
from tillworks.storage.versioned import VersionedTable
from tillworks.storage.workspace import new_work_path
from tillworks.streaming.feeds import FILES_PER_BATCH, stream_lines
from tillworks.streaming.runner import append_to_folder, for_each_batch

DEPARTMENT_SALES_SCHEMA = build_schema(
    department_id=INTEGER, total_sales=DecimalType(28, 1)
)


def order_items_resumable_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each new item file to a typed table exactly once; return the table's totals per file.

    The target's checkpoint tracks loaded files, and an interrupted batch leaves no visible rows.
    """
    lines = stream_lines(spark, source, "order_items", files_per_batch)
    items = parse_lines(lines, EXPORT_SCHEMAS["order_items"], keep=["file_name"])
    loaded_items = append_to_folder(
        items, target or new_work_path(spark, "order-items"), every
    )
    return loaded_items.groupBy("file_name").agg(
        count("*").alias("row_num"),
        count("order_item_id").alias("id_num"),
        total("order_item_subtotal").alias("subtotal_sum"),
    )


def stream_department_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain sales totals per department as item files arrive under an export root.

    The streaming state holds exact sales per product. Each batch rolls them up using the current
    catalog, so when a product changes department, its historical sales are reattributed too.
    """
    target = target or new_work_path(spark, "department-sales")
    table = VersionedTable(spark, target, DEPARTMENT_SALES_SCHEMA)

    def process_batch(product_sales: DataFrame, batch_id: int) -> None:
        table.replace(
            ExportedCatalog.read(spark, source).sales_by_department(product_sales),
            batch_id,
        )

    items_path = resolve_export_source(spark, source, "order_items")
    sales = sales_by_product(
        stream_lines(spark, items_path, "order_items", files_per_batch)
    )
    for_each_batch(sales, process_batch, "complete", target, every)
    return table.read()
