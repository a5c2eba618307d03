"""Load jobs that sync a stored orders table with the orders export."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillworks.functions.dates import to_year_month
from tillworks.functions.fields import SEPARATOR
from tillworks.operators.order_lines import get_latest_orders
from tillworks.operators.parsing import with_record_id
from tillworks.schemas import EXPORT_SCHEMAS, TEXT, short_name
from tillworks.sources.lines import LineSource, read_lines
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.folders import repartition_for_write, read_folder, write_folder
from tillworks.storage.paths import join_path, exists, list_subfolders
from tillworks.storage.versioned import VersionedTable
from tillworks.storage.workspace import materialize, new_work_path

ORDERS_SCHEMA = EXPORT_SCHEMAS["orders"]
MONTH_COLUMN = "order_month"
ORDERS_BY_MONTH_SCHEMA = StructType(list(ORDERS_SCHEMA)).add(MONTH_COLUMN, TEXT)


def orders_upsert(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    start_from: TableSource | None = None,
) -> DataFrame:
    """Upsert the exported orders into the target table by `order_id`.

    A new target is initialized with the database orders from `start_from`, which defaults to the
    `source` archive. The upsert writes only the exported orders and commits them atomically.
    """
    table = VersionedTable(
        spark,
        target or new_work_path(spark, "orders"),
        ORDERS_SCHEMA,
        key=("order_id",),
    )
    if table.last_version() < 0:
        table.replace(_read_database_orders(spark, start_from or source), 0)
    table.add(
        get_latest_orders(read_lines(spark, source, "orders")), table.last_version() + 1
    )
    return table.read()


def orders_month_refresh(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    start_from: TableSource | None = None,
    month: str = "2025-01",
) -> DataFrame:
    """Overwrite one month's partition from the export, leaving other partitions untouched.

    The table is stored as Parquet, partitioned by `order_month`. A new target is initialized as in
    `orders_upsert`.
    """
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"month must be yyyy-MM, not {month!r}")
    target = target or new_work_path(spark, "orders-by-month")
    if not (exists(spark, target) and list_subfolders(spark, target)):
        orders = _with_month(_read_database_orders(spark, start_from or source))
        _overwrite_month_partitions(
            repartition_for_write(orders, MONTH_COLUMN, "order_id"), target
        )
    updates = materialize(
        _get_exported_orders_for_month(read_lines(spark, source, "orders"), month),
        "fresh-month",
    )
    if updates.isEmpty():
        write_folder(
            updates.drop(MONTH_COLUMN),
            join_path(target, f"{MONTH_COLUMN}={month}"),
            mode="overwrite",
        )
    else:
        _overwrite_month_partitions(updates, target)
    return read_folder(spark, target, schema=ORDERS_BY_MONTH_SCHEMA)


def _read_database_orders(spark: SparkSession, source: TableSource) -> DataFrame:
    return read_table(
        spark, source, "orders", *map(short_name, ORDERS_SCHEMA.names)
    ).toDF(*ORDERS_SCHEMA.names)


def _get_exported_orders_for_month(lines: DataFrame, month: str) -> DataFrame:
    """Return the orders whose latest record is dated in `month`.

    A later record may move an order to another month, so the date filter must follow deduplication.
    IDs increase over time, so pre-filtering to the month's ID range reduces the shuffle.
    """
    lines = with_record_id(lines)
    candidate_lines = lines.filter(col("value").contains(f"{SEPARATOR}{month}-"))
    min_id, max_id = candidate_lines.agg(F.min("record_id"), F.max("record_id")).first()
    lines_in_range = lines.filter(col("record_id").between(min_id, max_id)).drop(
        "record_id"
    )
    return (
        _with_month(get_latest_orders(lines_in_range))
        .filter(col(MONTH_COLUMN) == month)
        .drop("file_name")
    )


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(MONTH_COLUMN, to_year_month("order_date"))


def _overwrite_month_partitions(orders: DataFrame, target: str) -> None:
    """Replace the month partitions present in `orders` once all their new files are written."""
    write_folder(
        orders,
        target,
        mode="overwrite",
        partition_by=[MONTH_COLUMN],
        partitionOverwriteMode="dynamic",
    )
