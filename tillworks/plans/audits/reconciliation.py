"""Reconcile the latest records of an export against the database.

The database side is read from `against`, defaulting to the archive at `source`. A row's `issue` is
only_in_files, only_in_database or different; for the last, flags mark the columns that differ.
Comparisons are null-safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct, when

from tillworks.operators.parsing import get_latest_records
from tillworks.schemas import EXPORT_SCHEMAS, short_name
from tillworks.sources.lines import read_lines
from tillworks.sources.tables import TableSource, read_table

# Table -> mismatch flag -> compared column.
COMPARED_COLUMNS = {
    "orders": {
        "date_differs": "order_date",
        "customer_differs": "customer_id",
        "status_differs": "order_status",
    },
    "order_items": {
        "order_differs": "order_id",
        "product_differs": "product_id",
        "quantity_differs": "quantity",
        "subtotal_differs": "subtotal",
        "price_differs": "unit_price",
    },
}


def orders_reconciliation(
    spark: SparkSession, source: str, against: TableSource | None = None
) -> DataFrame:
    """Return orders that differ between the export and the database, with mismatch flags."""
    return _reconcile(spark, source, against or source, "orders")


def order_items_reconciliation(
    spark: SparkSession, source: str, against: TableSource | None = None
) -> DataFrame:
    """Return order items that differ between the export and the database, with mismatch flags.

    These explain why sales by department, from the export, differ from spend in the database.
    """
    return _reconcile(spark, source, against or source, "order_items")


def _reconcile(
    spark: SparkSession, export_root: str, database: TableSource, table: str
) -> DataFrame:
    schema = EXPORT_SCHEMAS[table]
    columns_by_flag = COMPARED_COLUMNS[table]
    join_key = schema.names[0]
    values = struct(*columns_by_flag.values())
    export_df = get_latest_records(read_lines(spark, export_root, table), schema)
    export_df = export_df.toDF(*map(short_name, export_df.columns)).select(
        join_key, values.alias("line")
    )
    database_df = read_table(
        spark, database, table, join_key, *columns_by_flag.values()
    )
    issue = (
        when(isnull("stored"), "only_in_files")
        .when(isnull("line"), "only_in_database")
        .otherwise("different")
    )
    mismatch_flags = [
        f"if(issue = 'different', NOT line.{column} <=> stored.{column}, NULL) AS {flag}"
        for flag, column in columns_by_flag.items()
    ]
    return (
        export_df.join(
            database_df.select(join_key, values.alias("stored")), join_key, "full"
        )
        .filter("NOT line <=> stored")
        .withColumn("issue", issue)
        .selectExpr(join_key, "issue", *mismatch_flags)
    )
