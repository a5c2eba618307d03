"""Audits of the database tables."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillworks.schemas import FOREIGN_KEYS, short_name
from tillworks.sources.tables import TableSource, read_table


def orphan_key_audit(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the rows, nulls, orphan rows and distinct missing parent ids for each foreign key."""
    keys_by_table = defaultdict(list)
    for column, related_tables in FOREIGN_KEYS.items():
        for table in related_tables:
            keys_by_table[table].append(short_name(column))
    tables = {
        table: read_table(spark, source, table, *keys_by_table[table])
        for table in keys_by_table
    }
    audits = [_audit_foreign_key(tables, column) for column in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, audits)


def subtotal_mismatch_audit(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return order items whose subtotal is not quantity times unit price, or cannot be checked."""
    columns = ("order_item_id", "subtotal", "quantity", "unit_price")
    return (
        read_table(spark, source, "order_items", *columns)
        .withColumn("expected", expr("CAST(quantity * unit_price AS DECIMAL(30,2))"))
        .withColumn("difference", expr("CAST(subtotal - expected AS DECIMAL(30,2))"))
        .withColumn("issue", expr("if(difference IS NULL, 'incomplete', 'mismatch')"))
        .filter("difference IS DISTINCT FROM 0")
        .drop("quantity", "unit_price")
    )


def _audit_foreign_key(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    child_table, parent_table = FOREIGN_KEYS[column]
    key = short_name(column)
    key_counts = tables[child_table].groupBy(key).count().toDF("id", "uses")
    parent_keys = tables[parent_table].select(key).toDF("parent_id")
    is_orphan = "id IS NOT NULL AND parent_id IS NULL"
    return key_counts.join(parent_keys, expr("id = parent_id"), "left").selectExpr(
        f"'{column}' AS column_name",
        "nvl(sum(uses), 0) AS row_num",
        "nvl(sum(uses) FILTER (WHERE id IS NULL), 0) AS null_num",
        f"nvl(sum(uses) FILTER (WHERE {is_orphan}), 0) AS orphan_num",
        f"count_if({is_orphan}) AS missing_key_num",
    )
