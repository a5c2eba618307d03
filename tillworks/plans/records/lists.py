"""Lookups of caller-supplied values in the shop's tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillworks.schemas import SMALL_INTEGER, build_schema
from tillworks.sources.memory import table_from_list
from tillworks.sources.tables import TableSource, read_table


def listed_quantity_counts(
    spark: SparkSession,
    source: TableSource,
    quantities: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Count order items for each value in `quantities`, returning the quantity as `column1`."""
    requested_quantities = table_from_list(
        spark, quantities, build_schema(column1=SMALL_INTEGER)
    )
    counts = (
        read_table(spark, source, "order_items", "quantity")
        .groupBy(col("quantity").alias("column1"))
        .agg(count("*").alias("item_num"))
    )
    return requested_quantities.join(counts, "column1", "left").fillna({"item_num": 0})
