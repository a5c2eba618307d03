"""Export order counts per customer as sorted, tab-separated text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillworks.plans.reports.customers import orders_per_customer
from tillworks.sizing import get_shuffle_partitions
from tillworks.sources.tables import TableSource
from tillworks.storage.folders import read_folder, write_folder
from tillworks.storage.workspace import new_work_path

LINES_PER_RUN = 2**14


def orders_per_customer_export(
    spark: SparkSession, source: TableSource, target: str | None = None, files: int = 1
) -> DataFrame:
    """Write tab-separated customer ids and order counts to a new folder, by descending id.

    Counting and sorting are distributed; each write task only concatenates presorted runs of
    lines. With multiple `files`, the output is globally sorted when the files are read in name
    order.
    """
    target = target or new_work_path(spark, "orders-per-customer")
    counts = orders_per_customer(spark, source)
    runs = _sorted_runs(counts, max(files, get_shuffle_partitions(counts)))
    ordered_runs = runs.repartitionByRange(files, "run").sortWithinPartitions("run")
    write_folder(ordered_runs.select("text"), target, "text")
    return read_folder(spark, target, "csv", counts.schema, sep="\t")


def _sorted_runs(counts: DataFrame, num_partitions: int) -> DataFrame:
    """Format the counts as sorted chunks of `text`, with `run` giving the chunk order."""
    sort_order = desc("customer_id")
    sorted_counts = counts.repartitionByRange(
        num_partitions, sort_order
    ).sortWithinPartitions(sort_order)
    # Customer ids are unique, so row positions are deterministic across task retries.
    sorted_counts = sorted_counts.withColumn("position", monotonically_increasing_id())
    line = struct("position", concat_ws("\t", *counts.columns).alias("text"))
    return sorted_counts.groupBy(expr(f"position div {LINES_PER_RUN} AS run")).agg(
        array_join(sort_array(collect_list(line))["text"], "\n").alias("text")
    )
