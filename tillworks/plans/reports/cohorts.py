"""Cohort retention analysis, with customers grouped by the month of their first order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, trunc

from tillworks.functions.dates import to_calendar_date, to_year_month
from tillworks.functions.money import coalesce_zero
from tillworks.operators.customers import with_order_amount
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.workspace import materialize


def customer_cohort_retention(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute monthly active customers, retention and spend for each cohort.

    Each cohort has a row for every month through that of the latest order in the dataset,
    including months with no orders.
    """
    activity = materialize(_compute_cohort_activity(spark, source), "cohort-activity")
    month_spine = (
        activity.filter("month = cohort")
        .select(
            "cohort", "active_num", activity.agg(F.max("month")).scalar().alias("last")
        )
        .selectExpr(
            "cohort",
            "active_num AS cohort_size",
            "explode(sequence(0, int(months_between(last, cohort)))) AS month_offset",
        )
        .withColumn("month", add_months("cohort", "month_offset"))
    )
    return (
        month_spine.join(activity, ["cohort", "month"], "left")
        .fillna({"active_num": 0})
        .select(
            to_year_month("cohort").alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "active_num",
            (col("active_num") / col("cohort_size")).alias("retention"),
            coalesce_zero("spend").alias("total_spend"),
        )
    )


def _compute_cohort_activity(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute active customers and spend per cohort and month.

    Orders are pre-aggregated by customer and month to keep each window partition small.
    """
    orders = read_table(
        spark, source, "orders", "order_id", "customer_id", "order_date"
    ).dropna()
    items = read_table(spark, source, "order_items", "order_id", "subtotal")
    return (
        with_order_amount(orders, items)
        .groupBy(
            "customer_id", trunc(to_calendar_date("order_date"), "month").alias("month")
        )
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_num"), F.sum("amount").alias("spend"))
    )
