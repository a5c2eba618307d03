"""Approximate distinct counts and percentiles over customers, using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillworks.functions.dates import to_year_month
from tillworks.operators.catalog import Catalog
from tillworks.operators.customers import join_purchases, filter_orders_with_customer
from tillworks.plans.reports.customers import spend_per_customer
from tillworks.sources.tables import TableSource, read_table

# A HyperLogLog sketch of 2^bits registers has a standard error of 1.04 / sqrt(2^bits).
PRODUCT_SKETCH_BITS = 12
BUYER_SKETCH_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2500


def approx_products_per_customer(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate each customer's distinct product count, with a standard error of 1.6%."""
    orders = read_table(spark, source, "orders", "order_id", "customer_id")
    items = read_table(spark, source, "order_items", "order_id", "product_id")
    estimate = hll_sketch_estimate(hll_sketch_agg("product_id", PRODUCT_SKETCH_BITS))
    customers = filter_orders_with_customer(orders).select("customer_id")
    return (
        join_purchases(items, orders)
        .unionByName(customers, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(estimate.alias("product_estimate"))
    )


def approx_buyers_per_department(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate distinct buyers per department, monthly and overall, with a standard error of 0.6%.

    The 'all' period merges the monthly sketches, so the items are read only once. Items without a
    dated order or a known department are excluded.
    """
    orders = read_table(
        spark, source, "orders", "order_id", "customer_id", "order_date"
    ).dropna()
    orders = orders.select(
        "order_id", "customer_id", to_year_month("order_date").alias("month")
    )
    items = read_table(spark, source, "order_items", "order_id", "product_id")
    return (
        Catalog.read(spark, source)
        .place_in_department(join_purchases(items, orders), origin=items)
        .groupBy("department_id", "month")
        .agg(hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers"))
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("department_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"))
    )


def approx_customer_spend_quantiles(
    spark: SparkSession,
    source: TableSource,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate total spend percentiles over customers with an order, within 0.04% rank error."""
    customers = spend_per_customer(spark, source)
    # The sketch holds doubles, so its results serve only as thresholds for selecting an exact spend.
    spend_as_double = col("total_spend").cast("double")
    fractions = [percent / 100 for percent in percents]
    thresholds = customers.agg(
        percentile_approx(spend_as_double, fractions, PERCENTILE_ACCURACY)
    ).scalar()
    percentile_exprs = [
        struct(
            lit(percent),
            F.min(when(spend_as_double >= get("cuts", i), col("total_spend"))),
        )
        for i, percent in enumerate(percents)
    ]
    return (
        customers.withColumn("cuts", thresholds)
        .agg(array(*percentile_exprs).alias("picks"), count("*").alias("customer_num"))
        .selectExpr("inline(picks) AS (percent, spend)", "customer_num")
    )
