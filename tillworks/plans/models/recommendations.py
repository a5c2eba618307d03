"""Product recommendations based on customer purchase history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.functions.dates import to_calendar_date
from tillworks.operators.customers import join_purchases
from tillworks.operators.tastes.search import recommend
from tillworks.sources.tables import TableSource, read_table


def product_recommendations(
    spark: SparkSession, source: TableSource, as_of: str = "2024-11-01", count: int = 10
) -> DataFrame:
    """Recommend the top `count` products that each customer had not purchased before `as_of`.

    Training uses only purchases before `as_of`. Every product in the training data is a candidate
    for every customer in it.
    """
    items, train_orders, _ = _split_history(spark, source, as_of)
    return recommend(join_purchases(items, train_orders), count)


def recommendation_backtest(
    spark: SparkSession, source: TableSource, as_of: str = "2024-11-01", count: int = 10
) -> DataFrame:
    """Count recommendations and hits per rank; a hit is one purchased on or after `as_of`."""
    items, train_orders, test_orders = _split_history(spark, source, as_of)
    join_keys = ["customer_id", "product_id"]
    test_purchases = (
        join_purchases(items, test_orders)
        .select(join_keys)
        .distinct()
        .withColumn("hit", lit(True))
    )
    return (
        recommend(join_purchases(items, train_orders), count)
        .join(test_purchases, join_keys, "left")
        .groupBy("place")
        .agg(F.count("*").alias("suggestion_num"), F.count("hit").alias("hit_num"))
    )


def _split_history(
    spark: SparkSession, source: TableSource, as_of: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the order items, the orders before `as_of`, and the orders on or after it."""
    is_train = to_calendar_date("order_date") < date.fromisoformat(as_of)
    items = read_table(spark, source, "order_items", "order_id", "product_id").dropna()
    orders = read_table(
        spark, source, "orders", "order_id", "customer_id", "order_date"
    )
    return (
        items,
        orders.filter(is_train).drop("order_date"),
        orders.filter(~is_train).drop("order_date"),
    )
