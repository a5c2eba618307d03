"""Demand forecasting, with demand measured as order items per department per day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillworks.functions.dates import to_calendar_date
from tillworks.operators.catalog import Catalog
from tillworks.operators.forecasting import forecast_demand
from tillworks.operators.joins import lookup_join
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.workspace import materialize


def department_demand_forecast(
    spark: SparkSession, source: TableSource, as_of: str = "2024-10-01", days: int = 28
) -> DataFrame:
    """Forecast daily order items for each catalog department over `days` days from `as_of`.

    Training uses only data before `as_of`. `flat_mean`, the simple daily mean, is the baseline.
    """
    return forecast_demand(
        _compute_daily_demand(spark, source), date.fromisoformat(as_of), days
    )


def demand_forecast_backtest(
    spark: SparkSession, source: TableSource, as_of: str = "2024-10-01", days: int = 28
) -> DataFrame:
    """Backtest the forecast and the flat-mean baseline against each department's actual demand.

    Both metrics are mean absolute errors (MAE) in items per day; `item_num` is the actual demand.
    """
    demand = _compute_daily_demand(spark, source)
    return (
        forecast_demand(demand, date.fromisoformat(as_of), days)
        .withColumnRenamed("forecast_day", "day")
        .join(demand, ["department_id", "day"], "left")
        .fillna({"items": 0})
        .groupBy("department_id")
        .agg(
            F.sum("items").alias("item_num"),
            expr("avg(abs(item_forecast - items)) AS forecast_error"),
            expr("avg(abs(flat_mean - items)) AS flat_mean_error"),
        )
    )


def _compute_daily_demand(spark: SparkSession, source: TableSource) -> DataFrame:
    orders = read_table(spark, source, "orders", "order_id", "order_date").dropna()
    order_days = orders.select("order_id", to_calendar_date("order_date").alias("day"))
    items = read_table(spark, source, "order_items", "order_id", "product_id")
    demand = (
        Catalog.read(spark, source)
        .place_in_department(
            lookup_join(items, order_days, "order_id", "inner"), origin=items
        )
        .groupBy("department_id", "day")
        .agg(count("*").alias("items"))
    )
    return materialize(demand, "daily-demand")
