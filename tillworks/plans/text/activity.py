"""User activity analysis from the user logs. Identical lines are deduplicated into one event."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    explode,
    expr,
    sequence,
    try_divide,
    zeroifnull,
)

from tillworks.concurrency import run_concurrently
from tillworks.functions.dates import to_calendar_date
from tillworks.operators.customers import join_purchases
from tillworks.operators.events import parse_events, sessionize_events
from tillworks.sources.lines import LineSource, read_lines
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.folders import publish
from tillworks.storage.paths import join_path
from tillworks.storage.workspace import materialize, new_work_path

VISIT_KEY_COLUMNS = ("customer_id", "product_id", "day")


def user_log_sessions(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize user events, ending a session after more than `gap_minutes` of inactivity.

    Sessions are written to the target's `sessions` subfolder. Lines without a valid timestamp and
    user ID are written to `quarantine`.
    """
    if gap_minutes < 0:
        raise ValueError("the gap cannot be negative")
    output_root = target or new_work_path(spark, "user-sessions")
    parsed_lines = parse_events(read_lines(spark, source, "logs"))
    events = (
        parsed_lines.filter("is_event")
        .select("user_id", "event_time", "value")
        .distinct()
    )
    tables = {
        "sessions": sessionize_events(events, 60 * gap_minutes),
        "quarantine": parsed_lines.filter("NOT is_event").select("file_name", "value"),
    }
    write_tasks = [
        partial(publish, df, join_path(output_root, name))
        for name, df in tables.items()
    ]
    return run_concurrently(spark, write_tasks)[0]


def product_cart_conversion(
    spark: SparkSession,
    source: LineSource,
    against: TableSource | None = None,
    days: int = 7,
) -> DataFrame:
    """Compute views, add-to-cart events and cart-to-order conversion for each product.

    A cart event converts if the same customer orders the product that day or within the next
    `days` days. Orders are read from `against`, which defaults to the `source` archive.
    """
    visits = materialize(
        _aggregate_visits(read_lines(spark, source, "logs")), "product-visits"
    )
    converted_carts = _match_carts_to_orders(
        visits, _read_purchase_days(spark, against or source), days
    )
    return (
        visits.unionByName(
            converted_carts.toDF(*VISIT_KEY_COLUMNS, "orders"), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(
            F.sum("views").alias("view_num"),
            F.sum("carts").alias("cart_num"),
            zeroifnull(F.sum("orders")).alias("ordered_num"),
        )
        .withColumn("conversion", try_divide("ordered_num", "cart_num"))
    )


def _aggregate_visits(lines: DataFrame) -> DataFrame:
    """Count view and cart events per customer, product and day."""
    events = parse_events(lines).filter("is_event AND action IN ('view', 'cart')")
    columns = (
        "user_id",
        "product_id",
        to_calendar_date("event_time"),
        "action",
        "value",
    )
    return (
        events.dropna(subset="product_id")
        .select(*columns)
        .toDF(*VISIT_KEY_COLUMNS, "action", "value")
        .distinct()
        .groupBy(*VISIT_KEY_COLUMNS)
        .agg(
            expr("count_if(action = 'view') views"),
            expr("count_if(action = 'cart') carts"),
        )
    )


def _read_purchase_days(spark: SparkSession, source: TableSource) -> DataFrame:
    orders = read_table(
        spark, source, "orders", "order_id", "customer_id", "order_date"
    )
    items = read_table(spark, source, "order_items", "order_id", "product_id")
    purchases = join_purchases(
        items, orders.withColumn("day", to_calendar_date("order_date"))
    )
    return purchases.select(*VISIT_KEY_COLUMNS).distinct()


def _match_carts_to_orders(
    visits: DataFrame, purchase_days: DataFrame, days: int
) -> DataFrame:
    """Return the cart visits that have a matching purchase within the conversion window.

    Exploding the window into days allows an equi-join on the date, which avoids comparing each of
    a frequent buyer's carts with all of their orders.
    """
    order_day = explode(sequence("day", date_add("day", days))).alias("order_day")
    candidates = visits.filter("carts > 0").select(
        *VISIT_KEY_COLUMNS, "carts", order_day
    )
    purchases = purchase_days.withColumnRenamed("day", "order_day")
    return (
        candidates.join(purchases, purchases.columns, "left_semi")
        .select(*VISIT_KEY_COLUMNS, "carts")
        .distinct()
    )
