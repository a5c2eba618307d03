"""Parse and sessionize user logs. Each line has a date, time, user, action, address and detail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    lag,
    lit,
    lower,
    regexp_extract,
    split,
)

from tillworks.functions.fields import parse_as
from tillworks.operators.parsing import with_pushdown_barrier
from tillworks.schemas import DATETIME, INTEGER

EVENT_WORDS = 6


def parse_events(lines: DataFrame) -> DataFrame:
    """Add `event_time`, `user_id`, `action`, `product_id` and an `is_event` flag to each line.

    Tokens are delimited by spaces and tabs. An event needs a valid timestamp and user, such as `u7`.
    """
    # The split limit allows two extra tokens: one for leading whitespace, one for any remainder.
    tokens = array_remove(split("value", "[ \t]+", EVENT_WORDS + 2), "")
    day, time, user, action, _, detail = (get("_words", i) for i in range(EVENT_WORDS))
    events = with_pushdown_barrier(
        with_pushdown_barrier(lines, tokens.alias("_words")),
        parse_as(concat(day, lit(" "), time), DATETIME).alias("event_time"),
        _parse_prefixed_id("u", user).alias("user_id"),
        lower(action).alias("action"),
        _parse_prefixed_id("/product/", detail).alias("product_id"),
    )
    is_event = col("event_time").isNotNull() & col("user_id").isNotNull()
    return events.withColumn("is_event", is_event).drop("_words")


def sessionize_events(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Group each user's events into sessions, splitting on gaps longer than `gap_seconds`.

    Events are pre-aggregated into time buckets short enough that a bucket's events always share a
    session. The window then sorts one row per bucket, however active a user is.
    """

    def to_seconds(column: str) -> Column:
        return expr(f"bigint({column} - TIMESTAMP_NTZ '1000-01-01 00:00:00')")

    bounds = (F.min("event_time").alias("start"), F.max("event_time").alias("end"))
    time_bucket = floor(to_seconds("event_time") / (gap_seconds + 1))
    buckets = events.groupBy("user_id", time_bucket).agg(
        *bounds, count("*").alias("events")
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    is_new_session = (
        to_seconds("start") - lag(to_seconds("end")).over(user_window) > gap_seconds
    )
    return (
        buckets.withColumn("after_gap", is_new_session)
        .withColumn("session", count_if("after_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("events").alias("event_num"),
        )
        .drop("session")
    )


def _parse_prefixed_id(prefix: str, token: Column) -> Column:
    """Parse the integer after a case-insensitive prefix, or return null if there is none."""
    return parse_as(regexp_extract(token, rf"(?is)\A{prefix}(.*)", 1), INTEGER)
