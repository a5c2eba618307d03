"""Boundary tests for sessionization and cart conversion. All log lines are synthetic."""

from datetime import datetime, timedelta

from tests.support import (
    assert_matches_sql,
    to_multiset,
    to_tuples,
    write_archive,
    write_text,
)
from tillworks.plans.text.activity import product_cart_conversion, user_log_sessions


def test_session_gap_is_inclusive_and_malformed_lines_are_quarantined(spark, tmp_path):
    # The Spark session time zone skips the first hour of 8 September 2024 (a DST gap).
    lines_a = [
        "2024-09-07 23:45:00 u7 login",
        "2024-09-08 00:45:01 u7",
        "2024-09-08 00:45:01 u7 ",
    ]
    lines_b = [
        " 2024-09-08\t00:15:00.5  U007 logout",
        lines_a[0],
        "2024-09-08 00:15:00 u-1",
    ]
    malformed = [
        "",
        "2024-02-30 00:00:00 u7",
        "2024-09-08 00:00:00 7",
        "2024-09-08 00:00:00 u7x",
    ]
    write_text(
        tmp_path,
        {"a": lines_a, "b": lines_b + malformed, "c": ["2024-09-08 00:30:00 u7"]},
    )
    input_paths = [str(tmp_path / "a"), str(tmp_path / "b")]
    target = tmp_path / "target"
    start = datetime(2024, 9, 7, 23, 45)
    middle = datetime(2024, 9, 8, 0, 15)
    end = middle + timedelta(minutes=30, seconds=1)
    assert to_multiset(
        user_log_sessions(spark, input_paths, str(target))
    ) == to_multiset([(7, start, middle, 2), (7, end, end, 2), (-1, middle, middle, 1)])
    assert to_multiset(spark.read.parquet(str(target / "quarantine"))) == to_multiset(
        ("b", line) for line in malformed
    )
    assert (7, start, end, 4) in to_tuples(
        user_log_sessions(spark, input_paths, gap_minutes=31)
    )


def test_cart_event_converts_once_if_ordered_within_seven_days(spark, tmp_path):
    cart_events = [
        f"2024-01-{day:02} 23:00:00 u7 cart ip /product/1" for day in (2, 3, 3, 10, 12)
    ]
    other_events = [
        "u7 CART ip /Product/01 more",
        "u8 cart ip /product/1",
        "u7 view ip /product/2",
    ]
    other_events += [
        "u7 cart ip /product/1/",
        "u7 buy ip /product/1",
        "u7 cart /product/1",
    ]
    archive = write_archive(
        tmp_path,
        user_logs=[
            ("log", line)
            for line in cart_events
            + [f"2024-01-10 00:00:00 {event}" for event in other_events]
        ],
        db_orders=[
            (1, datetime(2024, 1, 10, 1), 7),
            (2, datetime(2024, 1, 11), 7),
            (3, None, 8),
        ],
        db_order_items=[(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1)],
    )
    report_df = product_cart_conversion(spark, archive)
    assert to_multiset(report_df) == to_multiset(
        [(1, 0, 6, 3, 0.5), (2, 1, 0, 0, None)]
    )
    assert_matches_sql(report_df, product_cart_conversion, archive)
