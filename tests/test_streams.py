"""Check that streams match batch results regardless of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from tests.support import to_multiset, to_tuples, write_rows, write_text
from tillworks.streaming.customers import stream_customer_summary
from tillworks.streaming.feeds import stream_lines
from tillworks.streaming.logs import stream_log_word_count
from tillworks.streaming.order_items import (
    order_items_resumable_load,
    stream_department_sales,
)
from tillworks.streaming.orders import (
    stream_completed_orders_export,
    stream_daily_order_counts,
    stream_order_latest_state,
)
from tillworks.streaming.runner import STATE_STORE_SETTINGS, append_to_folder

FEEDS = ("order_files", "order_item_files", "user_logs", "db_orders", "db_order_items")
# Maps each job to the last versioned table written in a micro-batch, or None if it writes none.
STREAMS = {
    order_items_resumable_load: None,
    stream_completed_orders_export: None,
    stream_customer_summary: "summary",
    stream_daily_order_counts: "target",
    stream_department_sales: "target",
    stream_log_word_count: "target",
    stream_order_latest_state: "target",
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def write_input_batch(input_dir, batch_id, **tables):
    for table, rows in tables.items():
        write_rows(input_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, rows)


def test_daily_counts_include_late_files_and_ignore_duplicates(spark, inbox, target):
    pending, complete = (
        f"1|2024-01-01 10:00:00|7|{status}" for status in ("PENDING", "COMPLETE")
    )
    new_order = "2" + pending
    steps = [
        ([pending], 1, 0),
        ([complete], 1, 1),
        ([pending], 1, 1),
        ([complete, new_order], 2, 1),
    ]
    for i, (lines, order_count, completed_count) in enumerate(steps):
        write_text(inbox, {str(i): lines})
        mtime = time.time() - i * 100 * 86400
        os.utime(inbox / str(i), (mtime, mtime))
        counts_df = stream_daily_order_counts(spark, str(inbox), target)
        assert to_tuples(counts_df) == [
            (date(2024, 1, 1), order_count, completed_count)
        ]


def test_deduplicates_across_consecutive_micro_batches(spark, inbox, target):
    write_text(inbox, dict.fromkeys("abcde", ["1|2024-01-01 10:00:00|7|COMPLETE"]))
    counts_df = stream_daily_order_counts(spark, str(inbox), target, files_per_batch=1)
    assert to_tuples(counts_df) == [(date(2024, 1, 1), 1, 1)]


def test_out_of_order_file_does_not_overwrite_newer_state(spark, inbox, target):
    for name, status in [("2024-02", "CANCELED"), ("2024-01", "PENDING")]:
        write_text(inbox, {name: [f"1|||{status}"]})
        latest_df = stream_order_latest_state(spark, str(inbox), target)
        assert to_tuples(latest_df) == [(1, None, None, "CANCELED", "2024-02")]


def test_unmatched_item_is_joined_when_its_order_arrives(spark, inbox, target):
    write_input_batch(
        inbox,
        1,
        db_orders=[(1, None, 7)],
        db_order_items=[(1, 3, 5), (2, 1, 5), (3, 3, 6)],
    )
    assert to_tuples(stream_customer_summary(spark, str(inbox), target)) == [
        (7, 1, 0, 1)
    ]
    write_input_batch(inbox, 2, db_orders=[(2, None, 7)])
    write_input_batch(inbox, 3, db_orders=[(3, None, 7)])
    summary_df = stream_customer_summary(spark, str(inbox), target, files_per_batch=1)
    assert to_tuples(summary_df) == [(7, 3, 0, 2)]


def test_loads_exactly_once_after_mid_file_failure(spark, inbox, target):
    files = {name: [f"{name}{i}" for i in range(5000)] for name in "abc"}
    lines_df = stream_lines(spark, write_text(inbox, files), "order_items", 3)
    failing_expr = expr(
        "if(value = 'c4000', raise_error('stopped for the test'), value)"
    )
    with pytest.raises(StreamingQueryException):
        append_to_folder(lines_df.withColumn("value", failing_expr), target, None)
    output_df = append_to_folder(lines_df, target, None)
    assert to_multiset(output_df) == to_multiset(
        (name, line) for name in files for line in files[name]
    )


def test_running_stream_processes_new_files_until_stopped(spark, inbox, target):
    def wait_for_input_rows(min_rows):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            batches = [
                batch
                for query in spark.streams.active
                for batch in query.recentProgress
            ]
            if sum(batch.numInputRows for batch in batches) >= min_rows:
                return
            time.sleep(0.1)

    write_text(inbox, {"first": ["a b"]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_log_word_count, spark, str(inbox), target, "1 second"
        )
        wait_for_input_rows(1)
        write_text(inbox, {"_second": ["a"]})
        (inbox / "_second").rename(inbox / "second")
        wait_for_input_rows(2)
        for query in spark.streams.active:
            query.stop()
    assert dict(future.result().collect()) == {"a": 2, "b": 1}
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
