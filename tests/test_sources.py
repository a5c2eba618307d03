"""Tests for loading text files, output folders, the roster and lists as tables and views."""

from collections import namedtuple
from dataclasses import dataclass

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col

from tests.support import to_multiset, to_tuples, sample_archive, write_text
from tillworks.plans.audits.exports import export_file_inventory
from tillworks.plans.exports.files import completed_orders_to_csv
from tillworks.plans.records.catalog import catalog_sql_views
from tillworks.plans.records.folders import query_folder
from tillworks.plans.records.orders import query_orders
from tillworks.plans.records.roster import adult_students, select_students
from tillworks.plans.reports.orders import order_status_by_month
from tillworks.plans.text.logs import log_word_count
from tillworks.schemas import STUDENT_SCHEMA
from tillworks.sources.lines import list_export_tables, read_text
from tillworks.sources.memory import table_from_list
from tillworks.streaming.logs import stream_log_word_count
from tillworks.streaming.orders import stream_order_latest_state

StudentTuple = namedtuple("StudentTuple", "name gender age")


@dataclass
class Student:
    name: str
    gender: str
    age: int


def test_reads_all_data_files_and_skips_hidden_files(spark, tmp_path):
    files = {f"part {i}+%20.txt": [f"line {i}", ""] for i in range(5)}
    folder = write_text(tmp_path, {**files, "_manifest": ["no"], ".partial": ["no"]})
    assert to_multiset(read_text(spark, folder)) == to_multiset(
        (n, line) for n in files for line in files[n]
    )


def test_reads_subfolders_recursively(spark, tmp_path):
    write_text(tmp_path / "2024" / "01", {"deep": ["a b"]})
    write_text(tmp_path / "_temporary", {"unfinished": ["no"]})
    logs_dir = write_text(tmp_path, {"top": ["a"]})
    for job in (log_word_count, stream_log_word_count):
        assert dict(job(spark, logs_dir).collect()) == {"a": 2, "b": 1}


def test_same_named_files_stay_distinct_and_latest_takes_precedence(spark, tmp_path):
    orders_dir = tmp_path / "the shop é" / "orders"
    for month, status in [("2024-01", "PENDING"), ("2024-02", "COMPLETE")]:
        write_text(orders_dir / month, {"part-0": [f"1|||{status}"]})
    inventory_df = export_file_inventory(spark, str(orders_dir.parent)).select(
        "file_name"
    )
    assert to_multiset(inventory_df) == to_multiset(
        [("2024-01/part-0",), ("2024-02/part-0",)]
    )
    file_paths = [str(file) for file in orders_dir.glob("*/part-0")]
    for source in (
        str(orders_dir),
        f"file:{orders_dir}/",
        f"{orders_dir}/2024-*",
        file_paths,
    ):
        assert to_tuples(order_status_by_month(spark, source)) == [
            (None, "COMPLETE", 1, 1.0)
        ]
    latest_df = stream_order_latest_state(spark, str(orders_dir))
    assert to_tuples(latest_df) == [(1, None, None, "COMPLETE", "2024-02/part-0")]


def test_reads_list_of_file_paths(spark, tmp_path):
    write_text(tmp_path, {"a": ["1\r"], "b": ["2"], "c": ["3"]})
    lines_df = read_text(spark, [str(tmp_path / "a"), str(tmp_path / "c")])
    assert to_multiset(lines_df) == to_multiset([("a", "1"), ("c", "3")])


def test_lists_only_export_tables_with_known_schema(spark, tmp_path):
    write_text(tmp_path / "suppliers", {})
    with pytest.raises(FileNotFoundError):
        list_export_tables(spark, str(tmp_path))
    write_text(tmp_path / "orders", {})
    assert list_export_tables(spark, str(tmp_path)) == ["orders"]


def test_table_from_list_uses_inferred_or_explicit_schema(spark):
    assert table_from_list(spark, [1, None]).dtypes == [("value", "bigint")]
    assert table_from_list(spark, [(1, "a")]).dtypes == [
        ("_1", "bigint"),
        ("_2", "string"),
    ]
    students_df = table_from_list(spark, [("甲", None, 20)], STUDENT_SCHEMA)
    assert (students_df.schema, to_tuples(students_df)) == (
        STUDENT_SCHEMA,
        [("甲", None, 20)],
    )
    assert table_from_list(spark, [], STUDENT_SCHEMA).dtypes == students_df.dtypes
    for rows, schema in [([], None), ([("甲", "男")], STUDENT_SCHEMA)]:
        with pytest.raises(ValueError):
            table_from_list(spark, rows, schema)


@pytest.mark.parametrize("kind", [Student, StudentTuple, Row, dict])
@pytest.mark.parametrize("schema", [None, STUDENT_SCHEMA])
def test_table_from_list_preserves_field_names(spark, kind, schema):
    df = table_from_list(spark, [kind(name="甲", gender="男", age=20)], schema)
    assert (df.columns, to_tuples(df)) == (STUDENT_SCHEMA.names, [("甲", "男", 20)])


def test_filters_accept_sql_strings_or_columns_in_any_order(spark, odd_shop):
    sql_filtered_df = select_students(spark, odd_shop, "age > 19", "gender == '男'")
    column_filtered_df = select_students(
        spark, odd_shop, col("gender") == "男", col("age") > 19
    )
    assert (
        to_multiset(sql_filtered_df)
        == to_multiset(column_filtered_df)
        == to_multiset([("甲", "男", 20)] * 2 + [(None, "男", 999)])
    )


def test_roster_is_registered_as_view(spark, odd_shop):
    adult_students(spark, odd_shop)
    assert (spark.table("student").schema, spark.table("student").count()) == (
        STUDENT_SCHEMA,
        9,
    )


def test_catalog_views_replace_existing_views(spark, odd_shop):
    table_from_list(spark, ["2|raw line"]).createOrReplaceTempView("departments")
    sql = "SELECT department_name FROM departments WHERE department_id = 10"
    assert to_tuples(catalog_sql_views(spark, odd_shop, sql)) == [("Toys",)]


def test_order_column_names_are_case_insensitive(spark, odd_shop):
    sql = "SELECT datetime_to_date(Order_Date) FROM orders WHERE ORDER_ID = '13'"
    assert to_tuples(query_orders(spark, odd_shop, sql)) == [("9999-12-31",)]


def test_query_folder_reads_exported_csv(spark, odd_shop, tmp_path):
    folder = str(tmp_path / "csv")
    exported_df = completed_orders_to_csv(spark, odd_shop, folder)
    assert to_multiset(query_folder(spark, folder, "csv")) == to_multiset(exported_df)
    sql = "SELECT _c0, _c3 FROM records WHERE _c2 = '7'"
    assert to_tuples(query_folder(spark, folder, "csv", sql)) == [("1", "COMPLETE")]


def test_sample_archive_exits_with_hint_when_data_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(pytest.exit.Exception, match="set TEST_DATA_DIR"):
        sample_archive("sf0.01")
