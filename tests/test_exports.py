"""Tests for export output files and the handling of existing targets."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import (
    to_multiset,
    list_data_files,
    get_physical_plan,
    write_archive,
    write_text,
)
from tillworks.errors import TargetExistsError
from tillworks.plans.exports import counts, files
from tillworks.plans.exports.counts import orders_per_customer_export
from tillworks.plans.exports.dump import database_to_export_folders
from tillworks.plans.text.logs import log_word_count_export
from tillworks.schemas import TEXT, build_schema
from tillworks.session import settings as session_settings
from tillworks.sources.memory import table_from_list
from tillworks.storage import folders
from tillworks.storage.folders import BYTE_ORDER_MARK, publish
from tillworks.storage.workspace import materialize

# Strings built from characters that have special meaning in file formats.
EDGE_CASE_TEXT = st.text(" \t\",;\\#'{}Né😀\ufeff\x01", max_size=5)
EDGE_CASE_ROWS = st.lists(
    st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=100, max_size=200
)
COMPLETED = ("1", "d", "7", "COMPLETE")
PENDING = ("2", "d", "", "PENDING")


@pytest.fixture
def orders(tmp_path):
    return write_text(
        tmp_path / "orders", {"a": ["|".join(COMPLETED)], "b": ["|".join(PENDING)]}
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def read_folder_contents(folder):
    return {
        file: file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    }


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet", "text"])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(rows=EDGE_CASE_ROWS)
@example(rows=[("\ufeffa", "x"), ("\ufeffb", "x")])
def test_special_characters_round_trip(spark, file_format, rows):
    df = materialize(
        table_from_list(spark, rows, build_schema(first=TEXT, second=TEXT)), "texts"
    )
    if file_format == "text":
        df, rows = df.select("first"), [row[:1] for row in rows]
    if file_format == "csv":
        rows = [tuple(text or None for text in row) for row in rows]
    assert to_multiset(publish(df, None, file_format)) == to_multiset(rows)


def test_csv_jobs_preserve_leading_byte_order_mark(spark, tmp_path):
    order_id = BYTE_ORDER_MARK + "1"
    archive = write_archive(tmp_path, order_files=[("a", f"{order_id}||7|COMPLETE")])
    exported_df = files.completed_orders_to_csv(spark, archive)
    assert to_multiset(exported_df) == to_multiset(
        [(order_id, None, "7", "COMPLETE", "1")]
    )
    assert to_multiset(files.order_statuses_from_csv(spark, archive)) == to_multiset(
        [(order_id, "COMPLETE")]
    )


@pytest.mark.parametrize(
    "job",
    [
        files.publish_completed_orders,
        files.completed_orders_to_csv,
        files.orders_to_parquet,
        files.orders_to_nested_orc,
        files.orders_to_nested_json,
        files.order_files_compaction,
        log_word_count_export,
        orders_per_customer_export,
    ],
)
def test_existing_target_raises_and_is_unchanged(spark, odd_shop, target, job):
    before = read_folder_contents(write_text(Path(target), {"published": ["keep me"]}))
    with pytest.raises(TargetExistsError):
        job(spark, odd_shop, target)
    assert read_folder_contents(target) == before


def test_other_errors_are_not_reported_as_target_exists(spark, odd_shop, target):
    with pytest.raises(Exception, match="missing or unreadable") as exc_info:
        files.orders_to_parquet(spark, odd_shop, target, strict=True)
    assert not isinstance(exc_info.value, TargetExistsError)
    assert not list_data_files(target)


def test_overwrite_replaces_previous_export(spark, orders, target):
    files.publish_orders(spark, orders, target)
    for _ in range(2):
        exported_df = files.publish_completed_orders(spark, orders, target, "overwrite")
        assert to_multiset(exported_df) == to_multiset([COMPLETED])


def test_overwrite_rejects_target_containing_input(spark, tmp_path):
    root = tmp_path / "the shop"
    source = write_text(root / "orders", {"a": ["|".join(COMPLETED)]})
    before = read_folder_contents(root)
    for target in (source, f"{root}/", f"file:{root}"):
        with pytest.raises(ValueError, match="destroy the input"):
            files.publish_orders(spark, source, target, "overwrite")
    assert read_folder_contents(root) == before
    assert (
        files.publish_orders(spark, source, str(root / "ord"), "overwrite").count() == 1
    )


def test_append_preserves_existing_files(spark, orders, target):
    files.publish_orders(spark, orders, target)
    before = read_folder_contents(target)
    exported_df = files.publish_completed_orders(spark, orders, target, "append")
    assert to_multiset(exported_df) == to_multiset([COMPLETED, COMPLETED, PENDING])
    assert before.items() <= read_folder_contents(target).items()


def test_csv_export_writes_single_file_without_header(spark, orders, target):
    write_text(Path(orders), {"c": ['3|a,"b"||COMPLETE']})
    files.completed_orders_to_csv(
        spark, orders, target, single_file=True, few_quotes=True
    )
    (file,) = list_data_files(target)
    assert sorted(file.read_text().splitlines()) == [
        "1,d,7,COMPLETE,1",
        '3,"a,""b""",,COMPLETE,1',
    ]


def test_json_lines_are_nested_objects(spark, tmp_path, target):
    files.orders_to_nested_json(
        spark, write_text(tmp_path / "short", {"a": ["1|"]}), target
    )
    (file,) = list_data_files(target)
    fields = {"_1": "1", "_2": "", "_3": None, "_4": None}
    assert json.loads(file.read_text()) == {"_1": fields, "_2": 1}


@pytest.mark.parametrize("file_num", [1, 3])
def test_compaction_preserves_lines_and_source_files(spark, tmp_path, target, file_num):
    source = write_text(
        tmp_path / "many", {f"day-{n}": [f"{n}|x ", ""] for n in range(12)}
    )
    before = read_folder_contents(source)
    line_counts_df = files.order_files_compaction(spark, source, target, file_num)
    assert dict(line_counts_df.collect()) == {
        "": 12,
        **{f"{n}|x ": 1 for n in range(12)},
    }
    assert 1 <= len(list_data_files(target)) <= file_num
    assert read_folder_contents(source) == before


@pytest.mark.parametrize("file_num", [1, 3])
def test_counts_are_sorted_by_numeric_id_descending(spark, tmp_path, target, file_num):
    archive = write_archive(
        tmp_path / "shop", db_orders=[(n, None, n % 20) for n in range(60)]
    )
    orders_per_customer_export(spark, archive, target, file_num)
    file_contents = [file.read_text() for file in list_data_files(target)]
    assert len(file_contents) == file_num
    assert "".join(file_contents) == "".join(f"{n}\t3\n" for n in reversed(range(20)))


def test_parallel_sorted_runs_merge_into_single_sorted_file(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(counts, "LINES_PER_RUN", 64)
    archive = write_archive(
        tmp_path / "shop", db_orders=[(n, None, n**3) for n in range(-500, 500)]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        orders_per_customer_export(spark, archive, target)
    (file,) = list_data_files(target)
    assert file.read_text() == "".join(
        f"{n**3}\t1\n" for n in reversed(range(-500, 500))
    )


@pytest.mark.parametrize(
    "job, spread_below",
    [
        (files.orders_in_one_file, "Scan"),
        (
            orders_per_customer_export,
            r"Sort \[customer_id.*rangepartitioning\(customer[^,]*, 4\)",
        ),
    ],
)
def test_single_file_export_preserves_upstream_parallelism(
    spark, odd_shop, monkeypatch, job, spread_below
):
    def spy_write(df, *args):
        plans.append(get_physical_plan(df))
        original_write(df, *args)

    original_write, plans = folders.write_folder, []
    for module in (folders, counts):
        monkeypatch.setattr(module, "write_folder", spy_write)
    job(spark, odd_shop)
    assert re.search(f"Exchange SinglePartition.*{spread_below}", plans[0], re.DOTALL)
    assert "Coalesce" not in plans[0]


def test_dump_escapes_text_and_rejects_any_existing_folder(spark, tmp_path, target):
    rows = [
        (1, datetime(2024, 9, 8, 0, 30, 0, 500), None, "a|\\N\r\n"),
        (2, None, 7, ""),
    ]
    archive = write_archive(tmp_path / "shop", db_orders=[*rows, (3,)])
    database_to_export_folders(spark, archive, target, ["orders:order_id:2:1:2"])
    expected_lines = ["1|2024-09-08 00:30:00.000500|\\N|a\\|\\\\N\\r\\n", "2|\\N|7|"]
    assert [file.read_text().splitlines() for file in list_data_files(target)] == [
        expected_lines
    ]
    with pytest.raises(TargetExistsError):
        database_to_export_folders(spark, archive, target)
    assert [folder.name for folder in Path(target).iterdir()] == ["orders"]
