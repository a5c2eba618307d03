"""Tests for table loads: appends, overwrites, upserts, atomicity and idempotency."""

import re
from pathlib import Path
from shutil import copytree, ignore_patterns
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    to_multiset,
    list_data_files,
    to_tuples,
    get_physical_plan,
    count_shuffled_rows,
    write_text,
)
from tillworks.errors import SettingsError
from tillworks.plans.loads.bulk import bulk_load_exports, export_line_quarantine
from tillworks.plans.loads.facts import order_item_fact_table
from tillworks.plans.loads.ledger import CustomerLedger, update_customer_summary
from tillworks.plans.loads.orders import orders_month_refresh, orders_upsert
from tillworks.plans.records.folders import stored_table
from tillworks.plans.reports.customers import customer_summary
from tillworks.schemas import EXPORT_SCHEMAS, INTEGER, TEXT, build_schema
from tillworks.session import settings
from tillworks.sources.lines import read_export
from tillworks.sources.memory import table_from_list
from tillworks.sources.tables import read_table
from tillworks.storage.versioned import VersionedTable
from tillworks.storage.workspace import (
    WORK_FOLDER_SETTING,
    materialize,
    scratch_tables,
    get_work_folder,
)

NAMES_SCHEMA = build_schema(id=INTEGER, name=TEXT)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_second_bulk_load_appends(spark, odd_shop, target):
    first_counts = (
        bulk_load_exports(spark, odd_shop, target)
        .select("column_name", "row_num")
        .collect()
    )
    second_counts = (
        bulk_load_exports(spark, odd_shop, target)
        .select("column_name", "row_num")
        .collect()
    )
    assert dict(second_counts) == {
        column: 2 * row_count for column, row_count in first_counts
    }


def test_every_line_is_loaded_with_schema_or_quarantined(spark, odd_shop, target):
    invalid_counts = dict(
        export_line_quarantine(spark, odd_shop, target)
        .groupBy("folder")
        .count()
        .collect()
    )
    for table, schema in EXPORT_SCHEMAS.items():
        valid_df = spark.read.parquet(f"{target}/{table}")
        assert valid_df.schema == schema
        assert (
            valid_df.dropna().count() + invalid_counts[table]
            == read_export(spark, odd_shop, table).count()
        )


def test_fact_table_is_partitioned_by_month_and_fully_overwritten(
    spark, odd_shop, empty_shop, target
):
    order_item_fact_table(spark, odd_shop, target)
    assert len(list_data_files(f"{target}/order_month=2024-01")) == 1
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert order_item_fact_table(spark, empty_shop, target).isEmpty()


def test_upsert_merges_into_existing_table(spark, odd_shop, tmp_path, target):
    before = {
        row[0]: row[1:] for row in to_tuples(orders_upsert(spark, odd_shop, target))
    }
    source = write_text(
        tmp_path / "orders", {"new": ["2|never|?|RETURNED", "70|||", "6|short"]}
    )
    after = {row[0]: row[1:] for row in to_tuples(orders_upsert(spark, source, target))}
    assert after == {**before, 2: (None, None, "RETURNED"), 70: (None, None, "")}


@pytest.mark.parametrize(
    "lines, ids", [(["70|2024-01-02 00:00:00|7|NEW"], [(70,)]), ([""], [])]
)
def test_month_refresh_overwrites_only_target_partition(
    spark, odd_shop, tmp_path, target, lines, ids
):
    def get_other_partition_mtimes():
        return {
            f: f.stat().st_mtime_ns
            for f in list_data_files(target)
            if "=2024-01" not in str(f)
        }

    orders_month_refresh(spark, odd_shop, target)
    before = get_other_partition_mtimes()
    source = write_text(tmp_path / "orders", {"new": lines})
    refreshed_df = orders_month_refresh(spark, source, target, month="2024-01")
    assert (
        to_tuples(refreshed_df.filter("order_month = '2024-01'").select("order_id"))
        == ids
    )
    assert get_other_partition_mtimes() == before


def test_month_refresh_rejects_invalid_month(spark, odd_shop):
    with pytest.raises(ValueError):
        orders_month_refresh(spark, odd_shop, month="2024-01/..")


def test_add_upserts_by_key_before_and_after_compaction(spark, target):
    table = VersionedTable(spark, target, NAMES_SCHEMA, ("id",), min_merge=3)
    expected = {}
    for version in range(6):
        changes = {
            version: "new",
            version // 2: None if version % 2 else f"changed {version}",
        }
        table.add(table_from_list(spark, changes.items(), NAMES_SCHEMA), version)
        assert dict(table.read(before=version).collect()) == expected
        expected |= changes
        assert (
            to_multiset(table.read())
            == to_multiset(stored_table(spark, target))
            == to_multiset(expected.items())
        )
        assert len(table.live_folders()) <= 3


def test_current_and_previous_versions_are_readable_without_obsolete_folders(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path / "all"), NAMES_SCHEMA, min_merge=3)
    for version in range(5):
        table.add(table_from_list(spark, [(version, "")], NAMES_SCHEMA), version)
    obsolete_folders = [Path(path).name for path in table.obsolete_paths()]
    assert len(obsolete_folders) == 3
    copytree(table.path, tmp_path / "needed", ignore=ignore_patterns(*obsolete_folders))
    vacuumed_table = VersionedTable.open(spark, str(tmp_path / "needed"))
    assert to_multiset(vacuumed_table.read()) == to_multiset(
        (version, "") for version in range(5)
    )
    assert to_multiset(vacuumed_table.read(before=4)) == to_multiset(
        (version, "") for version in range(4)
    )


def test_small_batches_do_not_rewrite_large_base_snapshot(spark, target):
    table = VersionedTable(spark, target, NAMES_SCHEMA, ("id",))
    table.replace(spark.range(50_000).selectExpr("id", "md5(string(id)) AS name"), 0)
    for version in range(1, 51):
        table.add(
            spark.range(version, version + 10, 1, 1).withColumn("name", lit("")),
            version,
        )
        assert len(table.live_folders()) <= 5
    folders = [folder.name for folder in Path(target).iterdir()]
    assert sum(folder.endswith("full") for folder in folders) == 1
    assert dict(table.read().groupBy(col("name") == "").count().collect()) == {
        1: 59,
        0: 49_941,
    }


def test_incremental_merge_prunes_history_before_shuffle(
    spark, target, as_if_large, monkeypatch
):
    def merge_batch(*range_args):
        orders_df = spark.range(*range_args).selectExpr(
            "id AS order_id", "id div 2 AS customer_id"
        )
        ledger.merge(
            orders_df,
            orders_df.selectExpr("order_id", "order_id product_id", "1 subtotal"),
        )

    def spy_write(table, df, *args):
        write_metrics.append((count_shuffled_rows(df), get_physical_plan(df)))
        return original_write(table, df, *args)

    ledger = CustomerLedger(spark, target)
    original_write = VersionedTable._write
    write_metrics = []
    merge_batch(100_000)
    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    merge_batch(99_000, 101_000, 20)
    assert len(write_metrics) == 3
    for shuffled_row_count, plan in write_metrics:
        assert shuffled_row_count < 500
        assert re.search(r"PushedFilters: [^]]*GreaterThanOrEqual", plan)
    assert to_tuples(ledger.summary.read().agg(F.sum("order_num"))) == [(100_050,)]


def test_versioned_writes_are_atomic_and_idempotent(spark, target):
    table = VersionedTable(spark, target, NAMES_SCHEMA)
    table.replace(table_from_list(spark, [(1, "old")], NAMES_SCHEMA), 0)
    failing_df = spark.range(0, 4, 1, 4).withColumn(
        "name", expr("if(id < 3, '', raise_error('x'))")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, 1)
    assert (table.last_version(), to_tuples(table.read())) == (0, [(1, "old")])
    for _ in range(2):
        table.add(table_from_list(spark, [(2, "new")], NAMES_SCHEMA), 1)
    assert to_multiset(stored_table(spark, target)) == to_multiset(
        [(1, "old"), (2, "new")]
    )


def test_reading_table_without_committed_version_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        stored_table(spark, target)


def test_materialize_writes_to_work_folder(spark):
    materialized_df = materialize(spark.range(1), "ids")
    assert to_tuples(materialized_df) == [(0,)]
    assert all(
        get_work_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ConnectionError), scratch_tables(spark) as materialize_fn:
        (file,) = materialize_fn(spark.range(0, 1, 1, 1), "ids").inputFiles()
        assert Path(file.removeprefix("file://")).exists()
        raise ConnectionError("stopped for the test")
    assert not Path(file.removeprefix("file://")).exists()


def test_cluster_requires_configured_work_folder():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(SettingsError):
        get_work_folder(mock_spark)
    mock_spark.conf[WORK_FOLDER_SETTING] = "hdfs:///work"
    assert get_work_folder(mock_spark) == "hdfs:///work"
