"""Tests for JDBC reads and writes, using a database embedded in the Spark JVM."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import assert_matches_sql, to_multiset, to_tuples, get_physical_plan
from tillworks import session
from tillworks.errors import SettingsError
from tillworks.plans.audits.database import orphan_key_audit
from tillworks.plans.exports.counts import orders_per_customer_export
from tillworks.plans.exports.dump import database_to_export_folders
from tillworks.plans.loads.bulk import bulk_load_exports
from tillworks.plans.reports.customers import customer_summary
from tillworks.plans.reports.orders import (
    daily_completed_revenue,
    orders_with_customer_name,
)
from tillworks.schemas import DATABASE_SCHEMAS
from tillworks.sources import tables as table_source
from tillworks.sources.archive import read_archived
from tillworks.sources.database import SETTING_PREFIX, Database
from tillworks.sources.memory import table_from_list
from tillworks.sources.slices import equal_id_ranges


def populate_database(database, archive, *tables):
    for table in tables:
        df = read_archived(
            database.spark, archive, f"db_{table}", DATABASE_SCHEMAS[table]
        )
        df.write.jdbc(database.url, table)


def get_partition_sizes(df):
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def fetches(monkeypatch):
    """Capture the physical plan of each database read."""
    original_materialize = table_source.materialize
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(table_source, "materialize", materialize_spy)
    return plans


def test_session_settings_override_environment_variables(spark, monkeypatch):
    with pytest.raises(SettingsError):
        Database.from_settings(spark)
    # The URL and credentials are dummy test values.
    monkeypatch.setenv("TILLWORKS_DB_URL", "jdbc:mysql://db.example/shop")
    monkeypatch.setenv("TILLWORKS_DB_USER", "clerk")
    monkeypatch.setenv("TILLWORKS_DB_PASSWORD", "made-up")
    with session.settings(spark, {SETTING_PREFIX + "user": "auditor"}):
        database = Database.from_settings(spark)
    assert database.options == {"user": "auditor", "password": "made-up"}
    assert "made-up" not in repr(database)


@pytest.mark.parametrize("id_type", ["bigint", "decimal(20,0)"])
def test_partitions_are_balanced_for_sparse_ids(spark, database, id_type):
    ids = [None, -(2**62), *range(-50, 700), *range(5 * 10**9, 5 * 10**9 + 250), 2**62]
    table_from_list(spark, ids).select(col("value").cast(id_type)).write.jdbc(
        database.url, "ids"
    )
    df = database.read("ids")
    assert to_multiset(df) == to_multiset(zip(ids))
    assert len(get_partition_sizes(df)) == 4
    assert max(get_partition_sizes(df)) <= 1.5 * len(ids) / 4


def test_partitioning_by_string_id_preserves_all_rows(spark, database):
    ids = [None, "", "x", "7 ", *map(str, range(100))]
    table_from_list(spark, ids).write.jdbc(database.url, "ids")
    assert to_multiset(database.read("ids")) == to_multiset(zip(ids))
    assert len(get_partition_sizes(database.read("ids"))) == 4


@pytest.mark.parametrize(
    "key, column_type",
    [
        ("date_add(DATE '2020-01-01', int(id * id div 100))", "DATE"),
        (
            "TIMESTAMP_NTZ '2020-05-01 00:00:00' + make_dt_interval(0, 0, 0, id * id)",
            "TIMESTAMP",
        ),
        ("id * id / 7", "DOUBLE"),
        ("concat('C-', id * id, if(id % 9 = 0, chr(39), ''))", "VARCHAR(20)"),
    ],
    ids=["date", "time", "fraction", "text"],
)
def test_range_partitions_are_balanced_for_orderable_key_types(
    spark, database, key, column_type
):
    keys_df = spark.range(400).selectExpr(f"if(id = 0, NULL, {key}) AS id")
    database.execute(f"CREATE TABLE ids (id {column_type})")
    database.write(keys_df, "ids", "append")
    df = database.read("ids")
    assert to_multiset(df) == to_multiset(keys_df)
    assert len(get_partition_sizes(df)) == 4 and max(get_partition_sizes(df)) <= 130


@pytest.mark.parametrize(
    "condition, pushed",
    [
        ("customer_id = 7", r"\*EqualTo\(order_customer_id,7"),
        ("order_date < TIMESTAMP_NTZ '2024-11-01'", r"\*LessThan\(order_date,2024"),
        ("order_status = 'COMPLETE'", r"\*EqualTo\(order_status,COMPLETE"),
    ],
)
def test_predicate_is_pushed_down_to_database(
    spark, odd_shop, database, fetches, condition, pushed
):
    orders_df = read_archived(spark, odd_shop, "db_orders", DATABASE_SCHEMAS["orders"])
    columns_ddl = "order_id BIGINT, order_date TIMESTAMP, order_customer_id BIGINT"
    database.execute(f"CREATE TABLE orders ({columns_ddl}, order_status VARCHAR(9000))")
    database.write(orders_df, "orders", "append")
    column = condition.split()[0]
    predicate = expr(condition)
    actual, expected = (
        to_multiset(
            table_source.read_table(spark, source, "orders", column, where=predicate)
        )
        for source in (database, odd_shop)
    )
    assert actual == expected and re.search(pushed, fetches[0], re.IGNORECASE)


def test_full_database_jobs_fetch_each_table_once(spark, odd_shop, database, fetches):
    populate_database(database, odd_shop, *DATABASE_SCHEMAS)
    for job in (orphan_key_audit, database_to_export_folders):
        assert_matches_sql(job(spark, database), job, odd_shop)
    assert len(fetches) == len(DATABASE_SCHEMAS)


def test_write_evaluates_input_once(spark, database):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    database.write(spark.range(10).mapInArrow(count_rows, "id bigint"), "ids")
    assert row_counter.value == database.read("ids").count() == 10


@settings(database=None)
@given(st.integers(-50, 50), st.integers(0, 50), st.integers(1, 60))
def test_equal_id_ranges_cover_each_id_exactly_once(min_id, width, num_partitions):
    predicates = equal_id_ranges("id", min_id, min_id + width, num_partitions)
    id_ranges = [range(int(p.split()[2]), int(p.split()[4]) + 1) for p in predicates]
    assert [row_id for ids in id_ranges for row_id in ids] == list(
        range(min_id, min_id + width + 1)
    )
    assert max(map(len, id_ranges)) - min(map(len, id_ranges)) <= 1


def test_failed_overwrite_preserves_existing_rows_and_drops_staging_table(
    spark, database
):
    database.execute(
        "CREATE TABLE ids (id BIGINT PRIMARY KEY)", "INSERT INTO ids VALUES (1)"
    )
    with pytest.raises(Exception, match="duplicate key"):
        database.write(spark.range(2).selectExpr("5L AS id"), "ids", "overwrite")
    assert to_tuples(database.read("ids")) == [(1,)]
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert to_tuples(spark.read.jdbc(database.url, user_tables_query)) == [("IDS",)]


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_insert = Database._insert
    duplicates = [spark.range(3)]

    def insert_with_simulated_retry(self, df, table, mode):
        original_insert(
            self, df.union(duplicates.pop()) if duplicates else df, table, mode
        )

    monkeypatch.setattr(Database, "_insert", insert_with_simulated_retry)
    database.write(spark.range(10), "ids")
    assert to_multiset(database.read("ids")) == to_multiset(zip(range(10)))


def test_bulk_loads_exports_into_database(spark, odd_shop, database):
    assert_matches_sql(
        bulk_load_exports(spark, odd_shop, database), bulk_load_exports, odd_shop
    )
