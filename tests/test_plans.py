"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from tests.support import to_multiset, get_physical_plan, sample_archive
from tillworks.operators.joins import lookup_join
from tillworks.plans.audits.reconciliation import orders_reconciliation
from tillworks.plans.records import order_items, roster
from tillworks.plans.records import orders as order_records
from tillworks.plans.reports import customers, departments, orders
from tillworks.plans.text import documents, logs

REPORTS = [
    customers.customer_summary,
    customers.customer_department_spend,
    customers.customers_without_completed_orders,
    departments.department_summary,
    departments.monthly_department_sales,
    departments.top_products_per_department,
    orders.orders_with_customer_name,
    orders.daily_completed_revenue,
    orders_reconciliation,
    logs.top_log_words,
]


@pytest.fixture
def plan(spark):
    return lambda job: get_physical_plan(job(spark, sample_archive("sf0.001")))


@pytest.mark.parametrize("job", REPORTS)
def test_reports_avoid_python_udfs_and_forced_broadcasts(plan, as_if_large, job):
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan(job))


@pytest.mark.parametrize(
    "job",
    [
        order_items.order_items_typed,
        order_items.order_items_loose_fields,
        order_records.order_date_conversion,
        documents.document_lines,
    ],
)
def test_parsing_avoids_shuffles_and_python_udfs(plan, job):
    assert not re.search("Exchange|Python|Arrow", plan(job))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThan(age,19)" in plan(roster.male_students_over)
    assert "EqualTo(order_status,COMPLETE)" in plan(orders.daily_completed_revenue)
    assert "ReadSchema: struct<order_customer_id:bigint>" in plan(
        customers.orders_per_customer
    )
    assert "ReadSchema: struct<value:string>" in plan(order_items.order_items_typed)


def test_department_sales_parses_only_required_fields(plan):
    assert plan(departments.sales_per_department).count("as decimal(18,2))") == 1


def test_department_summary_joins_sales_once(plan):
    assert (
        len(re.findall(r"Join \[product_id", plan(departments.department_summary))) == 1
    )
    assert "FullOuter" not in plan(departments.department_summary)


def test_rankings_apply_top_k_limit_per_partition(plan):
    assert re.search(
        "WindowGroupLimit .* Partial", plan(departments.top_products_per_department)
    )
    for job in (logs.top_log_words, order_records.first_orders):
        assert "TakeOrderedAndProject" in plan(job)


def test_salted_join_handles_task_retries_with_reordered_rows(spark, as_if_large):
    def fail_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[:10]
                raise ConnectionError("lost for the test")
            yield batch[::-1]

    df = spark.range(0, 400, 1, 4).withColumn("key", expr("if(id % 3 = 0, 7, id)"))
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    flaky_df = df.mapInArrow(fail_then_reverse, df.schema)
    assert to_multiset(
        lookup_join(flaky_df, lookup_df, "key", origin=df)
    ) == to_multiset(df.join(lookup_df, "key", "left"))
