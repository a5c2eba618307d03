"""Check that each job with a reference SQL query matches it across datasets and input formats."""

import inspect

import pytest

from tests.support import (
    assert_matches_sql,
    to_tuples,
    sample_archive,
    sql_file,
    unpack_archive,
)
from tillworks.jobs import JOBS
from tillworks.plans.reports import customers, departments

JOBS_WITH_SQL = [job for job in JOBS if sql_file(job).exists()]
TEXT_SOURCES = {
    "catalog_files": "exports",
    "order_files": "exports/orders",
    "order_item_files": "exports/order_items",
    "user_logs": "logs",
}


def text_source(job):
    """Return the text folder that can serve as the job's only input, or None."""
    sql = sql_file(job).read_text(encoding="utf-8")
    folders = [folder for table, folder in TEXT_SOURCES.items() if table in sql]
    return folders[0] if folders else None


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def odd_files(odd_shop, tmp_path_factory):
    root = tmp_path_factory.mktemp("odd-files")
    unpack_archive(odd_shop, root)
    return root


@parametrize_jobs(JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, job):
    archive = sample_archive("sf0.01")
    assert_matches_sql(job(spark, archive), job, archive)


@parametrize_jobs(JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_shop, job):
    assert_matches_sql(job(spark, odd_shop), job, odd_shop)


@parametrize_jobs(JOBS_WITH_SQL)
def test_matches_sql_on_empty_input(spark, empty_shop, job):
    assert_matches_sql(job(spark, empty_shop), job, empty_shop)


@parametrize_jobs(JOBS_WITH_SQL)
def test_matches_sql_with_salted_joins(spark, odd_shop, as_if_large, job):
    assert_matches_sql(job(spark, odd_shop), job, odd_shop)


@parametrize_jobs([job for job in JOBS_WITH_SQL if text_source(job)])
def test_matches_sql_on_text_files(spark, odd_shop, odd_files, job):
    database_arguments = {"against", "start_from"} & set(
        inspect.signature(job).parameters
    )
    source = str(odd_files / text_source(job))
    result = job(spark, source, **dict.fromkeys(database_arguments, odd_shop))
    assert_matches_sql(result, job, odd_shop)


@parametrize_jobs(
    [
        customers.customer_summary,
        departments.department_summary,
        departments.sales_per_department,
        departments.categories_per_department,
    ]
)
def test_reports_are_sorted_by_numeric_id_nulls_first(spark, odd_shop, job):
    ids = [row[0] for row in to_tuples(job(spark, odd_shop))]
    assert len(ids) > 2
    assert ids == sorted(ids, key=lambda row_id: (row_id is not None, row_id))
