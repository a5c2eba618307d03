"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter

import pytest

from tests.support import query, sample_archive, write_text
from tillworks.operators.heavy_words import summarize_words
from tillworks.plans.estimates.customers import (
    approx_buyers_per_department,
    approx_customer_spend_quantiles,
    approx_products_per_customer,
)
from tillworks.plans.estimates.words import approx_frequent_log_words
from tillworks.session import settings
from tillworks.sources.lines import read_text

PER_CUSTOMER_SQL = """
    SELECT order_customer_id, {measure}
    FROM db_orders LEFT JOIN db_order_items ON order_item_order_id = order_id
    WHERE order_customer_id IS NOT NULL
    GROUP BY order_customer_id
"""
DISTINCT_BUYERS_SQL = """
    SELECT department_id, coalesce(month, 'all'), count(DISTINCT order_customer_id)
    FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM db_orders)
    JOIN db_order_items ON order_item_order_id = order_id
    JOIN db_products ON product_id = order_item_product_id
    JOIN db_categories ON category_id = product_category_id
    JOIN db_departments ON department_id = category_department_id
    WHERE order_customer_id IS NOT NULL AND month IS NOT NULL
    GROUP BY department_id, ROLLUP (month)
"""


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def shop(request):
    if request.param == "sample_shop":
        return sample_archive("sf0.1")
    return request.getfixturevalue(request.param)


def test_products_per_customer(spark, shop):
    exact = dict(
        query(
            shop,
            PER_CUSTOMER_SQL.format(measure="count(DISTINCT order_item_product_id)"),
        )
    )
    estimates = approx_products_per_customer(spark, shop).collect()
    assert sorted(customer for customer, _ in estimates) == sorted(exact)
    for customer, estimate in estimates:
        assert estimate == pytest.approx(exact[customer], rel=0.1)


def test_buyers_per_department(spark, shop):
    exact = {
        (department, period): count
        for department, period, count in query(shop, DISTINCT_BUYERS_SQL)
    }
    estimates = approx_buyers_per_department(spark, shop).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.buyer_estimate == pytest.approx(exact[row[:2]], rel=0.03)


def test_spend_quantiles(spark, shop):
    sql = PER_CUSTOMER_SQL.format(measure="coalesce(sum(order_item_subtotal), 0)")
    spends = [spend for _, spend in query(shop, sql)]
    rows = approx_customer_spend_quantiles(spark, shop).collect()
    assert sorted(row.percent for row in rows) == [10, 25, 50, 75, 90, 99]
    for percentile, spend, num_customers in rows:
        assert num_customers == len(spends)
        assert spend in spends if spends else spend is None
        assert (
            sum(s < spend for s in spends)
            <= (percentile / 100 + 0.001) * len(spends) + 1
        )
        assert (
            sum(s <= spend for s in spends)
            >= (percentile / 100 - 0.001) * len(spends) - 1
        )


def test_frequent_words(spark, shop):
    lines = query(shop, "SELECT value FROM user_logs")
    exact = Counter(word for (line,) in lines for word in line.split(" "))
    total = exact.total()
    rows = approx_frequent_log_words(spark, shop).collect()
    assert {row.word for row in rows} >= {
        word for word in exact if exact[word] >= total / 1000
    }
    assert len({row.word for row in rows}) == len(rows)
    for word, estimate, total_words in rows:
        assert total_words == total
        assert exact[word] >= total / 2000
        assert 0 <= exact[word] - estimate <= total / 4000


def test_word_summary_size_is_bounded_for_high_cardinality_input(spark, tmp_path):
    lines = [f"rare{n} common" if n > 700 else f"rare{n} other{n}" for n in range(1000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        text_df = read_text(spark, write_text(tmp_path, {"log": lines}))
        summary = dict(summarize_words(text_df, counters=19).collect())
    assert len(summary) <= 20
    assert sum(summary.values()) == 2000
    assert 299 - 2000 / 20 <= summary["common"] <= 299
