"""Tests that models recover synthetic patterns and beat simple baselines on holdout data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest

from tests.support import to_multiset, to_tuples, query, sample_archive, write_archive
from tillworks.operators.forecasting import forecast_demand
from tillworks.operators.tastes import search
from tillworks.operators.tastes.model import EMBEDDING_DIM, Tastes
from tillworks.plans.models.forecast import (
    demand_forecast_backtest,
    department_demand_forecast,
)
from tillworks.plans.models.recommendations import (
    product_recommendations,
    recommendation_backtest,
)
from tillworks.plans.models.repurchase import customer_repurchase_prediction
from tillworks.plans.models.segments import MEASURES, customer_segments
from tillworks.session import settings
from tillworks.sources.memory import table_from_list
from tillworks.storage.workspace import materialize

PURCHASES_SQL = """
    SELECT DISTINCT order_customer_id, order_item_product_id
    FROM db_orders JOIN db_order_items ON order_item_order_id = order_id
    WHERE order_customer_id IS NOT NULL AND order_item_product_id IS NOT NULL
      AND order_date {comparison} '2024-11-01'
"""
DEMAND_SQL = """
    SELECT department_id, order_date::DATE AS day, count(*)
    FROM db_orders
    JOIN db_order_items ON order_item_order_id = order_id
    JOIN db_products ON product_id = order_item_product_id
    JOIN db_categories ON category_id = product_category_id
    JOIN db_departments ON department_id = category_department_id
    WHERE day IS NOT NULL
    GROUP BY department_id, day
"""
FORECAST_START = date(2024, 10, 1)


def group_purchases_by_customer(pairs):
    purchases = defaultdict(set)
    for customer, product in pairs:
        purchases[customer].add(product)
    return purchases


def assert_valid_recommendations(rows, pairs, top_k):
    """Assert each customer gets `top_k` distinct unpurchased products (or all available), highest score first."""
    purchases = group_purchases_by_customer(pairs)
    products = {product for _, product in pairs}
    recommendations = defaultdict(list)
    for row in sorted(rows):
        recommendations[row.customer_id].append(row)
    assert set(recommendations) <= set(purchases)
    for customer, purchased in purchases.items():
        ranks = list(range(1, min(top_k, len(products) - len(purchased)) + 1))
        scores = [row.score for row in recommendations[customer]]
        assert [row.place for row in recommendations[customer]] == ranks
        unpurchased = {row.product_id for row in recommendations[customer]} - purchased
        assert len(unpurchased) == len(ranks) and unpurchased <= products
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    archive = sample_archive("sf0.1")
    train, holdout = (
        set(query(archive, PURCHASES_SQL.format(comparison=c))) for c in ("<", ">=")
    )
    buyer_counts = Counter(product for _, product in train)
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in group_purchases_by_customer(train).items()
        for product in islice((p for p in bestsellers if p not in purchased), 10)
    }
    rows = product_recommendations(spark, archive).collect()
    assert_valid_recommendations(rows, train, 10)
    hits = {(row.customer_id, row.product_id) for row in rows} & holdout
    assert len(hits) >= 1.8 * len(baseline & holdout)


def test_recommendation_backtest_counts_hits_per_rank(spark):
    archive = sample_archive("sf0.001")
    holdout = set(query(archive, PURCHASES_SQL.format(comparison=">=")))
    rows = product_recommendations(spark, archive).collect()
    totals = Counter(row.place for row in rows)
    hits = Counter(
        row.place for row in rows if (row.customer_id, row.product_id) in holdout
    )
    assert hits
    assert to_multiset(recommendation_backtest(spark, archive)) == to_multiset(
        (r, totals[r], hits[r]) for r in totals
    )


def test_recommendations_recover_each_customers_product_cluster(spark):
    rng = np.random.default_rng(0)
    pairs = [
        (2**40 + customer, 100 * (customer % 40) + int(product))
        for customer in range(1200)
        for product in rng.integers(0, 8, 4)
    ]
    pairs += [(7, product) for product in sorted({product for _, product in pairs})[1:]]
    history_df = table_from_list(spark, pairs).toDF("customer_id", "product_id")
    rows = search.recommend(history_df, 3).collect()
    assert_valid_recommendations(rows, pairs, 3)
    assert (
        np.mean(
            [(row.customer_id - 2**40) % 40 == row.product_id // 100 for row in rows]
        )
        > 0.99
    )


def test_purchases_are_deduplicated_and_partitioned_by_customer(spark):
    history_df = spark.range(0, 700, 1, 6).selectExpr(
        "id % 50 AS customer_id", "id % 7 AS product_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs_df = materialize(search._distinct_pairs_by_customer(history_df), "pairs")
    rows = to_tuples(pairs_df.selectExpr("customer_id", "input_file_name()"))
    assert len(rows) == 50 * 7 and len(set(rows)) == 50
    assert len({file for _, file in rows}) > 1


def fit_customer_preferences(spark, materialize_fn):
    """Fit embeddings for 400 customers and 90 products, and return the model and purchases."""
    products = np.random.default_rng(1).integers(0, 90, 2200).tolist()
    pairs = sorted({(n % 400, product) for n, product in enumerate(products)})
    purchases_df = table_from_list(spark, pairs).toDF("customer_id", "product_id")
    return Tastes.learn(purchases_df, materialize_fn), purchases_df


def test_customer_embeddings_are_never_fully_materialized(spark):
    embedding_counts = []

    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        if "taste" in materialized_df.columns:
            embedding_counts.append(materialized_df.dropna(subset="taste").count())
        return materialized_df

    assert (
        search.rank_unpurchased_products(
            *fit_customer_preferences(spark, spy_materialize), 3, spy_materialize
        ).count()
        == 3 * 400
    )
    assert max(embedding_counts) == 90


def test_scores_match_when_most_products_are_joined_instead_of_broadcast(
    spark, monkeypatch
):
    def compute_scores():
        model, _ = fit_customer_preferences(spark, materialize)
        embedding_rows = (
            sorted(df.collect()) for df in (model.customers, model.offers)
        )
        customer_vectors, product_vectors = (
            np.array([row.taste for row in rows]) for rows in embedding_rows
        )
        return customer_vectors @ product_vectors.T

    expected = compute_scores()
    monkeypatch.setattr("tillworks.operators.tastes.model.POPULAR_PRODUCTS", 20)
    assert expected.shape == (400, 90) and np.allclose(
        compute_scores(), expected, rtol=0, atol=1e-8
    )


def test_top_k_search_matches_brute_force_and_prunes_customers_early(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "PRODUCTS_PER_PASS", 200)
    monkeypatch.setattr(search, "PRODUCTS_PER_TILE", 16)
    monkeypatch.setattr(search, "CUSTOMERS_PER_TILE", 7)
    # Small integers produce many ties. Customer 0 has a zero vector; customer 1 bought almost every product.
    rng = np.random.default_rng(0)
    customer_vectors, product_vectors = (
        rng.integers(-2, 3, (n, 3)) @ np.eye(3, EMBEDDING_DIM) for n in (60, 600)
    )
    customer_vectors[0], product_vectors = 0, product_vectors * rng.choice(
        [1.0, 4.0, 16.0], (600, 1)
    )
    purchase_mask = rng.random((60, 600)) < 0.1
    purchase_mask[1] = np.arange(600) > 2
    vector_dfs = [
        table_from_list(spark, enumerate(matrix.tolist()))
        for matrix in (customer_vectors, product_vectors)
    ]
    model = Tastes(
        vector_dfs[0].toDF("customer_id", "taste"),
        vector_dfs[1].toDF("product_id", "taste"),
    )
    purchases_df = table_from_list(
        spark, map(tuple, np.argwhere(purchase_mask).tolist())
    )
    row_counts = defaultdict(list)

    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        row_counts[label].append(materialized_df.count())
        return materialized_df

    ranked_df = search.rank_unpurchased_products(
        model, purchases_df.toDF("customer_id", "product_id"), 5, spy_materialize
    )
    expected = [
        (customer, rank, product, float(scores[product]) + 0)
        for customer, scores in enumerate(customer_vectors @ product_vectors.T)
        for rank, product in enumerate(
            sorted(
                np.flatnonzero(~purchase_mask[customer]).tolist(),
                key=lambda p: -scores[p],
            )[:5],
            1,
        )
    ]
    assert sorted(to_tuples(ranked_df)) == expected
    assert len(row_counts["picks"]) > 2 and row_counts["picks"][1] < 10


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_recommendations_handle_sparse_or_empty_input(spark, request, shop):
    archive = request.getfixturevalue(shop)
    rows = product_recommendations(spark, archive).collect()
    assert_valid_recommendations(
        rows, query(archive, PURCHASES_SQL.format(comparison="<")), 10
    )


def test_segments_are_compact_and_ordered_by_spend(spark):
    customers_pdf = customer_segments(spark, sample_archive("sf0.01")).toPandas()
    features = np.log1p(customers_pdf[list(MEASURES)].to_numpy(float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.98
    assert (
        np.square(features - centroids[labels]).sum() <= 0.2 * np.square(features).sum()
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_segmentation_handles_few_identical_or_no_customers(
    spark, odd_shop, empty_shop, tmp_path
):
    segments = dict(
        customer_segments(spark, odd_shop).select("customer_id", "segment").collect()
    )
    assert len(segments) == 7 and set(segments.values()) <= set(range(5))
    assert segments[10] == segments[99]
    uniform_archive = write_archive(
        tmp_path, db_orders=[(n, None, n) for n in range(9)]
    )
    assert (
        to_tuples(customer_segments(spark, uniform_archive).select("segment"))
        == [(0,)] * 9
    )
    assert customer_segments(spark, empty_shop).isEmpty()


def test_forecast_extrapolates_trend_with_weekly_seasonality(spark):
    def compute_demand(offset):
        day = FORECAST_START + timedelta(offset)
        return int((5000 + 10 * offset) * (1.5 if day.weekday() >= 5 else 0.8))

    history = [
        (1, FORECAST_START + timedelta(t), compute_demand(t)) for t in range(-280, 0)
    ]
    history = table_from_list(spark, history).toDF("department_id", "day", "items")
    rows = sorted(forecast_demand(history, FORECAST_START, 28).collect())
    assert [row.item_forecast for row in rows] == pytest.approx(
        list(map(compute_demand, range(28))), 0.05
    )


def test_single_outlier_shifts_mean_baseline_but_not_forecast(spark):
    history = [
        (1, FORECAST_START + timedelta(t), 20_100 if t == -5 else 100)
        for t in range(-200, 0)
    ]
    demand_df = table_from_list(spark, history).toDF("department_id", "day", "items")
    for row in forecast_demand(demand_df, FORECAST_START, 28).collect():
        assert (row.item_forecast, row.flat_mean) == (pytest.approx(100, 0.05), 200)


def test_level_shift_is_not_treated_as_outlier(spark):
    history = [
        (1, FORECAST_START + timedelta(t), 1000 if t >= -25 else 100)
        for t in range(-300, 0)
    ]
    demand_df = table_from_list(spark, history).toDF("department_id", "day", "items")
    for row in forecast_demand(demand_df, FORECAST_START, 28).collect():
        assert row.flat_mean == 175 and row.item_forecast > 2 * row.flat_mean


def test_once_weekly_demand_is_not_treated_as_outlier(spark):
    history = [(1, FORECAST_START + timedelta(t), 5000) for t in range(-280, 0, 7)]
    demand_df = table_from_list(spark, history).toDF("department_id", "day", "items")
    (row,) = forecast_demand(demand_df, FORECAST_START, 1).collect()
    assert row.item_forecast == pytest.approx(5000, 0.05)


def run_and_validate_forecast(spark, archive):
    """Validate the forecast's dates and mean baselines, and return its rows and the actual demand."""
    demand = Counter(
        {(department, day): n for department, day, n in query(archive, DEMAND_SQL)}
    )
    train_totals = Counter()
    for (department, day), item_count in demand.items():
        train_totals += {department: item_count if day < FORECAST_START else 0}
    rows = department_demand_forecast(spark, archive).collect()
    days = [FORECAST_START + timedelta(offset) for offset in range(28)]
    assert sorted(row[:2] for row in rows) == [
        (d, day) for d in sorted(train_totals) for day in days
    ]
    for row in rows:
        num_train_days = (FORECAST_START - min(day for _, day in demand)).days
        assert row.flat_mean == pytest.approx(
            train_totals[row.department_id] / num_train_days
        )
        assert 0 <= row.item_forecast < np.inf
    return rows, demand


def test_forecast_beats_mean_baseline_on_holdout(spark):
    rows, demand = run_and_validate_forecast(spark, sample_archive("sf0.1"))
    error = sum(abs(row.item_forecast - demand[row[:2]]) for row in rows)
    assert error <= 0.6 * sum(abs(row.flat_mean - demand[row[:2]]) for row in rows)


def test_forecast_backtest_reports_mae_per_department(spark):
    archive = sample_archive("sf0.001")
    rows, demand = run_and_validate_forecast(spark, archive)
    report = demand_forecast_backtest(spark, archive).collect()
    assert len(report) * 28 == len(rows)
    for department, *metrics in report:
        daily_values = np.array(
            [(demand[row[:2]], *row[2:]) for row in rows if row[0] == department]
        )
        errors = np.abs(daily_values[:, 1:] - daily_values[:, :1]).mean(axis=0)
        assert metrics == pytest.approx([daily_values[:, 0].sum(), *errors])


def test_forecast_trains_only_on_data_before_start_date(spark):
    history = [
        (1, FORECAST_START + timedelta(t), 10 if t < 0 else 9999)
        for t in range(-14, 14)
    ]
    demand_df = table_from_list(spark, [*history, (2, FORECAST_START, 5)])
    forecast_df = forecast_demand(
        demand_df.toDF("department_id", "day", "items"), FORECAST_START, 1
    )
    assert to_tuples(forecast_df) == [(1, FORECAST_START, pytest.approx(10), 10)]


def test_forecast_handles_sparse_or_empty_input(spark, odd_shop, empty_shop):
    assert run_and_validate_forecast(spark, odd_shop)[0]
    assert not run_and_validate_forecast(spark, empty_shop)[0]


def test_repurchase_prediction_beats_constant_baseline_on_holdout(spark):
    archive = sample_archive("sf0.1")
    expected_records = query(
        archive,
        """SELECT order_customer_id, count_if(order_date < '2024-11-01') AS order_num,
                  max(order_date) FILTER (order_date < '2024-11-01'),
                  bool_or(order_date::DATE BETWEEN '2024-11-01' AND '2024-12-30')
           FROM db_orders WHERE order_customer_id IS NOT NULL
           GROUP BY ALL HAVING order_num > 0 ORDER BY ALL""",
    )
    rows = sorted(customer_repurchase_prediction(spark, archive).collect())
    assert [row[:3] for row in rows] == [record[:3] for record in expected_records]
    labels = np.array([record[3] for record in expected_records], float)
    assert (
        np.mean((labels - [row.probability for row in rows]) ** 2)
        <= 0.85 * labels.var()
    )


def test_repurchase_prediction_ignores_future_orders_and_handles_empty_training_set(
    spark, tmp_path, empty_shop
):
    past_orders = [(n, datetime(2024, 10, 1 + n), n % 3) for n in range(9)]
    datasets = {
        "earlier": past_orders,
        "all": [*past_orders, (9, datetime(2024, 11, 1), 0), (10, None, 5)],
    }
    expected, actual = (
        to_multiset(
            customer_repurchase_prediction(
                spark, write_archive(tmp_path / name, db_orders=orders)
            )
        )
        for name, orders in datasets.items()
    )
    assert expected == actual and len(expected) == 3
    assert customer_repurchase_prediction(spark, empty_shop).isEmpty()
