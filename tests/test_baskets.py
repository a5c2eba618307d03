"""Tests for basket analysis against brute-force results, with no, some or all baskets classified as bulk."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.support import to_multiset, sample_archive
from tillworks.operators.baskets import bulk
from tillworks.operators.baskets.centrality import compute_product_pagerank
from tillworks.operators.baskets.itemsets import find_frequent_itemsets
from tillworks.operators.baskets.pairs import BasketCensus, Baskets
from tillworks.plans.baskets.affinity import product_copurchase_rank
from tillworks.schemas import INTEGER, build_schema
from tillworks.sources.memory import table_from_list
from tillworks.sources.tables import read_table


def generate_items():
    rng = random.Random(1)
    items = [
        (order, rng.randrange(14))
        for order in range(40)
        for _ in range(rng.randint(1, 9))
    ]
    duplicate_basket_items = [
        (order, product) for order in range(50, 54) for product in (1, 2, 3, 10, 2**40)
    ]
    return [
        *items,
        *duplicate_basket_items,
        *[(60, 77)] * 8,
        (None, 1),
        (None, 2),
        (61, None),
        (62, -5),
        (62, 3),
    ]


ITEMS = generate_items()


def expected_baskets(items):
    baskets = defaultdict(set)
    for order, product in items:
        if order is not None and product is not None:
            baskets[order].add(product)
    return list(baskets.values())


def expected_partners(items):
    copurchases = defaultdict(Counter)
    for basket in expected_baskets(items):
        for product, partner in permutations(basket, 2):
            copurchases[product][partner] += 1
    return copurchases


def assert_matches_pagerank(result_df, items, iterations):
    graph = expected_partners(items)
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        contributions = {
            product: scores[product] / graph[product].total() for product in graph
        }
        scores = {
            product: 0.15 / len(graph)
            + 0.85 * sum(contributions[p] * weight for p, weight in edges.items())
            for product, edges in graph.items()
        }
    rows = result_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (p, len(graph[p])) for p in graph
    )
    assert {row.product_id: row.score for row in rows} == pytest.approx(
        scores, rel=1e-10
    )


@pytest.fixture
def items(spark):
    return table_from_list(
        spark, ITEMS, build_schema(order_id=INTEGER, product_id=INTEGER)
    ).dropna()


@pytest.fixture(params=[100, 5, 0], ids=["regular", "mixed", "bulk"])
def baskets(items, request, monkeypatch):
    monkeypatch.setattr(bulk, "GROUPS_PER_TILE", 3)
    return Baskets.of(items, BasketCensus.of(items, request.param))


@pytest.mark.parametrize("max_regular_items", [100, 5, 0])
def test_all_baskets_are_counted(items, max_regular_items):
    assert BasketCensus.of(items, max_regular_items).basket_num == len(
        expected_baskets(ITEMS)
    )


def test_top_partners(baskets):
    expected = [
        (product, rank, partner, counts[partner])
        for product, counts in expected_partners(ITEMS).items()
        for rank, partner in enumerate(
            sorted(counts, key=lambda p: (-counts[p], p))[:3], start=1
        )
    ]
    assert to_multiset(baskets.top_partners(3)) == to_multiset(expected)


def test_frequent_itemsets(baskets):
    support_counts = Counter(
        subset
        for basket in expected_baskets(ITEMS)
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    condensed = baskets.condensed()
    actual = [
        (tuple(itemset), count)
        for itemset, count in find_frequent_itemsets(condensed, 3).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        entry for entry in support_counts.items() if entry[1] >= 3
    )


def test_pagerank(baskets):
    assert_matches_pagerank(compute_product_pagerank(baskets, 6, 0.85), ITEMS, 6)


@pytest.mark.parametrize("baskets", [5], indirect=True)
def test_pagerank_with_salted_joins(as_if_large, baskets):
    assert_matches_pagerank(compute_product_pagerank(baskets, 2, 0.85), ITEMS, 2)


def test_pagerank_on_sample_dataset(spark):
    archive = sample_archive("sf0.01")
    items = read_table(
        spark, archive, "order_items", "order_id", "product_id"
    ).collect()
    assert_matches_pagerank(product_copurchase_rank(spark, archive), items, 20)


def test_pagerank_is_empty_for_empty_input(spark, empty_shop):
    assert product_copurchase_rank(spark, empty_shop, iterations=2).isEmpty()


def test_large_basket_is_counted_without_materializing_pairs(spark):
    size = 200_000
    large_basket_df = spark.range(size).selectExpr("1L AS order_id", "id AS product_id")
    baskets = Baskets.of(
        large_basket_df.union(table_from_list(spark, [(2, 5), (2, 900)]))
    )
    partners_df = baskets.top_partners(2).filter("product_id IN (0, 5)")
    assert to_multiset(partners_df) == to_multiset(
        [(0, 1, 1, 1), (0, 2, 2, 1), (5, 1, 900, 2), (5, 2, 0, 1)]
    )
    assert (
        baskets.neighbour_counts().filter(f"neighbour_num = {size - 1}").count() == size
    )
