"""Exact top-k search for each customer's unpurchased products, without scoring every product.

A dot product is bounded by the product of the two vector norms. Products are therefore scanned in
descending norm order, and a customer's search stops once the next product's upper bound is below
their k-th best score (Teflioudi, Gemulla and Mykytiuk, "LEMP", SIGMOD 2015).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, desc, expr

from tillworks.operators.tastes.model import Tastes, as_lists, as_matrix
from tillworks.schemas import INTEGER, REAL, SMALL_INTEGER, build_schema
from tillworks.sources.memory import empty_table
from tillworks.storage.workspace import Materializer, materialize, scratch_tables

RECOMMENDATION_SCHEMA = build_schema(
    customer_id=INTEGER, place=SMALL_INTEGER, product_id=INTEGER, score=REAL
)
# Number of candidate products broadcast in each search pass (17 MB).
PRODUCTS_PER_PASS = 2**15
PRODUCTS_PER_TILE = 128
CUSTOMERS_PER_TILE = 4096
# Rounding to single precision can push a score slightly above its upper bound.
ROUNDING_SAFETY_FACTOR = 1 + 1e-6


def recommend(history: DataFrame, count: int) -> DataFrame:
    """Return each customer's top `count` unpurchased products, given `customer_id`/`product_id` pairs."""
    with scratch_tables(history.sparkSession) as materializer:
        purchases = materializer(
            _distinct_pairs_by_customer(history), "products-bought"
        )
        if count < 1 or purchases.isEmpty():
            return empty_table(history.sparkSession, RECOMMENDATION_SCHEMA)
        recommendations = rank_unpurchased_products(
            Tastes.learn(purchases, materializer), purchases, count, materializer
        )
        return materialize(recommendations, "suggestions")


def rank_unpurchased_products(
    model: Tastes, purchases: DataFrame, count: int, materializer: Materializer
) -> DataFrame:
    """Return RECOMMENDATION_SCHEMA rows for all customers, breaking ties by lowest product id."""
    norm = expr("sqrt(aggregate(taste, 0D, (total, axis) -> total + axis * axis))")
    remaining = materializer(model.offers.withColumn("length", norm), "offers")
    active_customers = model.customers.selectExpr(
        "customer_id",
        "taste",
        f"array_repeat(0L, {count}) AS picks",
        f"array_repeat(double('-inf'), {count}) AS scores",
        "false AS is_settled",
    )
    finished = []
    while not finished or not active_customers.isEmpty():
        candidates = (
            remaining.orderBy(desc("length"), "product_id")
            .limit(PRODUCTS_PER_PASS)
            .toArrow()
        )
        pass_result = _run_search_pass(
            active_customers, candidates, purchases, materializer
        )
        finished.append(pass_result.filter("is_settled"))
        active_customers = pass_result.filter("NOT is_settled")
        for last in candidates[-1:].to_pylist():
            tied = (remaining.length == last["length"]) & (
                remaining.product_id > last["product_id"]
            )
            remaining = remaining.filter((remaining.length < last["length"]) | tied)
    return (
        reduce(DataFrame.union, finished)
        .selectExpr("customer_id", "picks", "posexplode(scores) AS (at, score)")
        .filter("score > double('-inf')")
        .selectExpr(
            "customer_id", "at + 1 AS place", "picks[at] AS product_id", "score"
        )
    )


def _distinct_pairs_by_customer(history: DataFrame) -> DataFrame:
    """Return distinct (customer, product) pairs, partitioned and sorted by customer.

    Co-locating a customer's rows lets every pass sum their factor vectors map-side, shuffling one
    vector per customer instead of one per purchase.
    """
    pairs = history.select("customer_id", "product_id").distinct()
    return pairs.hint("rebalance", "customer_id").sortWithinPartitions(
        "customer_id", "product_id"
    )


def _run_search_pass(
    customers: DataFrame,
    candidates: pa.Table,
    purchases: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Update each customer's top k from `candidates`, whose size also bounds the `owned` arrays."""
    spark = customers.sparkSession
    candidate_ids = broadcast(spark.createDataFrame(candidates.select(["product_id"])))
    purchased = purchases.join(candidate_ids, "product_id", "left_semi").groupBy(
        "customer_id"
    )
    purchased = purchased.agg(collect_list("product_id").alias("owned"))
    broadcast_candidates = spark.sparkContext.broadcast(candidates)
    try:
        update_top_k = partial(
            _update_top_k_batches,
            broadcast_candidates,
            len(candidates) < PRODUCTS_PER_PASS,
        )
        result = customers.join(purchased, "customer_id", "left")
        result = result.mapInArrow(update_top_k, customers.schema.toNullable())
        # The factor vector dominates the row size, so keep it only if another pass needs it.
        return materializer(
            result.withColumn("taste", expr("if(is_settled, NULL, taste)")), "picks"
        )
    finally:
        broadcast_candidates.destroy()


def _update_top_k_batches(
    sent: Broadcast, is_last_pass: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CUSTOMERS_PER_TILE):
            customers = batch.slice(start, CUSTOMERS_PER_TILE)
            top_ids, top_scores, is_active = _score_candidates(customers, sent.value)
            updated_columns = [
                as_lists(top_ids),
                as_lists(top_scores),
                pa.array(~is_active | is_last_pass),
            ]
            yield pa.record_batch(
                [*customers.columns[:2], *updated_columns], customers.schema.names[:5]
            )


def _score_candidates(
    customers: pa.RecordBatch, candidates: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return updated top-k ids and scores, and a mask of customers still active at the last tile."""
    count = len(customers["picks"][0])
    top_ids, top_scores = (
        as_matrix(customers[name], count).copy() for name in ("picks", "scores")
    )
    customer_factors = as_matrix(customers["taste"])
    product_factors = as_matrix(candidates["taste"])
    ids = candidates["product_id"].to_numpy()
    product_norms = candidates["length"].to_numpy()
    buyer_idx = customers["owned"].value_parent_indices().to_numpy()
    purchased_idx = pc.index_in(customers["owned"].flatten(), pa.array(ids)).to_numpy()
    norm_bounds = np.linalg.norm(customer_factors, axis=1) * ROUNDING_SAFETY_FACTOR
    is_active = np.ones(len(customer_factors), bool)
    for start in range(0, len(ids), PRODUCTS_PER_TILE):
        is_active &= norm_bounds * product_norms[start] >= top_scores[:, -1]
        if not is_active.any():
            break
        tile = slice(start, start + PRODUCTS_PER_TILE)
        tile_scores = (customer_factors[is_active] @ product_factors[tile].T).astype(
            np.float32
        )
        is_excluded = (
            is_active[buyer_idx]
            & (purchased_idx >= tile.start)
            & (purchased_idx < tile.stop)
        )
        tile_scores[
            np.cumsum(is_active)[buyer_idx[is_excluded]] - 1,
            purchased_idx[is_excluded] - start,
        ] = -np.inf
        top_ids[is_active], top_scores[is_active] = _merge_top_k(
            top_ids[is_active], top_scores[is_active], ids[tile], tile_scores
        )
    return top_ids, top_scores, is_active


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    ids: np.ndarray,
    tile_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the products `ids`, scored by `tile_scores`, into each row's current top k."""
    rows, columns = np.nonzero(tile_scores >= top_scores[:, -1:])
    all_rows = np.concatenate(
        [np.repeat(np.arange(len(top_ids)), top_ids.shape[1]), rows]
    )
    all_ids = np.concatenate([top_ids.ravel(), ids[columns]])
    all_scores = np.concatenate([top_scores.ravel(), tile_scores[rows, columns]])
    order = np.lexsort((all_ids, -all_scores, all_rows))
    row_starts = np.searchsorted(all_rows[order], np.arange(len(top_ids)))
    top_k_idx = order[row_starts[:, None] + np.arange(top_ids.shape[1])]
    return all_ids[top_k_idx], all_scores[top_k_idx]
