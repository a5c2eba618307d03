"""Train customer and product embeddings.

An embedding is much larger than a customer's purchase list, so the embeddings of the most popular
products are shipped to every task and customer embeddings are recomputed where needed. The other
product embeddings stay in a table that is joined to their purchases, which scales to any number
of products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sort_array,
    zip_with,
)

from tillworks.operators.joins import lookup_join
from tillworks.storage.workspace import Materializer

EMBEDDING_DIM = 64
NUM_ITERATIONS = 3
MAX_SELF_WEIGHT = 0.25
# Keeps whitening well defined when there are fewer products or customers than dimensions.
RIDGE = 1e-9
# Maximum number of product embeddings shipped to every task (17 MB).
POPULAR_PRODUCTS = 2**15
SLOT_SUMS_SCHEMA = "slot int, taste array<double>, count bigint"


@dataclass(frozen=True)
class Tastes:
    """Embeddings (`taste`) per `customer_id` and per `product_id`, scored by dot product."""

    customers: DataFrame
    offers: DataFrame

    @classmethod
    def learn(cls, purchases: DataFrame, materialize: Materializer) -> "Tastes":
        """Train on a non-empty DataFrame of distinct (`customer_id`, `product_id`) pairs."""
        totals = purchases.agg(count("*"), count_distinct("customer_id"))
        purchase_count, customer_count = totals.first()
        # The fraction of a product's own embedding that feeds back through its buyers each
        # iteration. Subtracting it leaves the signal from other products and speeds up convergence.
        self_weight = min(customer_count / purchase_count, MAX_SELF_WEIGHT)
        products = materialize(
            _init_embeddings(purchases, purchase_count), "product-tastes"
        )
        baskets = _Baskets.of(purchases, products, materialize)
        for _ in range(NUM_ITERATIONS):
            means = baskets.buyer_means(baskets.customer_tastes(products, materialize))
            updated = products.join(means, "product_id").withColumn(
                "taste",
                zip_with(
                    "mean", "taste", lambda mean, current: mean - self_weight * current
                ),
            )
            products = materialize(
                _whiten_embeddings(materialize(updated.drop("mean"), "learned")),
                "product-tastes",
            )
        weighted_products = products.selectExpr(
            "product_id", "transform(taste, axis -> axis * share) taste"
        )
        return cls(
            baskets.customer_tastes(products, materialize).select(
                "customer_id", "taste"
            ),
            weighted_products,
        )


@dataclass(frozen=True)
class _Baskets:
    """Each customer's product `count` and the indices (`slots`) of their `popular` products.

    `rare` holds the customer-product pairs for the remaining long-tail products, if any.
    """

    popular: pa.Table
    customers: DataFrame
    rare: DataFrame | None

    @classmethod
    def of(
        cls, purchases: DataFrame, products: DataFrame, materialize: Materializer
    ) -> "_Baskets":
        ranked = (
            products.dropna().orderBy(desc("share"), "product_id").select("product_id")
        )
        popular = ranked.limit(POPULAR_PRODUCTS).toArrow()
        popular = popular.append_column(
            "slot", pa.array(range(len(popular)), pa.int32())
        )
        slot_lookup = broadcast(purchases.sparkSession.createDataFrame(popular))
        indexed = purchases.dropna(subset="product_id").join(
            slot_lookup, "product_id", "left"
        )
        customers = indexed.groupBy("customer_id").agg(
            sort_array(collect_list("slot")).alias("slots"), count("*").alias("count")
        )
        rare = indexed.filter("slot IS NULL").drop("slot")
        rare = (
            materialize(rare, "rare-purchases")
            if len(popular) == POPULAR_PRODUCTS
            else None
        )
        return cls(popular, materialize(customers, "baskets"), rare)

    def customer_tastes(
        self, products: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return each customer's basket with the mean embedding of its products as `taste`."""
        slot_lookup = broadcast(products.sparkSession.createDataFrame(self.popular))
        popular_embeddings = as_matrix(
            products.join(slot_lookup, "product_id").toArrow().sort_by("slot")["taste"]
        )

        @arrow_udf("array<double>")
        def average_embeddings(
            slots: pa.Array, rare_sums: pa.Array, counts: pa.Array
        ) -> pa.Array:
            sums = _scatter_add(
                popular_embeddings, *_flatten_purchase_indices(slots), len(slots)
            )
            sums[np.flatnonzero(rare_sums.is_valid())] += as_matrix(rare_sums)
            return as_lists(sums / counts.to_numpy()[:, None])

        if self.rare is None:
            customers = self.customers.withColumn(
                "taste", lit(None).cast("array<double>")
            )
        else:
            rare_sums = _aggregate_embeddings(self.rare, products, "product_id").drop(
                "count"
            )
            customers = materialize(
                self.customers.join(rare_sums, "customer_id", "left"), "rare-tastes"
            )
        return customers.withColumn(
            "taste", average_embeddings("slots", "taste", "count")
        )

    def buyer_means(self, customers: DataFrame) -> DataFrame:
        """Compute the `mean` embedding of each product's buyers."""
        buyers = customers.dropna(subset="customer_id").select("slots", "taste")
        sums = buyers.mapInArrow(
            partial(_sum_buyer_embeddings, len(self.popular)), SLOT_SUMS_SCHEMA
        )
        slot_lookup = broadcast(customers.sparkSession.createDataFrame(self.popular))
        sums = sums.join(slot_lookup, "slot").drop("slot")
        if self.rare is not None:
            buyers = customers.filter("size(slots) < count")
            sums = sums.unionByName(
                _aggregate_embeddings(self.rare, buyers, "customer_id")
            )
        sums = sums.groupBy("product_id").agg(
            _embedding_sum_expr(), F.sum("count").alias("count")
        )
        return sums.selectExpr(
            "product_id", "transform(taste, axis -> axis / count) AS mean"
        )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int = EMBEDDING_DIM
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _init_embeddings(purchases: DataFrame, purchase_count: int) -> DataFrame:
    """Return each product's purchase `share` and a deterministic pseudorandom embedding."""
    noise_sql = "xxhash64(product_id, axis) / pow(2, 63)"
    embedding = expr(
        f"transform(sequence(1, {EMBEDDING_DIM}), axis -> if(axis = 1, 1, {noise_sql}))"
    )
    share = (count("*") / purchase_count).alias("share")
    return purchases.groupBy("product_id").agg(share).withColumn("taste", embedding)


def _aggregate_embeddings(
    purchases: DataFrame, embeddings: DataFrame, join_key: str
) -> DataFrame:
    """Sum and count product embeddings per customer, or customer embeddings per product."""
    (group_key,) = set(purchases.columns) - {join_key}
    joined = lookup_join(
        purchases, embeddings.select(join_key, "taste"), join_key, "inner"
    )
    return joined.groupBy(group_key).agg(
        _embedding_sum_expr(), count("*").alias("count")
    )


def _sum_buyer_embeddings(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's buyer embeddings into one SLOT_SUMS_SCHEMA row per popular product sold."""
    sums = np.zeros((size, EMBEDDING_DIM))
    counts = np.zeros(size, np.int64)
    for batch in batches:
        slots, buyer_indices = _flatten_purchase_indices(batch["slots"])
        sums += _scatter_add(as_matrix(batch["taste"]), buyer_indices, slots, size)
        counts += np.bincount(slots, minlength=size)
    active_slots = np.flatnonzero(counts).astype(np.int32)
    yield pa.record_batch(
        {
            "slot": active_slots,
            "taste": as_lists(sums[active_slots]),
            "count": counts[active_slots],
        }
    )


def _flatten_purchase_indices(slots: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of slots and row indices."""
    row_indices = np.repeat(np.arange(len(slots)), slots.value_lengths())
    return slots.flatten().to_numpy().astype(np.int64), row_indices


def _scatter_add(
    embeddings: np.ndarray, source_rows: np.ndarray, target_rows: np.ndarray, size: int
) -> np.ndarray:
    """Sum source rows into target rows, one dimension at a time to avoid copying embeddings."""
    sums = [
        np.bincount(target_rows, column.take(source_rows), size)
        for column in embeddings.T
    ]
    return np.stack(sums, axis=1, dtype=float)


def _embedding_sum_expr() -> Column:
    sums_sql = ", ".join(f"sum(get(taste, {dim}))" for dim in range(EMBEDDING_DIM))
    return expr(f"array({sums_sql}) AS taste")


def _whiten_embeddings(products: DataFrame) -> DataFrame:
    """Orthonormalize the dimensions, weighted by purchase share, keeping the first one constant."""
    moments = (
        products.selectExpr("share", "taste", "posexplode(taste) AS (axis, value)")
        .selectExpr("axis", "transform(taste, other -> share * value * other) AS taste")
        .groupBy("axis")
        .agg(_embedding_sum_expr())
    )
    moments = as_matrix(moments.toArrow().sort_by("axis")["taste"])
    whitening_matrix = np.linalg.inv(
        np.linalg.cholesky(moments + RIDGE * np.eye(EMBEDDING_DIM))
    ).T

    @arrow_udf("array<double>")
    def whiten(embeddings: pa.Array) -> pa.Array:
        return as_lists(as_matrix(embeddings) @ whitening_matrix)

    return products.withColumn("taste", whiten("taste"))
