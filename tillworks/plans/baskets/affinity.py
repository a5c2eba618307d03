"""Market basket analysis. A basket is the set of products in one order, with no size limit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tillworks.operators.baskets.centrality import compute_product_pagerank
from tillworks.operators.baskets.itemsets import (
    find_frequent_itemsets,
    drop_infrequent_products,
)
from tillworks.operators.baskets.pairs import BasketCensus, Baskets
from tillworks.sources.tables import TableSource, read_table


def products_bought_together(
    spark: SparkSession, source: TableSource, count: int = 5
) -> DataFrame:
    """Return each product's top `count` co-purchased products, breaking ties by lowest id."""
    return Baskets.of(_read_items(spark, source)).top_partners(count)


def frequent_product_sets(
    spark: SparkSession, source: TableSource, min_baskets: int = 5, one_in: int = 2000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must occur in at least `min_baskets` baskets, with support of at least 1 / `one_in`.
    """
    items = _read_items(spark, source)
    basket_stats = BasketCensus.of(items)
    min_support_count = max(min_baskets, math.ceil(basket_stats.basket_num / one_in))
    baskets = Baskets.of(
        drop_infrequent_products(items, min_support_count), basket_stats
    ).condensed()
    return find_frequent_itemsets(baskets, min_support_count).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("product_ids"),
        size("itemset").alias("set_size"),
        "order_num",
        (col("order_num") / basket_stats.basket_num).alias("support"),
    )


def product_copurchase_rank(
    spark: SparkSession,
    source: TableSource,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return compute_product_pagerank(
        Baskets.of(_read_items(spark, source)), iterations, damping
    )


def _read_items(spark: SparkSession, source: TableSource) -> DataFrame:
    return read_table(spark, source, "order_items", "order_id", "product_id").dropna()
