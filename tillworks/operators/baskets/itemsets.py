"""Frequent itemset mining by level-wise pattern growth over projected baskets.

See Han, Pei and Yin, "Mining Frequent Patterns without Candidate Generation", SIGMOD 2000.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, explode, expr

from tillworks.operators.baskets.pairs import Baskets
from tillworks.operators.joins import lookup_join
from tillworks.storage.workspace import materialize


def drop_infrequent_products(items: DataFrame, min_baskets: int) -> DataFrame:
    """Drop items whose product occurs too rarely to be in any frequent itemset."""
    frequent_products = (
        items.groupBy("product_id").count().filter(col("count") >= min_baskets)
    )
    return lookup_join(
        items,
        materialize(frequent_products, "common-products"),
        "product_id",
        "left_semi",
    )


def find_frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_baskets` baskets.

    Returns each sorted `itemset` with its support count, `order_num`.

    Baskets are scanned once. After that, each row holds a frequent prefix (`stem`) and only the
    basket's higher-id products that extend it to a frequent itemset. Duplicate rows are merged and
    counted in `copies`, so the row count scales with the number of frequent itemsets, not baskets.
    """
    pairs = baskets.pairs_in_at_least(min_baskets).filter("product_id < partner_id")
    pairs = pairs.selectExpr("array(product_id, partner_id) AS itemset", "order_num")
    levels = [materialize(pairs, "frequent-sets")]
    projected = _baskets_to_arrays(baskets, levels[0]).selectExpr(
        "CAST(array() AS ARRAY<BIGINT>) AS stem", "products AS followers", "copies"
    )
    for itemset_size in count(3):
        projected = materialize(_project(projected, levels[-1]), "projected-baskets")
        itemsets = _extend_prefixes(_extend_prefixes(projected)).groupBy(
            col("stem").alias("itemset")
        )
        support_counts = itemsets.agg(F.sum("copies").alias("order_num"))
        levels.append(
            materialize(
                support_counts.filter(col("order_num") >= min_baskets), "frequent-sets"
            )
        )
        # A frequent itemset at the next level needs itemset_size + 1 frequent subsets at this one.
        if levels[-1].count() <= itemset_size:
            break
    return reduce(DataFrame.unionByName, levels)


def _baskets_to_arrays(baskets: Baskets, frequent_pairs: DataFrame) -> DataFrame:
    """Return all baskets as sorted arrays, pruning bulk baskets to products in a frequent pair.

    With minimum support s, at most (mean basket size / s) products can be frequent regardless of
    the row count, which bounds the array size.
    """
    if not baskets.bulk:
        return baskets.regular
    paired_products = frequent_pairs.select(
        explode("itemset").alias("product_id")
    ).distinct()
    entries = lookup_join(
        baskets.bulk.entries, paired_products, "product_id", "left_semi"
    )
    bulk = entries.groupBy("order_id").agg(
        expr("sort_array(collect_list(product_id)) products")
    )
    return baskets.regular.unionByName(bulk.selectExpr("products", "1L AS copies"))


def _project(projected: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Extend each prefix by one item, keeping suffix items that complete one of `itemsets`."""
    extensions = itemsets.groupBy(
        expr("slice(itemset, 1, size(itemset) - 1) AS stem")
    ).agg(expr("collect_list(element_at(itemset, -1)) AS frequent"))
    extended = _extend_prefixes(projected).filter("size(followers) > 1")
    return (
        lookup_join(extended, extensions.filter("size(frequent) > 1"), "stem", "inner")
        .withColumn("followers", array_intersect("followers", "frequent"))
        .filter("size(followers) > 1")
        .groupBy("stem", "followers")
        .agg(F.sum("copies").alias("copies"))
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit one row per item in `followers`, appending it to `stem` and keeping the items after it."""
    return projected.selectExpr(
        "*", "posexplode(followers) AS (position, next)"
    ).selectExpr(
        "array_append(stem, next) AS stem",
        "slice(followers, position + 2, size(followers)) AS followers",
        "copies",
    )
