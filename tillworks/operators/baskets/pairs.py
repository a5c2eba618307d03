"""Order baskets and product pair co-occurrence counts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, sort_array, when

from tillworks.operators.baskets.bulk import BulkBaskets
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import top_n_per_group
from tillworks.storage.workspace import materialize

MAX_REGULAR_ITEMS = 512
PAIR_COLUMNS = ("product_id", "partner_id")


@dataclass(frozen=True)
class BasketCensus:
    """The total basket count and the `order_id` of each bulk order (None if there are none)."""

    basket_num: int
    bulk_orders: DataFrame | None

    @classmethod
    def of(
        cls, items: DataFrame, max_regular_items: int = MAX_REGULAR_ITEMS
    ) -> "BasketCensus":
        """Count baskets and identify bulk orders. The threshold does not affect final results."""
        bulk_order_id = when(col("count") > max_regular_items, col("order_id")).alias(
            "order_id"
        )
        order_sizes = items.groupBy("order_id").count()
        census = materialize(
            order_sizes.groupBy(bulk_order_id).count(), "basket-census"
        )
        basket_count, bulk_count = census.agg(F.sum("count"), count("order_id")).first()
        return cls(
            basket_count or 0,
            census.select("order_id").dropna() if bulk_count else None,
        )


@dataclass(frozen=True)
class Baskets:
    """Regular baskets (sorted `products` with a `copies` count) and optional bulk baskets."""

    regular: DataFrame
    bulk: BulkBaskets | None

    @classmethod
    def of(cls, items: DataFrame, census: BasketCensus | None = None) -> "Baskets":
        """Build baskets from items with only `order_id` and `product_id`, both non-null."""
        bulk = None
        bulk_orders = (census or BasketCensus.of(items)).bulk_orders
        if bulk_orders is not None:
            bulk_items = lookup_join(
                items, bulk_orders, "order_id", "left_semi"
            ).distinct()
            bulk = BulkBaskets(materialize(bulk_items, "bulk-baskets"))
            items = lookup_join(items, bulk_orders, "order_id", "left_anti")
        regular = (
            items.groupBy("order_id")
            .agg(sort_array(collect_set("product_id")).alias("products"))
            .selectExpr("products", "1L AS copies")
        )
        return cls(regular, bulk)

    def condensed(self) -> "Baskets":
        """Drop single-product regular baskets, merge duplicates and materialize for reuse."""
        multi_product = self.regular.filter("size(products) > 1")
        deduplicated = multi_product.groupBy("products").agg(
            F.sum("copies").alias("copies")
        )
        return Baskets(materialize(deduplicated, "baskets"), self.bulk)

    @cached_property
    def regular_pairs(self) -> DataFrame:
        """Co-occurrence counts (`order_num`) over regular baskets, for both directions of a pair."""
        pair_counts = (
            self.regular.selectExpr(
                "*", "posexplode(products) AS (position, product_id)"
            )
            .withColumn("partner_id", expr("explode(slice(products, 1, position))"))
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("copies").alias("order_num"))
        )
        symmetric_pairs_sql = "stack(2, product_id, partner_id, partner_id, product_id)"
        pair_counts = materialize(pair_counts, "product-pairs")
        return pair_counts.selectExpr(symmetric_pairs_sql, "order_num").toDF(
            *PAIR_COLUMNS, "order_num"
        )

    def top_partners(self, n: int) -> DataFrame:
        """Return each product's top `n` partners by co-occurrence, breaking ties by lowest id.

        A partner with no regular basket in common can only reach the top `n` if it does so on bulk
        baskets alone.
        """
        bulk = self.bulk
        pairs = self._pairs_and(bulk.strongest_pairs(n)) if bulk else self.regular_pairs
        return top_n_per_group(pairs, "product_id", n, desc("order_num"), "partner_id")

    def pairs_in_at_least(self, min_baskets: int) -> DataFrame:
        """Return product pairs, in both directions, found in at least `min_baskets` baskets."""
        bulk = self.bulk
        pairs = (
            self._pairs_and(bulk.pairs_in_at_least(min_baskets))
            if bulk
            else self.regular_pairs
        )
        return pairs.filter(col("order_num") >= min_baskets)

    def neighbour_counts(self) -> DataFrame:
        """Count distinct co-purchased products (`neighbour_num`) for each product that has any."""
        if not self.bulk:
            return self.regular_pairs.groupBy("product_id").agg(
                count("*").alias("neighbour_num")
            )
        return (
            self.bulk.count_for(self.regular_pairs)
            .filter("bulk_num = 0")
            .selectExpr("product_id", "1L AS neighbour_num")
            .unionByName(self.bulk.neighbour_counts().filter("neighbour_num > 0"))
            .groupBy("product_id")
            .agg(F.sum("neighbour_num").alias("neighbour_num"))
        )

    def _pairs_and(self, bulk_pairs: DataFrame) -> DataFrame:
        """Merge the regular pairs with `bulk_pairs`, counting `order_num` over all baskets."""
        with_bulk_counts = self.bulk.count_for(self.regular_pairs)
        pairs = with_bulk_counts.selectExpr(
            *PAIR_COLUMNS, "order_num + bulk_num AS order_num"
        ).union(bulk_pairs)
        return pairs.groupBy(*PAIR_COLUMNS).agg(F.max("order_num").alias("order_num"))
