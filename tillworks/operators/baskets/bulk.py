"""Product co-occurrence counts contributed by very large orders."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, col, desc, lit, xxhash64

from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import top_n_per_group
from tillworks.sizing import get_shuffle_partitions
from tillworks.storage.workspace import materialize

GROUPS_PER_TILE = 256


@dataclass(frozen=True)
class BulkBaskets:
    """Bulk baskets, stored as one (`order_id`, `product_id`) row per entry.

    Products that appear in exactly the same bulk baskets are equivalent, so they are grouped and
    co-occurrences are counted between groups. A basket of a million products reduces to a single
    group and a single count.
    """

    entries: DataFrame

    @cached_property
    def members(self) -> DataFrame:
        """Mapping from `product_id` to `group`, identified by the group's smallest product id.

        Basket sets are compared by a 128-bit digest to avoid collecting them into a single row.
        """
        digests = {
            f"digest{seed}": bit_xor(xxhash64(lit(seed), "order_id")) for seed in (1, 2)
        }
        products = self.entries.groupBy("product_id").agg(
            *(digests[name].alias(name) for name in digests)
        )
        groups = products.groupBy(*digests).agg(F.min("product_id").alias("group"))
        return materialize(
            lookup_join(products, groups, list(digests)).drop(*digests), "bulk-groups"
        )

    @cached_property
    def overlaps(self) -> DataFrame:
        """Shared basket count (`bulk_num`) per `group` and `partner_group`, including self-pairs."""
        order_groups = lookup_join(
            self.entries,
            self.members.filter("product_id = group"),
            "product_id",
            "inner",
        )
        # Split baskets with many groups into tiles to spread the self-join across tasks.
        num_tiles = ceil(F.count("*") / GROUPS_PER_TILE).alias("tile_num")
        order_groups = lookup_join(
            order_groups, order_groups.groupBy("order_id").agg(num_tiles), "order_id"
        )
        tiles = order_groups.selectExpr(
            "order_id", "pmod(xxhash64(group), tile_num) AS tile", "group"
        )
        partners = order_groups.selectExpr(
            "order_id",
            "explode(sequence(0, tile_num - 1)) AS tile",
            "group AS partner_group",
        )
        overlaps = (
            tiles.repartition(get_shuffle_partitions(order_groups), "order_id", "tile")
            .join(partners.hint("merge"), ["order_id", "tile"])
            .groupBy("group", "partner_group")
            .agg(F.count("*").alias("bulk_num"))
        )
        return materialize(overlaps, "bulk-overlaps")

    def count_for(self, pairs: DataFrame) -> DataFrame:
        """Add `bulk_num`, the number of bulk baskets containing both products, to each pair."""
        with_groups = lookup_join(pairs, self.members, "product_id")
        with_groups = lookup_join(
            with_groups, self._partners, "partner_id", origin=pairs
        )
        with_counts = lookup_join(
            with_groups, self.overlaps, ["group", "partner_group"]
        )
        return with_counts.select(*pairs.columns, "bulk_num").fillna({"bulk_num": 0})

    def strongest_pairs(self, count: int) -> DataFrame:
        """Return at least the top `count` partners per product, by shared bulk baskets, then id."""
        # Take `count` + 1, since a product may itself be one of its group's top partners.
        lowest_ids = top_n_per_group(
            self._partners, "partner_group", count + 1, "partner_id"
        )
        candidates = lookup_join(
            self.overlaps, lowest_ids.drop("place"), "partner_group", "inner"
        )
        top_partners = top_n_per_group(
            candidates, "group", count + 1, desc("bulk_num"), "partner_id"
        )
        return self._for_members(materialize(top_partners, "bulk-partners"))

    def pairs_in_at_least(self, min_baskets: int) -> DataFrame:
        """Return all product pairs that co-occur in at least `min_baskets` bulk baskets."""
        frequent_overlaps = self.overlaps.filter(col("bulk_num") >= min_baskets)
        return self._for_members(
            frequent_overlaps.join(self._partners, "partner_group")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the other products that share a bulk basket with each product, as `neighbour_num`."""
        group_sizes = self._partners.groupBy("partner_group").count()
        neighbours = lookup_join(self.overlaps, group_sizes, "partner_group").groupBy(
            "group"
        )
        neighbours = neighbours.agg((F.sum("count") - 1).alias("neighbour_num"))
        return lookup_join(self.members, neighbours, "group").drop("group")

    @property
    def _partners(self) -> DataFrame:
        return self.members.selectExpr(
            "product_id AS partner_id", "group AS partner_group"
        )

    def _for_members(self, group_partners: DataFrame) -> DataFrame:
        return (
            lookup_join(self.members, group_partners, "group", "inner")
            .filter("product_id != partner_id")
            .selectExpr("product_id", "partner_id", "bulk_num AS order_num")
        )
