"""PageRank on the product co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillworks.operators.baskets.pairs import Baskets
from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.sizing import estimate_partition_count
from tillworks.storage.workspace import materialize

# Materialize scores at this interval to truncate lineage and limit recomputation after a failure.
ITERATIONS_PER_PLAN = 4


def compute_product_pagerank(
    baskets: Baskets, iterations: int, damping: float
) -> DataFrame:
    """Compute `neighbour_num` and PageRank `score` for each product that has a neighbour.

    Scores sum to 1. Edges are weighted by the number of baskets containing both products.
    """
    products = materialize(baskets.neighbour_counts(), "neighbours")
    uniform_score = 1 / max(products.count(), 1)
    scores = products.select(
        col("product_id").alias("node"), lit(uniform_score).alias("score")
    )
    steps = [_PropagationStep(materialize(links, "links")) for links in _links(baskets)]
    damped_score = (1 - damping) * uniform_score + damping * col("score")
    try:
        for iteration in range(1, iterations + 1):
            for step in steps:
                scores = step.carry(scores)
            scores = scores.withColumn("score", damped_score)
            if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    finally:
        for step in steps:
            step.links.unpersist()
    return products.join(scores.withColumnRenamed("node", "product_id"), "product_id")


class _PropagationStep:
    """Weighted edges from `node` to `target`, partitioned and cached so only scores are shuffled."""

    def __init__(self, links: DataFrame):
        self.hot = HotKeys.find(links, ["node"])
        self.partitions = estimate_partition_count(links)
        self.links = self._partitioned(self.hot.spread(links)).persist()

    def carry(self, scores: DataFrame) -> DataFrame:
        """Sum the weighted incoming scores per target, returned as the next `node` and `score`."""
        scores = self._partitioned(self.hot.replicate(scores)).hint("merge")
        return (
            self.links.join(scores, self.hot.join_keys)
            .groupBy("target")
            .agg(expr("sum(score * weight)"))
            .toDF("node", "score")
        )

    def _partitioned(self, df: DataFrame) -> DataFrame:
        join_keys = self.hot.join_keys
        return df.repartition(self.partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )


def _links(baskets: Baskets) -> list[DataFrame]:
    """Build the edges for each hop of an iteration, with each product's outgoing weights summing to 1.

    To avoid pairwise edges, bulk baskets propagate scores in two hops: each product contributes to
    a basket node, then receives the basket's total minus its own contribution.
    """
    direct_links = baskets.regular_pairs.toDF("node", "target", "weight")
    if not baskets.bulk:
        return [_normalize_weights(direct_links, direct_links)]
    basket_sizes = baskets.bulk.entries.groupBy("order_id").count().filter("count > 1")
    entries = lookup_join(baskets.bulk.entries, basket_sizes, "order_id", "inner")
    outgoing = direct_links.union(entries.selectExpr("product_id", "NULL", "count - 1"))
    first_hop = (
        direct_links.selectExpr(
            "node", f"{_intermediate_node_sql('product', 'target')} AS target", "weight"
        )
        .union(
            entries.selectExpr(
                "product_id", _intermediate_node_sql("basket", "order_id"), "1"
            )
        )
        .union(
            entries.selectExpr(
                "product_id", _intermediate_node_sql("product", "product_id"), "-1"
            )
        )
    )
    second_hop = (
        outgoing.selectExpr(
            f"{_intermediate_node_sql('product', 'node')} AS node",
            "node AS target",
            "1D AS weight",
        )
        .distinct()
        .union(
            entries.selectExpr(
                _intermediate_node_sql("basket", "order_id"), "product_id", "1D"
            )
        )
    )
    return [_normalize_weights(first_hop, outgoing), second_hop]


def _intermediate_node_sql(node_type: str, id_col: str) -> str:
    """Build SQL for an intermediate node, tagged by type so product and order ids cannot collide."""
    return f"named_struct('is_basket', {node_type == 'basket'}, 'id', {id_col})"


def _normalize_weights(links: DataFrame, outgoing: DataFrame) -> DataFrame:
    total_weights = outgoing.groupBy("node").agg(F.sum("weight").alias("strength"))
    normalized_weight = expr("weight / strength AS weight")
    return lookup_join(links, total_weights, "node").select(
        "node", "target", normalized_weight
    )
