"""Connected components of an edge list, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillworks.operators.joins import lookup_join
from tillworks.storage.workspace import Materializer


def connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its component. Roots get no row.

    Edges point from the larger node to the smaller. In each iteration, a node jumps to the smallest
    parent of its smallest parent and hooks its other parents there, which halves every path. The
    edge count never grows, and no iteration collects a node's neighbours in one place.
    """
    edges = store(_orient_edges(links), "edges")
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        targets = lookup_join(min_parents, min_parents.toDF("least", "above"), "least")
        new_edges = lookup_join(edges, targets, "node", "inner").selectExpr(
            "if(parent = least, node, parent)", "nvl(above, least)"
        )
        edges = store(_orient_edges(new_edges), "edges")
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        greatest("one", "other").alias("node"),
        least("one", "other").alias("parent"),
    )
    return (
        edges.toDF("one", "other").filter("one != other").select(*endpoints).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
