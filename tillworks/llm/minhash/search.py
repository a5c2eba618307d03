"""Search for near-duplicate links within LSH buckets, in passes of increasing cost."""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from tillworks.llm.minhash import cells
from tillworks.llm.minhash.components import connected_components
from tillworks.llm.minhash.sketches import SimilarityConfig, list_shingles
from tillworks.llm.minhash.verification import (
    LINK_SCHEMA,
    FILTERED_CANDIDATES_SCHEMA,
    confirm_links,
    prune_cells,
)
from tillworks.operators.joins import lookup_join
from tillworks.operators.narrowing import apply_bloom_filter, sparse_lookup_join
from tillworks.storage.workspace import Materializer

# A bucket is pre-filtered if more than CROWD documents are outside its main component. It gets
# trial passes if those documents span more than TRIAL_BLOCKS blocks.
CROWD = 64
TRIAL_BLOCKS = 8


class LinkSearch:
    """Finds enough links to connect all near-duplicate documents that share a bucket.

    The final pass compares every pair in a bucket that is not yet connected. Earlier passes only
    reduce the number of such pairs, so their stopping point does not affect the result.
    """

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        store: Materializer,
    ):
        self._similarity, self._store = similarity, store
        self._members = cells.find_shared_buckets(sketches, similarity, store)
        doc_ids = self._members.select("doc_id")
        texts = sparse_lookup_join(texts, doc_ids, "doc_id", "left_semi")
        self._texts = store(
            texts.groupBy("doc_id").agg(F.max("text").alias("text")), "texts"
        )
        self._signatures = apply_bloom_filter(
            sketches.select("doc_id", "signature"), doc_ids, "doc_id"
        )

    def roots(self) -> DataFrame:
        """Map each non-root `node` to its `root`, the smallest id in its connected component."""
        roots = connected_components(
            self._links(cells.build_star_cells(self._members)), self._store
        )
        unresolved = self._without_loners(self._open(self._members, roots))
        unconnected_count = math.inf
        for trial in count():
            large_buckets = unresolved.filter(col("outsider_blocks") > TRIAL_BLOCKS)
            previous_count = unconnected_count
            unconnected_count = large_buckets.filter("component != main").count()
            if not 0 < unconnected_count <= previous_count / 2:
                break
            roots = self._joined(roots, cells.build_trial_cells(large_buckets, trial))
            unresolved = self._open(unresolved, roots)
        return self._joined(roots, cells.remaining_cells(unresolved))

    def _links(self, cells_df: DataFrame) -> DataFrame:
        with_signatures = lookup_join(
            self._store(cells_df, "cells"), self._signatures, "doc_id", "inner"
        )
        pruned = _partition_by_cell(with_signatures).mapInArrow(
            partial(prune_cells, self._similarity), FILTERED_CANDIDATES_SCHEMA
        )
        candidates = self._store(pruned, "survivors")
        texts = apply_bloom_filter(self._texts, candidates, "doc_id")
        with_texts = _partition_by_cell(
            lookup_join(candidates, texts, "doc_id", "inner")
        )
        return with_texts.mapInArrow(
            partial(confirm_links, self._similarity), LINK_SCHEMA
        )

    def _joined(self, roots: DataFrame, cells_df: DataFrame) -> DataFrame:
        links = self._store(self._links(cells_df), "links")
        return (
            roots
            if links.isEmpty()
            else connected_components(roots.union(links), self._store)
        )

    def _open(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        return cells.find_unresolved_buckets(
            self._store(relabel_components(members, roots), "members"), self._store
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Drop documents from large buckets if they share too few shingles to match any other.

        A widely quoted passage puts many unrelated documents in one bucket. Counting shingles
        rules them out in linear time, whereas pairwise comparison takes quadratic time.
        """
        in_large_bucket = col("outsiders") > CROWD
        if members.filter(in_large_bucket).isEmpty():
            return members
        shingles = apply_bloom_filter(
            self._texts, members.filter(in_large_bucket), "doc_id"
        ).mapInArrow(
            partial(list_shingles, self._similarity),
            "doc_id bigint, n_shingles bigint, shingle bigint",
        )
        isolated_docs = (
            shingles.groupBy("shingle")
            .agg(
                F.count("*").alias("uses"),
                *(F.max(c).alias(c) for c in ("doc_id", "n_shingles")),
            )
            .filter("uses = 1")
            .groupBy("doc_id", "n_shingles")
            .agg(F.count("*").alias("own"))
            .filter(
                f"100 * (n_shingles - own) < {self._similarity.percent} * n_shingles"
            )
            .select("doc_id", lit(True).alias("is_loner"))
        )
        flagged = lookup_join(members, self._store(isolated_docs, "loners"), "doc_id")
        return cells.find_unresolved_buckets(
            flagged.filter(~in_large_bucket | isnull("is_loner")), self._store
        )


def relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Set each row's `component` to the root of its `doc_id`. Assumes few rows per `doc_id`."""
    joined = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _partition_by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "doc_id")
