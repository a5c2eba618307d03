"""Operators for grouping and dropping near-duplicate documents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, struct

from tillworks.llm.columns import exclude_by_key
from tillworks.llm.minhash.search import LinkSearch, relabel_components
from tillworks.llm.minhash.sketches import SKETCH_SCHEMA, SimilarityConfig, sketch_texts
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import top_n_per_group
from tillworks.storage.workspace import materialize, scratch_tables


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and `kept` marks the document with
    that id. Words are ASCII-lowercased for comparison. Every link is verified on the full shingle
    sets.

    Null or blank text has no shingles and no links. Duplicate rows get the same result. An id with
    several texts is linked through its greatest text and through exact duplicates. A row with a
    null id joins the group of a document with an identical shingle set, or else is kept with a
    null `component_id`.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    with scratch_tables(documents.sparkSession) as store:
        sketches = store(
            texts.mapInArrow(partial(sketch_texts, similarity), SKETCH_SCHEMA),
            "sketches",
        )
        unique_sketches = store(_deduplicate_sketches(sketches), "originals")
        roots = LinkSearch(unique_sketches, texts, similarity, store).roots()
        digest_components = relabel_components(unique_sketches, roots).select(
            "digest", "component"
        )
        component = coalesce("component", "doc_id")
        groups = lookup_join(
            sketches.select("doc_id", "n_shingles", "digest"),
            digest_components,
            "digest",
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id from each group of `near_duplicate_groups`, unchanged.

    If several rows share that id, one with the greatest text is kept. All rows with a null id are
    kept.
    """
    id_stats = (
        near_duplicate_groups(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    id_stats = id_stats.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    duplicate_ids = materialize(
        id_stats.filter("NOT kept OR rows > 1").drop("rows"), "duplicate-ids"
    )
    unique_docs = exclude_by_key(
        documents, col("doc_id"), duplicate_ids.select("doc_id")
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    rows = documents.select(struct("*").alias("row"), "doc_id")
    duplicate_id_rows = lookup_join(
        rows, duplicate_ids.filter("kept"), "doc_id", "left_semi"
    )
    return unique_docs.union(
        top_n_per_group(duplicate_id_rows, "doc_id", 1, desc("row.text")).select(
            "row.*"
        )
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the smallest id per shingle set digest, so exact duplicates are searched only once."""
    return (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(struct("doc_id", "n_words", "signature")).alias("first"))
        .select("digest", "first.*")
    )
