"""Generate candidates without a row per pair by splitting LSH buckets into cells of bounded size.

Each row of a cell is a document on the left side, the right side or both. Candidate pairs consist
of a left and a right document that are not yet in the same connected `component`.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.minhash.sketches import SIGNATURE_DTYPE, SimilarityConfig
from tillworks.operators.narrowing import sparse_lookup_join
from tillworks.storage.workspace import Materializer

# Approximate limits for one side of a cell: BLOCK_DOCUMENTS documents, or fewer if their combined
# word count approaches BLOCK_WORDS.
BLOCK_DOCUMENTS = 128
BLOCK_WORDS = 2**20


def find_shared_buckets(
    sketches: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return the members of each `bucket` with multiple documents, with the bucket's minimum id."""
    band_bytes = similarity.band_hashes * np.dtype(SIGNATURE_DTYPE).itemsize
    banded = sketches.select(
        "*", expr(f"explode(sequence(0, {similarity.bands - 1})) AS band")
    )
    members = banded.selectExpr(
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "doc_id",
        f"n_words + {BLOCK_WORDS // BLOCK_DOCUMENTS} AS weight",
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            _num_blocks(F.sum("weight")).alias("blocks"),
        )
        .filter("first_id < last_id")
        .drop("last_id")
    )
    return materialize(
        sparse_lookup_join(
            members, materialize(shared_buckets, "buckets"), "bucket", "inner"
        ),
        "members",
    )


def build_star_cells(members: DataFrame) -> DataFrame:
    """Build cells that pair each document with the lowest-id document in each of its buckets.

    Pairs are deduplicated across buckets. This takes at most one comparison per document and
    bucket, and connects most groups.
    """
    pairs = (
        members.filter("doc_id != first_id")
        .groupBy("first_id", "doc_id")
        .agg(F.min(xxhash64("bucket", _block_id("blocks"))).alias("cell"))
    )
    sides = pairs.select("cell", posexplode(array("first_id", "doc_id"))).distinct()
    return sides.selectExpr(
        "cell",
        "0 AS band",
        "col AS doc_id",
        "col AS component",
        "pos = 0 AS is_left",
        "pos = 1 AS is_right",
    )


def find_unresolved_buckets(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds the bucket's largest component (`main`), the number of documents outside it (`outsiders`),
    and the number of blocks needed for each of the two groups.
    """
    members = members.select("bucket", "band", "doc_id", "weight", "component")
    buckets = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("size"), F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "weight", "component")).alias("largest"),
            F.sum("size").alias("size"),
            F.sum("weight").alias("weight"),
        )
        .filter("size > largest.size")
        .select(
            "bucket",
            expr("largest.component AS main"),
            expr("size - largest.size AS outsiders"),
            _num_blocks(col("largest.weight")).alias("main_blocks"),
            _num_blocks(expr("weight - largest.weight")).alias("outsider_blocks"),
        )
    )
    return materialize(
        sparse_lookup_join(members, materialize(buckets, "buckets"), "bucket", "inner"),
        "members",
    )


def build_trial_cells(open_members: DataFrame, trial: int) -> DataFrame:
    """Build cells that pair each document outside the main component with one block of its bucket.

    Blocks are reassigned in every trial. In a dense group this is enough to link most of these
    documents, at a cost linear in their number.
    """
    is_main = expr("component = main")
    num_blocks = when(is_main, greatest("main_blocks", "outsider_blocks"))
    block = pmod(
        xxhash64("doc_id", lit(trial)), num_blocks.otherwise(col("outsider_blocks"))
    )
    return open_members.filter(block < col("outsider_blocks")).select(
        xxhash64("bucket", block).alias("cell"),
        "band",
        "doc_id",
        "component",
        (~is_main).alias("is_left"),
        lit(True).alias("is_right"),
    )


def remaining_cells(open_members: DataFrame) -> DataFrame:
    """Build cells that pair each document outside the main component with the rest of its bucket.

    The main component is never compared with itself, so the cost of a very large group stays
    linear in its size.
    """
    is_main = expr("component = main")
    main_block = col("outsider_blocks") + _block_id("main_blocks")
    block = when(is_main, main_block).otherwise(_block_id("outsider_blocks"))
    num_paired_blocks = col("outsider_blocks") + when(is_main, 0).otherwise(
        col("main_blocks")
    )
    block_pairs = open_members.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("other"),
    )
    return block_pairs.selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS cell",
        "band",
        "doc_id",
        "component",
        "block <= other AS is_left",
        "block >= other AS is_right",
    )


def _num_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_WORDS)


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), blocks)
