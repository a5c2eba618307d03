"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, Bioinformatics 18, 2002).

A seed hashes the words at a mask's 1 positions and skips its 0 positions, so it tolerates
substitutions at the skipped positions. Documents and benchmark items that share a seed are then
compared word by word around it. Words are alphanumeric runs; case and punctuation are ignored.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.columns import (
    with_columns_evaluated_once,
    row_key,
    extract_terms,
    text_or_empty,
    exclude_by_key,
)
from tillworks.operators.joins import lookup_join
from tillworks.operators.narrowing import apply_bloom_filter, sparse_lookup_join
from tillworks.storage.workspace import materialize, scratch_tables


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and thresholds for overlap detection.

    An overlap is `window` aligned words with at most `substitutions` mismatches. The masks must
    produce a matching seed for every overlap, wherever its mismatches occur.
    """

    masks: tuple[str, ...] = ("11110011", "11010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(len(mask) != self.span for mask in self.masks):
            raise ValueError("all masks must have the same length")
        placements = [
            {start + position for position in positions}
            for positions in self.positions
            for start in range(self.window - self.span + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def span(self) -> int:
        """The mask length in words."""
        return len(self.masks[0])

    @property
    def positions(self) -> list[list[int]]:
        """The word positions hashed by each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlaps between documents (`doc_id`, `text`) and benchmark items (`item_id`, `text`).

    Returns one row per document, item and alignment, spanning the first to the last overlapping
    window. Document words `start` to `end` (exclusive) align with the item's words from
    `item_start`, and `matched_words` counts the matches.

    An item shorter than the window must match exactly and in full. Items shorter than a mask are
    too short to indicate a leak and never match, nor do null or empty texts. Duplicate rows are
    counted once.
    """
    return (
        _compute_overlaps(documents, benchmark, seeds)
        .select("row_key.doc_id", "*")
        .drop("row_key")
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's `contaminated` flag, number of overlapping items and best overlap.

    The best overlap has the most matched words, with ties broken by smallest item id, then
    position. Its columns are as in `find_overlaps`, and are null for a clean document. Null and
    duplicate ids are allowed.
    """
    overlap_cols = ("item_id", "start", "end", "matched_words")
    sort_key = struct(-col("matched_words"), *overlap_cols)
    overlap_summary = (
        _compute_overlaps(documents, benchmark, seeds)
        .groupBy("row_key")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min(sort_key).alias("best"),
        )
    )
    return lookup_join(
        documents.select(row_key("text")), overlap_summary, "row_key"
    ).select(
        "row_key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in overlap_cols),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap a benchmark item and return the rest unchanged."""
    contaminated_keys = _compute_overlaps(documents, benchmark, seeds).select("row_key")
    return exclude_by_key(documents, row_key("text"), contaminated_keys)


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    texts = documents.select(row_key("text"), "text")
    items = benchmark.select("item_id", _hashed_terms().alias("terms")).distinct()
    with scratch_tables(documents.sparkSession) as store:
        items = store(items.withColumn("item", xxhash64("item_id", "terms")), "items")
        item_seeds = store(
            _generate_seeds(items, "item", seeds).toDF("item", "at", "seed"),
            "item-seeds",
        )
        doc_seeds = _generate_seeds(
            with_columns_evaluated_once(texts, terms=_hashed_terms()), "row_key", seeds
        )
        # The corpus has several seeds per word. The Bloom filter drops nearly all before the shuffle.
        candidate_seeds = store(
            apply_bloom_filter(doc_seeds, item_seeds, "seed"), "likely-seeds"
        )
        regions = store(
            _find_candidate_regions(
                lookup_join(candidate_seeds, item_seeds, "seed", "inner"), seeds
            ),
            "regions",
        )
        excerpts = store(
            _extract_excerpts(sparse_lookup_join(texts, regions, "row_key", "inner")),
            "excerpts",
        )
        return materialize(
            _verify_overlaps(lookup_join(excerpts, items, "item", "inner"), seeds),
            "overlaps",
        )


def _hashed_terms() -> Column:
    return transform(extract_terms(text_or_empty()), lambda term: xxhash64(term))


def _generate_seeds(texts: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """Generate a `seed` hash for every mask at every `position` in `terms`."""
    last_position = size("terms") - seeds.span
    position = explode(when(last_position >= 0, sequence(lit(0), last_position))).alias(
        "position"
    )
    hashes = [
        xxhash64(
            lit(mask_index),
            *(col("terms")[col("position") + offset] for offset in offsets),
        )
        for mask_index, offsets in enumerate(seeds.positions)
    ]
    exploded = texts.select(key, "terms", position)
    return exploded.select(key, "position", explode(array(*hashes)).alias("seed"))


def _find_candidate_regions(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Collect each document's word ranges around its seed hits, one per item and alignment."""
    shift = (col("position") - col("at")).alias("shift")
    start = greatest(
        F.min("position") - (seeds.window - seeds.span), col("shift"), lit(0)
    )
    return (
        hits.select("row_key", "item", "position", shift)
        .groupBy("row_key", "item", "shift")
        .agg(start.alias("start"), (F.max("position") + seeds.window).alias("end"))
        .groupBy("row_key")
        .agg(collect_list(struct("item", "shift", "start", "end")).alias("regions"))
    )


def _extract_excerpts(texts: DataFrame) -> DataFrame:
    """Extract the document's hashed words for each candidate region."""
    regions = with_columns_evaluated_once(texts, terms=_hashed_terms()).select(
        "row_key", "terms", inline("regions")
    )
    excerpt = expr("slice(terms, start + 1, end - start) AS excerpt")
    return regions.select("row_key", "item", "shift", "start", excerpt)


def _verify_overlaps(pairs: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare each excerpt with the aligned item words over a sliding window."""
    aligned_terms_sql = "slice(terms, start - shift + 1, size(excerpt))"
    compared = with_columns_evaluated_once(
        pairs,
        equal=expr(f"transform({aligned_terms_sql}, (term, n) -> term = excerpt[n])"),
        width=least(size("terms"), lit(seeds.window)),
        allowed=when(size("terms") >= seeds.window, seeds.substitutions).otherwise(0),
    )
    is_match_sql = (
        "size(array_remove(slice(equal, n + 1, width), false)) >= width - allowed"
    )
    windows_sql = f"filter(sequence(0, size(equal)), n -> n + width <= size(equal) AND {is_match_sql})"
    return (
        with_columns_evaluated_once(compared, windows=expr(windows_sql))
        .filter(size("windows") > 0)
        .selectExpr(
            "*", "array_min(windows) AS first", "array_max(windows) + width AS stop"
        )
        .selectExpr(
            "row_key",
            "item_id",
            "start + first AS start",
            "start + stop AS end",
            "start + first - shift AS item_start",
            "size(array_remove(slice(equal, first + 1, stop - first), false)) AS matched_words",
        )
        .distinct()
    )
