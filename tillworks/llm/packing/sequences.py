"""Assign pieces to sequences and assemble the packed sequences."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.llm.packing.complements import Pattern, plan_sequences
from tillworks.llm.packing.tokens import MAX_TOKENS
from tillworks.schemas import INTEGER, build_schema
from tillworks.sizing import get_shuffle_partitions
from tillworks.sources.memory import table_from_list
from tillworks.storage.workspace import frugally, materialize

# A slot assigns the pieces of one length with ranks in [`first_rank`, `end_rank`) to consecutive
# sequences from `first_sequence`. Every sequence gets `each` contiguous pieces at `first_offset`.
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
)
SLOT_SCHEMA = build_schema(**dict.fromkeys(SLOT_COLUMNS, INTEGER))
SHARES_SCHEMA = build_schema(length=INTEGER, shares=INTEGER)
SHARES_PER_PARTITION = 16


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of `doc_id`, `piece` and `length`.

    Each sequence has at most `max_tokens` tokens, and its pieces are contiguous from offset 0.
    Existing `sequence_id` and `offset` columns are overwritten; other columns pass through. Only
    the length histogram is collected to the driver for planning.
    """
    with frugally(pieces.sparkSession):
        pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    counts = dict(pieces.groupBy("length").count().take(max_tokens + 1))
    if not all(length and 0 < length <= max_tokens for length in counts):
        raise ValueError(f"every piece must have from 1 to {max_tokens} tokens")
    slots = table_from_list(
        pieces.sparkSession,
        _iter_slots(plan_sequences(counts, max_tokens)),
        SLOT_SCHEMA,
    )
    assigned = (
        _rank_within_length(pieces, counts)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `ids`, and piece `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _iter_slots(plan: Iterable[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    sequence_id, next_rank = 0, Counter()
    for pattern, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * per_sequence, sequence_id, offset, per_sequence
            next_rank[length] += repeats * per_sequence
            offset += per_sequence * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Assign each piece a zero-based `rank` among the pieces of the same length.

    To avoid skew, lengths that account for a large fraction of the pieces or tokens are salted.
    """
    total_pieces = sum(counts.values())
    total_tokens = sum(length * count for length, count in counts.items())
    total_salts = SHARES_PER_PARTITION * get_shuffle_partitions(pieces)
    salts_per_length = [
        (
            length,
            math.ceil(
                total_salts * count * max(1 / total_pieces, length / total_tokens)
            ),
        )
        for length, count in counts.items()
    ]
    salted = (
        pieces.select(
            struct("*").alias("row"), col("length").cast("long"), "doc_id", "piece"
        )
        .join(
            broadcast(
                table_from_list(pieces.sparkSession, salts_per_length, SHARES_SCHEMA)
            ),
            "length",
        )
        .withColumn("share", pmod(xxhash64("doc_id", "piece"), "shares"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    counts_by_salt = salted.groupBy("length", "share").count()
    rank_offsets = counts_by_salt.withColumn("earlier", running_total - col("count"))
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "share").orderBy("doc_id", "piece")
        )
        - 1
    )
    return salted.join(rank_offsets, ["length", "share"]).withColumn(
        "rank", col("earlier") + local_rank
    )
