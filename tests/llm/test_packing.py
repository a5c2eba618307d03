"""Tests that packing preserves the tokenizer's IDs and uses a near-minimal number of sequences."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    TextGenerator,
    expected_pieces,
    read_sample_rows,
    table,
    write_corpus,
)
from tests.support import to_multiset, sample_archive
from tillworks.llm.jobs import sequence_manifest, training_sequences
from tillworks.llm.packing import tokens
from tillworks.llm.packing.complements import LengthInventory, best_fit, plan_sequences
from tillworks.llm.packing.sequences import pack_pieces
from tillworks.llm.tables import tokenizer_path

# Synthetic texts covering cases where a word's tokenization could depend on its context.
EDGE_CASE_TEXTS = [None, "", " \n", "It's  WE'LL 's", "e \u0301 é ΟΔΟΣ İ"]
EDGE_CASE_TEXTS += [
    "a<|endoftext|>b <|startoftext|>",
    "1 22\xa0x\u2003y\x1cz\x85",
    "😀!!\0 中文",
    "q" * 300,
]
LENGTHS = st.lists(st.integers(1, 40), max_size=30)


def validate_and_count_sequences(rows, max_tokens):
    """Assert that each sequence is contiguous and within `max_tokens`, then return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_small_cache(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 16)
    monkeypatch.setattr(tokens, "CACHED_TOKENS", 2000)
    path = tokenizer_path(name)
    generator = TextGenerator()
    encoder = tokens.CachingEncoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    for _ in range(8):
        texts = [*EDGE_CASE_TEXTS, generator.text(200)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(database=None, deadline=None)
@given(LENGTHS, st.integers(1, 40), st.sets(st.integers(1, 40)))
def test_finds_complement_iff_inventory_contains_one(lengths, gap, consumed_lengths):
    inventory = LengthInventory(Counter(lengths), 40)
    for length in consumed_lengths & set(lengths):
        inventory.consume((length,))
    remaining = [length for length in lengths if length not in consumed_lengths]
    sizes = [
        n
        for n in (1, 2, 3)
        if any(sum(parts) == gap for parts in combinations(remaining, n))
    ]
    complement = inventory.complement(gap)
    assert len(complement) == min(sizes, default=0)
    assert not complement or (
        sum(complement) == gap and Counter(complement) <= Counter(remaining)
    )


@settings(database=None, deadline=None)
@given(LENGTHS, st.sampled_from([1, 7, 10**10]))
def test_plan_assigns_every_piece_exactly_once(lengths, multiplier):
    counts = Counter(
        {length: count * multiplier for length, count in Counter(lengths).items()}
    )
    assigned_counts = Counter()
    for pattern, n_sequences in plan_sequences(counts, 40):
        assert sum(pattern) <= 40 and n_sequences > 0
        for length in pattern:
            assigned_counts[length] += n_sequences
    assert assigned_counts == counts


@settings(database=None, deadline=None)
@given(LENGTHS)
def test_best_fit_matches_naive_best_fit_decreasing(lengths):
    capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in capacities if capacity >= length), default=40
        )
        capacities = [
            *(Counter(capacities) - Counter([capacity])).elements(),
            capacity - length,
        ]
    plan = best_fit(Counter(lengths), 40)
    assert sorted(40 - sum(pattern) for pattern, n in plan for _ in range(n)) == sorted(
        capacities
    )


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {5: 1, 4: 1, 3: 3, 2: 1}
    assert [
        sum(n for _, n in planner(counts, 10)) for planner in (plan_sequences, best_fit)
    ] == [2, 3]


def test_sample_sequence_count_is_within_one_of_lower_bound(spark):
    rows = sequence_manifest(spark, sample_archive("sf0.01")).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        expected_pieces(read_sample_rows("sf0.01"), 4096)
    )
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_packs_edge_case_rows_and_skewed_lengths(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a " * 31),
        (None, "a " * 32),
        (7, TextGenerator().text(20_000)),
    ]
    rows += [(100 + n // 2, "the same three") for n in range(900)]
    archive = write_corpus(tmp_path, documents=rows)
    manifest = sequence_manifest(spark, archive, max_tokens=32).collect()
    assert to_multiset(row[:5] for row in manifest) == to_multiset(
        expected_pieces(rows, 32)
    )
    sequences = training_sequences(spark, archive, max_tokens=32).collect()
    assert len(sequences) == validate_and_count_sequences(manifest, 32)
    pieces = []
    for row in sequences:
        ids = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        pieces += zip(row.doc_ids, map(crc32, ids))
    assert to_multiset(pieces) == to_multiset(
        (row.doc_id, row.ids_crc32) for row in manifest
    )


def test_packing_preserves_extra_columns(spark):
    pieces_df = table(spark, [(1,), (None,)]).withColumns(
        {"piece": lit(0), "length": lit(5)}
    )
    packed_df = pack_pieces(pieces_df, 10).select(
        "sequence_id", "offset", "rank", "share"
    )
    assert to_multiset(packed_df) == to_multiset(
        [(0, 0, "extra", "extra"), (0, 5, "extra", "extra")]
    )


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, int({length}) AS length"), 10
        )
