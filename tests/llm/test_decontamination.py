"""Tests that spaced seeds find the same overlaps as a brute-force comparison of all alignments."""

import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.support import TextGenerator, read_sample_rows, table
from tests.support import to_multiset, to_tuples, sample_archive
from tillworks.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tillworks.llm.jobs import benchmark_contamination
from tillworks.operators import narrowing


def hash_terms(text):
    return np.array(
        [hash(term) for term in re.findall(r"[^\W_]+", (text or "").lower())]
    )


def overlaps(doc_terms, item_terms):
    width = min(len(item_terms), 13)
    if width < 8 or len(doc_terms) < width:
        return False
    match_windows = sliding_window_view(
        doc_terms[:, None] == item_terms, (width, width)
    )
    return match_windows.trace(axis1=2, axis2=3).max() >= (11 if width == 13 else width)


def brute_force_overlaps(documents, items):
    items = [(item_id, hash_terms(text)) for item_id, text in items]
    hashed_docs = ((doc_id, hash_terms(text)) for doc_id, text, *_ in documents)
    return {
        (d, i)
        for d, doc_terms in hashed_docs
        for i, item_terms in items
        if overlaps(doc_terms, item_terms)
    }


def test_detects_overlaps_with_any_two_substitutions_but_not_three(spark):
    generator = TextGenerator()
    item = [generator.word() for _ in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    leaks = (
        " ".join("x" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    )
    rows = [
        (n, f"{generator.text(n % 4)} {leak} {generator.text(n % 3)}")
        for n, leak in enumerate(leaks)
    ]
    actual_df = find_overlaps(
        table(spark, rows), table(spark, [(5, " ".join(item))], "benchmark")
    )
    assert to_multiset(actual_df) == to_multiset(
        (n, 5, n % 4, n % 4 + 13, 0, 11) for n in range(78)
    )


def test_random_leaks_match_brute_force_with_saturated_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(narrowing, "MAX_BLOCKS", 2)
    generator, rows = TextGenerator(1), []
    items = list(
        enumerate(generator.text(count) for count in (3, 7, 8, 12, 13, 20, 40, 300))
    )
    for n in range(200):
        words = generator.random.choice(items)[1].split()[n % 3 :]
        leak = generator.edited(" ".join(words), len(words) * (n % 5) // 12)
        reformatted = leak.upper().replace(" ", ", ")
        rows.append(
            (n, f"{generator.text(n % 7)} {reformatted}. {generator.text(n % 2)}")
        )
    actual_df = find_overlaps(table(spark, rows), table(spark, items, "benchmark"))
    expected = brute_force_overlaps(rows, items)
    assert 30 < len(expected) < 150
    assert set(to_tuples(actual_df.select("doc_id", "item_id"))) == expected


def test_edge_case_rows_are_evaluated_independently(spark):
    generator = TextGenerator(2)
    item = generator.text(20)
    long_text = generator.text(100_000)
    benchmark_df = table(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "")], "benchmark"
    )
    clean_rows = [(1, "clean"), (None, None), (2, ""), (3, long_text)]
    contaminated_rows = [
        (1, item),
        (None, item),
        (4, item),
        (4, item),
        (5, f"{long_text} {item}"),
    ]
    docs = table(spark, clean_rows + contaminated_rows)
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        table(spark, clean_rows)
    )
    report_df = contamination_report(docs, benchmark_df).select(
        "doc_id", "n_items", "start"
    )
    expected = [(n, 2, 100_000 if n == 5 else 0) for n, _ in contaminated_rows]
    assert to_multiset(report_df) == to_multiset(
        [(n, 0, None) for n, _ in clean_rows] + expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("11110011",))


def test_sample_matches_brute_force(spark):
    expected = brute_force_overlaps(
        read_sample_rows("sf0.001"), read_sample_rows("sf0.001", "benchmark")
    )
    report = benchmark_contamination(spark, sample_archive("sf0.001")).collect()
    assert len(report) == len(read_sample_rows("sf0.001")) and expected
    assert {row.doc_id for row in report if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
