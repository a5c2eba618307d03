"""Tests that MinHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tests.llm.support import TextGenerator, read_sample_rows, table, split_words
from tests.support import to_multiset, sample_archive
from tillworks.llm.jobs import near_duplicates
from tillworks.llm.minhash import cells, search
from tillworks.llm.minhash.components import connected_components
from tillworks.llm.minhash.groups import drop_near_duplicates, near_duplicate_groups
from tillworks.llm.minhash.sketches import SimilarityConfig, sketch_texts
from tillworks.llm.minhash.verification import min_required_matches, prune_cells
from tillworks.sources.memory import table_from_list
from tillworks.storage.workspace import materialize


def expected_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        if members[src] is not members[dst]:
            members |= dict.fromkeys(
                members[src] | members[dst], members[src] | members[dst]
            )
    return {node: min(component) for node, component in members.items()}


def brute_force_groups(documents, shingle_size=5, threshold_percent=80):
    shingles = {}
    for doc_id, text, *_ in documents:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    shared_counts = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in shared_counts
        if n
        and 100 * n >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = expected_components(shingles, edges)
    return to_multiset(
        (n, len(shingles[n]), root, n == root) for n, root in roots.items()
    )


def test_sample_matches_brute_force(spark):
    actual_df = near_duplicates(spark, sample_archive("sf0.01"))
    assert to_multiset(actual_df) == brute_force_groups(
        read_sample_rows("sf0.01"), 3, 85
    )


def test_variants_edit_chains_and_shared_prefixes_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(cells, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(search, "CROWD", 8)
    monkeypatch.setattr(search, "TRIAL_BLOCKS", 2)
    generator = TextGenerator()
    base_text = generator.text(150)
    prefix = generator.text(110)
    edit_chain = [generator.text(200)]
    while len(edit_chain) < 40:
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    variants = [generator.edited(base_text, 1 + n % 5) for n in range(150)]
    prefixed_texts = [f"{prefix} {generator.text(10 + n % 30)}" for n in range(150)]
    texts = [
        *edit_chain,
        *variants,
        *prefixed_texts,
        *(generator.edited(text, 2) for text in prefixed_texts[::9]),
    ]
    texts += [base_text] * 200
    generator.random.shuffle(texts)
    rows = [(2**40 - n, text) for n, text in enumerate(texts)]
    assert to_multiset(near_duplicate_groups(table(spark, rows))) == brute_force_groups(
        rows
    )


def test_trials_resolve_dense_group_when_first_document_in_bucket_is_unmatched(
    spark, monkeypatch
):
    def spy_remaining_cells(members_df):
        outsider_counts.append(members_df.agg(F.max("outsiders")).first()[0])
        return original_remaining_cells(members_df)

    generator = TextGenerator()
    original_remaining_cells = cells.remaining_cells
    outsider_counts = []
    monkeypatch.setattr(cells, "remaining_cells", spy_remaining_cells)
    base_text = generator.text(100)
    # The longer texts come first in every large bucket but are too long to match any other document.
    texts = [
        f"{base_text} {generator.text(28 if n < 60 else 1)} {n}" for n in range(3000)
    ]
    actual_df = near_duplicate_groups(table(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert to_multiset(actual_df) == to_multiset((n, min(n, 60)) for n in range(3000))
    assert (outsider_counts[0] or 0) < 500


def test_short_blank_long_and_borderline_texts(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = TextGenerator().text(100_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "two one",
        "É",
        "é",
        long_text,
        long_text + " x",
    ]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    rows = list(enumerate(texts))
    actual = near_duplicate_groups(table(spark, rows)).collect()
    assert to_multiset(actual) == brute_force_groups(rows)
    assert {row.doc_id for row in actual if not row.kept} == {5, 10, 12}


def test_keeps_one_unmodified_row_per_group(spark):
    generator = TextGenerator()
    text = generator.text(200)
    other_text = generator.text(200)
    expected = [
        (1, text),
        (3, other_text),
        (4, "b"),
        (5, None),
        (6, None),
        (None, text),
        (None, "alone"),
    ]
    duplicates = [
        (1, text),
        (2, generator.edited(text, 1)),
        (4, "a"),
        (7, other_text),
        (7, other_text),
    ]
    assert to_multiset(
        drop_near_duplicates(table(spark, duplicates + expected))
    ) == to_multiset(table(spark, expected))


def test_large_group_is_split_into_bounded_cells_without_intra_group_comparisons(spark):
    members_df = spark.range(20_000).selectExpr(
        "1L AS bucket",
        "0 AS band",
        "id AS doc_id",
        f"{cells.BLOCK_WORDS // cells.BLOCK_DOCUMENTS} AS weight",
        "least(id, 10) AS component",
    )
    cells_df = cells.remaining_cells(
        cells.find_unresolved_buckets(members_df, materialize)
    )
    side_counts = (
        cells_df.groupBy("cell")
        .agg(count_if("is_left"), count_if("is_right"))
        .collect()
    )
    assert (
        max(left + right for _, left, right in side_counts)
        < 1.5 * cells.BLOCK_DOCUMENTS
    )
    assert sum(left * right for _, left, right in side_counts) == 10 * 20_000


def test_cell_size_does_not_grow_when_document_is_first_in_many_buckets(spark):
    members_df = spark.range(1, 3001).selectExpr(
        "id % 30 AS bucket", "id AS doc_id", "0L AS first_id", "1 AS blocks"
    )
    assert (
        cells.build_star_cells(members_df)
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 101
    )


@pytest.mark.parametrize("compared", [32, 192])
def test_prunes_pairs_when_posterior_is_below_miss_probability(compared):
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(compared, config)
    assert (
        compute_posterior(min_matches - 1)
        < config.miss_probability
        <= compute_posterior(min_matches)
    )
    assert (1 - 0.8**config.band_hashes) ** config.bands <= config.miss_probability


def test_signatures_alone_prune_dissimilar_pairs_and_keep_similar_pairs():
    generator = TextGenerator()
    text = generator.text(400)
    variants = [
        generator.edited(text, n_substitutions) for n_substitutions in (0, 8, 60)
    ]
    batch = pa.record_batch({"doc_id": [0, 1, 2], "text": variants})
    (sketches,) = sketch_texts(SimilarityConfig(), [batch])
    constant_columns = {"cell": 0, "band": 0, "is_left": True, "is_right": True}
    cell = {
        **{name: [value] * 3 for name, value in constant_columns.items()},
        **sketches.to_pydict(),
    }
    (candidates,) = prune_cells(
        SimilarityConfig(), [pa.record_batch({**cell, "component": [0, 1, 2]})]
    )
    assert candidates["doc_id"].to_pylist() == [0, 1]
    assert candidates["partners"].to_pylist() == [[1], []]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(200, 300)), (500, 500)]
    roots_df = connected_components(table_from_list(spark, edges), materialize)
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert to_multiset(roots_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
