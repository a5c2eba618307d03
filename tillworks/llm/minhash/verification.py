"""Candidate pair verification: Bayesian pruning on signatures, then an exact Jaccard check.

The pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Both steps require
batches sorted by `cell`.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import (
    Batches,
    from_binary_array,
    group_offsets,
    to_list_array,
    concat_ranges,
    split_ranges_by_size,
    split_batches_by_size,
    rebatch_by_key,
)
from tillworks.llm.minhash.sketches import (
    SIGNATURE_DTYPE,
    SimilarityConfig,
    compute_shingle_sets,
)
from tillworks.llm.words import mix64

FILTERED_CANDIDATES_SCHEMA = (
    "cell bigint, doc_id bigint, component bigint, partners array<bigint>"
)
LINK_SCHEMA = "node bigint, root bigint"
PAIR_BATCH_SIZE = 2**16
MATRIX_CELLS = 2**22


def min_required_matches(num_hashes: int, similarity: SimilarityConfig) -> int:
    """Return the match count below which a link is less likely than `miss_probability`.

    Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
    posterior. Its mass above the threshold t equals the Binomial(n + 1, t) CDF at m.
    """
    trials = num_hashes + 1
    t = similarity.percent / 100
    binomial_pmf = (
        math.exp(
            math.log(math.comb(trials, m))
            + m * math.log(t)
            + (trials - m) * math.log(1 - t)
        )
        for m in range(num_hashes)
    )
    return sum(
        posterior < similarity.miss_probability
        for posterior in accumulate(binomial_pmf)
    )


def prune_cells(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Prune unlikely pairs and yield the remaining documents as FILTERED_CANDIDATES_SCHEMA rows.

    Each left-side document lists its candidates in `partners`. A pair appears in the cells of every
    band it shares, so it is deduplicated by evaluating it only in the first of those bands.
    """
    hash_offsets = [
        *range(0, similarity.hashes, similarity.batch_hashes),
        similarity.hashes,
    ]
    steps = [
        (start, end, min_required_matches(end, similarity))
        for start, end in pairwise(hash_offsets)
    ]
    for batch in rebatch_by_key(batches, "cell"):
        doc_ids = batch["doc_id"].to_numpy()
        bands = batch["band"].to_numpy()
        signatures = from_binary_array(batch["signature"], SIGNATURE_DTYPE)[0].reshape(
            len(batch), -1
        )
        band_keys = _hash_bands(signatures, similarity)
        for left, right in _iter_candidate_pairs(batch):
            is_first_band = (band_keys[left] == band_keys[right]).argmax(
                axis=1
            ) >= bands[left]
            left = left[is_first_band]
            right = right[is_first_band]
            matches = 0
            for start, end, min_matches in steps:
                hashes = signatures[:, start:end]
                matches += np.count_nonzero(hashes[left] == hashes[right], axis=1)
                is_candidate = matches >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate]
            candidate_indices = np.union1d(left, right)
            offsets = np.append(np.searchsorted(left, candidate_indices), len(left))
            candidates = batch.select(["cell", "doc_id", "component"]).take(
                candidate_indices
            )
            yield candidates.append_column(
                "partners", to_list_array(doc_ids[right], offsets)
            )


def confirm_links(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Verify candidates on their `text` and yield just enough links to connect the matches."""
    for batch in rebatch_by_key(batches, "cell"):
        shingle_sets = []
        for chunk in split_batches_by_size([batch]):
            shingles, offsets, _ = compute_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            shingle_sets += np.split(shingles, offsets[1:-1])
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.array(list(map(len, shingle_sets)))
        components, nodes = np.unique(batch["component"], return_inverse=True)
        links = []
        for start, end in pairwise(group_offsets(batch["cell"].to_numpy()).tolist()):
            partners = batch["partners"][start:end]
            left = np.repeat(np.arange(start, end), partners.value_lengths())
            right = start + np.searchsorted(doc_ids[start:end], partners.flatten())
            intersection = _count_intersections(shingle_sets[start:end])[
                left - start, right - start
            ]
            union = sizes[left] + sizes[right] - intersection
            is_similar = (intersection > 0) & (
                100 * intersection >= similarity.percent * union
            )
            links.append(nodes[np.stack([left, right])[:, is_similar]])
        roots = _find_component_roots(len(components), np.concatenate(links, axis=1))
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"node": components[non_roots], "root": components[roots[non_roots]]}
        )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of candidate pairs, in chunks of whole cells."""
    cells = batch["cell"].to_numpy()
    components = batch["component"].to_numpy()
    is_left = np.asarray(batch["is_left"])
    is_right = np.asarray(batch["is_right"])
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    # A document on both sides of its cell is paired only with later rows.
    next_right = np.searchsorted(right_rows, left_rows, "right")
    right_starts = np.where(
        is_right[left_rows],
        next_right,
        np.searchsorted(cells[right_rows], cells[left_rows]),
    )
    pair_counts = (
        np.searchsorted(cells[right_rows], cells[left_rows], "right") - right_starts
    )
    offsets = group_offsets(cells[left_rows])
    for start, end in split_ranges_by_size(
        np.add.reduceat(pair_counts, offsets[:-1]), PAIR_BATCH_SIZE
    ):
        chunk = slice(offsets[start], offsets[end])
        left = np.repeat(left_rows[chunk], pair_counts[chunk])
        right = right_rows[concat_ranges(right_starts[chunk], pair_counts[chunk])]
        is_unconnected = components[left] != components[right]
        yield left[is_unconnected], right[is_unconnected]


def _hash_bands(signatures: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Hash each band of each signature."""
    banded = signatures[:, : similarity.bands * similarity.band_hashes]
    keys = np.zeros((len(signatures), similarity.bands), np.uint64)
    for position in range(similarity.band_hashes):
        keys = mix64(keys + banded[:, position :: similarity.band_hashes])
    return keys


def _count_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix. The diagonal is not valid."""
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    group_starts = group_offsets(elements[order])
    frequencies = np.diff(group_starts)
    group_starts = group_starts[:-1][frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    counts = np.zeros((len(sets), len(sets)))
    chunk_size = MATRIX_CELLS // len(sets)
    for i in range(0, len(frequencies), chunk_size):
        starts = group_starts[i : i + chunk_size]
        lengths = frequencies[i : i + chunk_size]
        incidence = np.zeros((len(starts), len(sets)), np.float32)
        rows = np.repeat(np.arange(len(starts)), lengths)
        incidence[rows, set_indices[order[concat_ranges(starts, lengths)]]] = 1
        counts += incidence.T @ incidence
    return counts.astype(np.int64)


def _find_component_roots(num_nodes: int, links: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given a (2, n) edge array."""
    roots = np.arange(num_nodes)
    while links.size:
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        links = roots[links]
        links = links[:, links[0] != links[1]]
    return roots
