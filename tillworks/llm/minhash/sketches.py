"""Shingle sets and their MinHash signatures (Broder, SEQUENCES 1997)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import (
    Batches,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from tillworks.llm.words import hash_lowercase_words, mix64, hash_spans

SKETCH_SCHEMA = (
    "doc_id bigint, n_words bigint, n_shingles bigint, digest binary, signature binary"
)
# Store only the low bits of each MinHash value. Collisions can add candidates but never drop them.
SIGNATURE_DTYPE = np.uint16


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents are linked at a shingle Jaccard similarity >= `percent`.

    `miss_probability` bounds both the probability that a pair at the threshold shares no band and
    the posterior link probability at which a pair may be pruned. Signatures have `hashes` values,
    which are compared `batch_hashes` at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    hashes: int = 192
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100 or self._bands_needed(1) > self.hashes:
            raise ValueError(
                f"{self.hashes} hashes cannot find a similarity of {self.percent}%"
            )

    @property
    def band_hashes(self) -> int:
        """The largest band size for which the required number of bands fits in the signature."""
        band_size = 1
        while (band_size + 1) * self._bands_needed(band_size + 1) <= self.hashes:
            band_size += 1
        return band_size

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return self._bands_needed(self.band_hashes)

    def _bands_needed(self, band_size: int) -> int:
        collision_probability = (self.percent / 100) ** band_size
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes (concatenated), offsets and word count.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    hashes, word_offsets = hash_lowercase_words(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    offsets = counts_to_offsets(shingle_counts)
    shingles = hash_spans(
        hashes,
        starts,
        starts + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts),
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return (
        shingles[distinct_indices],
        np.searchsorted(distinct_indices, offsets),
        word_counts,
    )


def sketch_texts(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Map `doc_id` and `text` rows to SKETCH_SCHEMA. Equal shingle sets share a 128-bit digest."""
    multipliers = (
        mix64(np.arange(1, similarity.hashes + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for chunk in split_batches_by_size(batches):
        shingles, offsets, word_counts = compute_shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        digests = np.zeros((len(chunk), 2), np.uint64)
        signatures = np.zeros((len(chunk), similarity.hashes), SIGNATURE_DTYPE)
        starts, shingles32 = offsets[non_empty], shingles.astype(np.uint32)
        digests[non_empty] = np.add.reduceat(
            [shingles, mix64(shingles)], starts, axis=1
        ).T
        min_hashes = [
            np.minimum.reduceat(shingles32 * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[non_empty] = np.transpose(min_hashes).astype(SIGNATURE_DTYPE)
        row_offsets = np.arange(len(chunk) + 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": word_counts,
                "n_shingles": np.diff(offsets),
                "digest": to_binary_array(digests, 2 * row_offsets),
                "signature": to_binary_array(
                    signatures, similarity.hashes * row_offsets
                ),
            }
        )


def list_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Explode each text into one (`doc_id`, `n_shingles`, `shingle`) row per distinct shingle."""
    for chunk in split_batches_by_size(batches):
        shingles, offsets, _ = compute_shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        shingle_counts = np.diff(offsets)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), shingle_counts),
                "n_shingles": np.repeat(shingle_counts, shingle_counts),
                "shingle": shingles.view(np.int64),
            }
        )
