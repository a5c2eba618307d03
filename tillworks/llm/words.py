"""Vectorized word splitting and hashing of texts into NumPy arrays of 64-bit hashes.

Words are delimited by ASCII whitespace (U+0020 and U+0009 to U+000D).
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import from_binary_array, concat_ranges

# Constants from the SplitMix64 generator (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Hashing is vectorized in 8-byte blocks; the rare words longer than this are hashed individually.
LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word n is `data[starts[n]:ends[n]]`, and text t spans word indices `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace without normalizing them. Null texts produce no words."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        delimited = pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
        data, offsets = from_binary_array(delimited, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        pending = slice(None)
        for offset in range(0, min(lengths.max(initial=0), LONG_WORD_BYTES), 8):
            masks = PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            blocks = uint64_view[self.starts[pending] + offset] & masks
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = np.flatnonzero(lengths > offset + 8)
        for index in np.flatnonzero(lengths > LONG_WORD_BYTES):
            digest = blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest, "little")
        return hashes

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        data = self.data.tobytes()
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in spans]


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word index bounds of each text."""
    words = Words.split(pc.ascii_lower(texts))
    return words.hashes(), words.bounds


def window_starts(
    bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and text index of each `window_size`-word window within a text."""
    counts = np.maximum(np.diff(bounds) - window_size + 1, 0)
    return concat_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of words using prefix sums, so the cost is independent of span length."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA_INVERSE))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
