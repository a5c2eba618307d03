"""Tests for the word hashing and batching helpers against pure Python reference results."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tillworks.llm.batches import split_batches_by_size, rebatch_by_key
from tillworks.llm.words import Words, hash_lowercase_words, hash_spans, window_starts

TEXT_FRAGMENTS = [
    "a",
    "B",
    "b",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "x" * 7,
    "y" * 70,
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


@settings(database=None, deadline=None)
@given(st.lists(st.none() | TEXT, max_size=6))
def test_word_hashes_match_iff_lowercased_words_match(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    hashes, offsets = hash_lowercase_words(column)
    expected = [split_words(text, lower=True) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))
    original_words = Words.split(column).spelled(np.arange(len(all_words)))
    assert original_words == [word for text in texts for word in split_words(text)]


def test_ngram_hashes_match_iff_ngrams_match():
    texts = ["a b c a b c b a", "c a", "", "b c a b"]
    hashes, offsets = hash_lowercase_words(pa.array(texts))
    starts, row_indices = window_starts(offsets, 3)
    ngrams = [tuple(" ".join(texts).split()[start : start + 3]) for start in starts]
    ngram_hashes = hash_spans(hashes, starts, starts + 3)
    assert row_indices.tolist() == [0] * 6 + [3] * 2
    assert (
        len(set(ngrams))
        == len(set(ngram_hashes))
        == len(set(zip(ngrams, ngram_hashes)))
    )


def test_batch_is_split_after_oversized_text():
    batch = pa.record_batch({"text": ["ab", None, "x" * 99, "cd", "ef"]})
    assert [
        len(chunk) for chunk in split_batches_by_size([batch, batch[:0]], limit=10)
    ] == [3, 2]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 6), max_size=20).map(sorted), st.lists(st.integers(0, 20))
)
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, split_points):
    full_batch = pa.record_batch({"key": pa.array(keys, pa.int64())})
    batches = (
        full_batch[start:end] for start, end in pairwise(sorted([0, *split_points, 20]))
    )
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in actual for key in batch] == keys
    assert sum(len(set(batch)) for batch in actual) == len(set(keys))
