"""Tokenize documents with a `tokenizers` file and split long documents into pieces."""

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillworks.llm.batches import (
    Batches,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from tillworks.llm.words import Words

MAX_TOKENS = 4096
END_TOKEN = 1
TOKEN_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
CACHED_WORDS = 2**20
CACHED_TOKENS = 2**24
WORDS_PER_CALL = 64
# Sample text used to detect whether a tokenizer is sensitive to the whitespace around words.
SPACING_PROBE = " One, two's\tthree\n\n4  fünf\x0b\u0301six\x0c7.\r\n"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_token: int = END_TOKEN,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Tokenize rows of `doc_id` and `text` into pieces of at most `max_tokens` tokens.

    Documents are encoded without adding special tokens, then terminated with `end_token`; a null
    text yields only `end_token`. Only documents over the limit are split, into full pieces and a
    remainder. `piece` is zero-based, `start` is the piece's token offset in the document, and `ids`
    holds little-endian uint32 values. Every row is processed, even with a null or duplicate id.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition})
    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_tokenize_batches, shared, end_token, max_tokens), PIECE_SCHEMA
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([SPACING_PROBE, *added_tokens])
        self._by_word = np.array_equal(
            self._ask([probe])[0], self._ask(probe.split())[0]
        )
        self._narrow_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values())
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if not self._by_word:
            ids, counts = self._ask(texts.fill_null("").to_pylist())
            return ids, counts_to_offsets(counts)
        words = Words.split(texts)
        starts, counts = self._look_up(words).T
        return (
            self._ids[concat_ranges(starts, counts)].astype(TOKEN_DTYPE),
            counts_to_offsets(counts)[words.bounds],
        )

    def _look_up(self, words: Words) -> np.ndarray:
        """Return each word's (start offset, token count) in the cache, encoding any misses."""
        if self._used > CACHED_TOKENS:
            self._forget()
        hashes = words.hashes()
        slots = (hashes % CACHED_WORDS).astype(np.intp)
        spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans[misses] = self._remember(*self._ask_words(words.spelled(unique_misses)))[
            inverse
        ]
        # New words may collide on a slot; the stored hash and span must come from the same word.
        new_slots, first_per_slot = np.unique(slots[unique_misses], return_index=True)
        self._hashes[new_slots], self._places[new_slots] = (
            hashes[unique_misses[first_per_slot]],
            spans[unique_misses[first_per_slot]],
        )
        return spans

    def _remember(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used * 5 // 4 - len(self._ids)))
        self._ids[start : self._used] = ids
        return np.column_stack([start + counts_to_offsets(counts)[:-1], counts])

    def _forget(self) -> None:
        self._hashes = np.zeros(CACHED_WORDS, np.uint64)
        self._places = np.zeros((CACHED_WORDS, 2), np.int32)
        self._ids, self._used = np.zeros(0, self._narrow_type), 0

    def _ask_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_ask`, but faster: encode words in joined chunks and split the ids by offset."""
        ids, token_starts, chunk_start = [], [], 0
        for i in range(0, len(words), WORDS_PER_CALL):
            chunk = " ".join(words[i : i + WORDS_PER_CALL])
            encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [chunk_start + start for start, _ in encoding.offsets]
            chunk_start += len(chunk) + 1
        word_ends = counts_to_offsets([len(word) + 1 for word in words]) - 1
        return np.array(ids, TOKEN_DTYPE), np.diff(
            np.searchsorted(token_starts, word_ends)
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts without the cache, returning concatenated ids and per-text token counts."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), np.fromiter(
            map(len, ids), np.int64
        )


def _tokenize_batches(
    shared: Broadcast, end_token: int, max_tokens: int, batches: Batches
) -> Batches:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    for chunk in split_batches_by_size(batches):
        ids, offsets = shared.value["encoder"].encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_token)
        doc_lengths = np.diff(offsets) + 1
        counts = -(-doc_lengths // max_tokens)
        row_indices = np.repeat(np.arange(len(chunk)), counts)
        piece_indices = concat_ranges(0 * counts, counts)
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * max_tokens, max_tokens
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": piece_lengths,
                "ids": to_binary_array(ids, counts_to_offsets(piece_lengths)),
            }
        )
