"""Probabilities and gradients of the maximum-entropy model, computed on token batches.

Each step from a class to one of its children is a softmax. A context feature and the class are
hashed together to one row of a fixed-size weight table (Mikolov et al., "Strategies for Training
Large Scale Neural Network Language Models", ASRU 2011). The rows of all features are added to the
children's log priors (`log_shares`), so with all weights zero the model is a unigram model.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillworks.llm.batches import concat_ranges
from tillworks.llm.language_model.classes import BRANCHING_FACTOR, WordClasses
from tillworks.llm.words import GOLDEN_GAMMA, hash_lowercase_words, mix64

# Sentinel hash for the end-of-text token.
END_TOKEN_HASH = np.uint64(1)
# Lags of the context words in each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))


class SoftmaxSteps(NamedTuple):
    """The token index, weight rows, class, target branch and probabilities of each softmax in a batch."""

    tokens: np.ndarray
    rows: list[np.ndarray]
    classes: np.ndarray
    branches: np.ndarray
    probabilities: np.ndarray


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end-of-text token after each text, and per-text offsets."""
    hashes, offsets = hash_lowercase_words(texts)
    return np.insert(hashes, offsets[1:], END_TOKEN_HASH).view(
        np.int64
    ), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class MaxentModel:
    """The part of a language model that is broadcast to every task.

    `tokens` and `counts` hold the vocabulary: the most frequent tokens, by descending count. The
    top tokens each have their own leaf in `classes`. All other tokens are hashed into its last
    `rare_classes` leaves.
    """

    tokens: np.ndarray
    counts: np.ndarray
    classes: WordClasses
    weights: np.ndarray
    rare_classes: int = 1

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in the vocabulary, or -1 if it is absent."""
        return self._index.get_indexer(tokens)

    def log_gains(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each token's probability in context to its unigram probability."""
        steps = self._steps(tokens, offsets)
        target_probs = steps.probabilities[np.arange(len(steps.tokens)), steps.branches]
        gains = (
            np.log(target_probs)
            - self.classes.log_shares[steps.classes, steps.branches]
        )
        return np.bincount(steps.tokens, gains, len(tokens)) / np.log(10)

    def add_counts(
        self, tokens: np.ndarray, offsets: np.ndarray, totals: np.ndarray
    ) -> None:
        """Accumulate observed and expected feature counts in place in `totals[:, branch, row]`.

        Observed minus expected is the gradient of the log-likelihood.
        """
        steps, (observed, expected) = self._steps(tokens, offsets), totals
        probs_by_branch = np.ascontiguousarray(steps.probabilities.T, expected.dtype)
        for rows in steps.rows:
            np.add.at(
                observed.reshape(-1), steps.branches * len(self.weights) + rows, 1.0
            )
            for branch in range(BRANCHING_FACTOR):
                np.add.at(expected[branch], rows, probs_by_branch[branch])

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def _steps(self, hashes: np.ndarray, offsets: np.ndarray) -> SoftmaxSteps:
        ranks = self.ranks(hashes)
        rare_start = len(self.classes.bounds) - 1 - self.rare_classes
        word_ids = np.where(
            (ranks < 0) | (ranks >= rare_start),
            rare_start + hashes % self.rare_classes,
            ranks,
        )
        path_starts = self.classes.bounds[word_ids]
        depths = np.diff(self.classes.bounds)[word_ids]
        path_indices = concat_ranges(path_starts, depths)
        token_indices = np.repeat(np.arange(len(word_ids)), depths)
        classes = self.classes.classes[path_indices]
        branches = self.classes.branches[path_indices]

        logits = self.classes.log_shares.take(classes, axis=0)
        rows = []
        for context_hash in _hash_contexts(hashes, offsets):
            rows.append(
                (context_hash[token_indices] + classes) & (len(self.weights) - 1)
            )
            logits += self.weights.take(rows[-1], axis=0)
        probs = np.exp(logits, out=logits)
        probs /= np.einsum("ij->i", probs)[:, None]
        return SoftmaxSteps(token_indices, rows, classes, branches, probs)


def _hash_contexts(tokens: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Hash each token's preceding context words, returning one array per feature."""
    positions = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    lagged_tokens = {
        lag: np.where(positions >= lag, np.roll(tokens, lag) + 1, 0).astype(np.uint64)
        for lag in set().union(*FEATURES)
    }
    context_hashes = []
    for feature_id, feature in enumerate(FEATURES, 1):
        context_hash = np.full(len(tokens), feature_id, np.uint64)
        for lag in feature:
            context_hash = context_hash * GOLDEN_GAMMA + lagged_tokens[lag]
        context_hashes.append(mix64(context_hash).view(np.int64))
    return context_hashes
