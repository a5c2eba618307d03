"""Tests that the language model is normalized, learns word order and has exact baseline scores."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import TextGenerator, read_sample_rows, table, split_words
from tests.support import sample_archive
from tillworks.llm.jobs import language_model_scores
from tillworks.llm.language_model.classes import BRANCHING_FACTOR, WordClasses
from tillworks.llm.language_model.maxent import MaxentModel
from tillworks.llm.language_model.scoring import score_documents
from tillworks.llm.language_model.training import TrainingConfig, train_language_model

SMALL_CONFIG = TrainingConfig(class_words=30, listed_tokens=100, table_bits=12)


def compute_base_scores(train_texts, texts):
    """Yield `n_tokens`, `n_known` and `base_score` for each text. None is the end-of-text token."""
    counts = Counter(
        token
        for text in train_texts
        for token in (*split_words(text, lower=True), None)
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [
            counts[token] for token in (*split_words(text, lower=True), None)
        ]
        score = math.fsum(math.log10((count + 1) / total) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score, rel=1e-9
        )


def make_random_model(vocab_size):
    rng = np.random.default_rng(0)
    frequencies = rng.integers(1, 1000, vocab_size) ** 2
    weights = rng.normal(size=(256, BRANCHING_FACTOR)).astype(np.float32)
    classes = WordClasses.build(frequencies)
    return (
        MaxentModel(np.arange(vocab_size - 1), frequencies[:-1], classes, weights),
        frequencies,
    )


@pytest.mark.parametrize("words", [1, 2, 16, 17, 300])
def test_next_word_probabilities_sum_to_one(words):
    model, frequencies = make_random_model(words)
    texts = np.array([[0, 1 % words, 5 % words, word] for word in range(words)])
    gains = model.log_gains(texts.ravel(), 4 * np.arange(words + 1))[3::4]
    assert (frequencies / frequencies.sum() * 10**gains).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_gradient_equals_observed_minus_expected_counts():
    (model, _), rng = make_random_model(40), np.random.default_rng(1)
    ranks = rng.integers(-1, 39, 200)
    offsets = np.array([0, 70, 200])
    totals = np.zeros((2, BRANCHING_FACTOR, 256))
    direction = rng.normal(size=model.weights.shape) / 100
    model.add_counts(ranks, offsets, totals)
    log_likelihoods = []
    for step in (1, -2):
        model.weights[:] += step * direction
        log_likelihoods.append(model.log_gains(ranks, offsets).sum() * math.log(10))
    slope = ((totals[0] - totals[1]).T * direction).sum()
    assert (log_likelihoods[0] - log_likelihoods[1]) / 2 == pytest.approx(
        slope, rel=0.01
    )


def test_sample_baseline_is_exact_and_model_beats_it_on_held_out_text(spark):
    documents = read_sample_rows("sf0.01")
    held_out = [crc32(str(doc_id).encode()) % 7 == 2 for doc_id, *_ in documents]
    texts = [text for _, text, *_ in documents]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    actual = sorted(language_model_scores(spark, sample_archive("sf0.01")).collect())
    assert [row.held_out for row in actual] == held_out
    base_scores = [(row.n_tokens, row.n_known, row.base_score) for row in actual]
    assert base_scores == list(compute_base_scores(train_texts, texts))
    assert {r.train_tokens for r in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.8


@pytest.mark.parametrize(
    "filler", [0, 1, 2], ids=["next_word", "one_skipped", "two_skipped"]
)
def test_learns_word_order_regardless_of_partitioning(spark, filler):
    rng = random.Random(0)

    def generate_text(shift=0):
        numbers = rng.choices(range(8), k=20)
        filler_texts = (" ".join(rng.choices("uvwxyz", k=filler)) for _ in numbers)
        return " ".join(
            f"a{n} {words} b{(n + shift) % 8}"
            for n, words in zip(numbers, filler_texts)
        )

    train_df = table(spark, [(n, generate_text()) for n in range(200)]).repartition(
        1 + filler
    )
    model = train_language_model(train_df, SMALL_CONFIG)
    test_df = table(spark, [(0, generate_text()), (1, generate_text(shift=1))])
    correct, shifted = sorted(score_documents(test_df, model).collect())
    assert (
        correct.score > correct.base_score + 20 * 0.5
        and correct.score > shifted.score + 20 * 0.5
    )


def test_learns_order_of_rare_words(spark):
    rng = random.Random(0)

    def generate_text(shift=0):
        return " ".join(f"a{n} b{(n + shift) % 8}" for n in rng.choices(range(8), k=20))

    train_df = table(spark, [(n, f"{generate_text()}{' the' * 9}") for n in range(200)])
    model = train_language_model(
        train_df, TrainingConfig(class_words=1, listed_tokens=1, table_bits=12)
    )
    test_df = table(spark, [(0, generate_text()), (1, generate_text(shift=1))])
    correct, shifted = sorted(score_documents(test_df, model).collect())
    assert (
        correct.score - correct.base_score
        > shifted.score - shifted.base_score + 20 * 0.5
    )


def test_edge_case_rows_and_unlisted_tokens_are_scored_exactly(spark, as_if_large):
    generator = TextGenerator()
    train_texts = [None, "", "The THE É é", generator.text(50_000), *["again"] * 3]
    rows = [
        (n, text)
        for n, text in enumerate([*train_texts, "unseen " * 999, generator.text(300)])
    ]
    rows += [(None, "the end"), (None, "the end"), (0, None)]
    models = [
        train_language_model(
            table(spark, enumerate(train_texts)).repartition(n_partitions), SMALL_CONFIG
        )
        for n_partitions in (1, 40)
    ]
    assert np.allclose(*(model.maxent.weights for model in models), atol=1e-4)
    assert (
        len(models[0].maxent.tokens)
        <= SMALL_CONFIG.listed_tokens
        < models[0].distinct_tokens
    )
    actual = score_documents(table(spark, rows), models[0]).collect()
    expected = dict(
        zip(
            (n for n, _ in rows),
            compute_base_scores(train_texts, [text for _, text in rows]),
        )
    )
    assert Counter(row.doc_id for row in actual) == Counter(n for n, _ in rows)
    assert all(
        row[1:4] == expected[row.doc_id] and -math.inf < row.score < 0 for row in actual
    )
