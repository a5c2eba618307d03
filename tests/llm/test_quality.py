"""Tests that quality metrics match brute force and that the rules drop only low-quality text."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import TextGenerator, read_sample_rows, table, split_words
from tests.support import to_multiset, sample_archive
from tillworks.llm.jobs import document_quality
from tillworks.llm.quality import QualityRules, assess_quality, keep_passing_documents


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic rows: valid text with IDs below 100, assorted low-quality text from 100 up."""
    generator = TextGenerator()
    low_quality_texts = [
        " ".join(word + "###" for word in generator.words(200)),
        generator.text(200).upper(),
        " ".join(generator.word() for _ in range(200)),
        " ".join(str(generator.random.randrange(10**6)) for _ in range(200)),
        generator.text(10) * 20,
        generator.text(49),
        "",
        None,
    ]
    valid_rows = [(n, generator.text(50 + 10 * n), "en") for n in range(40)]
    return valid_rows + [
        (100 + n, text, "en") for n, text in enumerate(low_quality_texts)
    ]


def test_base_metrics_for_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a",
        "a a a a",
        "x\n \n \nx\nx \n\nx",
        "😀 #*$%&|<> é\xa0é",
    ]
    texts += [
        "a b c\x0ba b c\x0cA b c\r",
        TextGenerator().text(60_000) + " a b c" * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a"), (3, "another text")]
    actual = assess_quality(table(spark, rows)).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (n, *expected_base_metrics(text)) for n, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_drops_low_quality_rows_and_keeps_valid_rows_unchanged(
    spark, corpus, as_if_large
):
    good_text, bad_text = corpus[0][1], corpus[40][1]
    edge_case_rows = [
        (None, good_text, "en"),
        (None, bad_text, "en"),
        (0, good_text, "en"),
        (0, bad_text, "en"),
    ]
    docs = table(spark, corpus + edge_case_rows)
    expected_df = docs.filter(docs.text.isin([text for _, text, _ in corpus[:40]]))
    actual_df = keep_passing_documents(docs)
    assert actual_df.dtypes == docs.dtypes
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_uses_per_language_reference_when_language_has_enough_documents(spark, corpus):
    generator = TextGenerator(1)
    char_mapping = str.maketrans("aeiot", "uyuyz")
    rows = [
        (200 + n, generator.text(300).translate(char_mapping), None) for n in range(12)
    ]
    rows += [
        (300, rows[0][1], "en"),
        (301, generator.text(300), None),
        (302, corpus[40][1], "rare"),
    ]
    results_by_id = {
        row.doc_id: row for row in assess_quality(table(spark, corpus + rows)).collect()
    }
    assert [results_by_id[n].kept for n in (200, 300, 301, 302)] == [
        True,
        False,
        False,
        True,
    ]
    assert results_by_id[302].char_distance is None
    assert (
        results_by_id[0].word_distance is None and results_by_id[39].word_distance < 0.2
    )


def test_trusted_reference_detects_uniformly_low_quality_corpus(spark, corpus):
    uppercase_df = table(
        spark, [(n, text.upper(), lang) for n, text, lang in corpus[:40]]
    )
    assert keep_passing_documents(uppercase_df).count() == 40
    assert keep_passing_documents(uppercase_df, trusted=table(spark, corpus)).isEmpty()


def test_char_distance_is_jensen_shannon_distance(spark):
    rows = [(n, "ab " * n, "xx") for n in (1, 2, 3)] + [(9, "A1. b~", "xx")]
    rules = QualityRules(min_words=1, max_repeat_percent=100, min_reference_documents=1)
    doc_probs = np.full(6, 1 / 6)
    reference_probs = np.array([1 / 3, 2 / 3, 0, 0, 0, 0])

    def entropy(probs):
        return -sum(p * np.log2(p) for p in probs if p)

    expected = np.sqrt(
        entropy((doc_probs + reference_probs) / 2)
        - (entropy(doc_probs) + entropy(reference_probs)) / 2
    )
    actual = assess_quality(table(spark, rows), rules).filter("doc_id = 9").first()
    assert actual.char_distance == pytest.approx(expected, abs=1e-4)


def test_sample_matches_brute_force_and_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in document_quality(spark, sample_archive("sf0.01")).collect()
    }
    for doc_id, text, *_ in read_sample_rows("sf0.01"):
        assert results_by_id[doc_id][1:7] == expected_base_metrics(text)
    labels = read_sample_rows("sf0.01", "labels")
    label_matches = [
        results_by_id[n].kept == quality
        for n, quality, _ in labels
        if not results_by_id[n].base_failed
    ]
    assert np.mean(label_matches) >= 0.99
