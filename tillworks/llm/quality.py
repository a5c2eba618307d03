"""Quality filters that reject documents that are short, repetitive or atypical for their language.

Each document is described by two histograms: one over character classes and one over the common
words of its language. Each is compared with the language's reference distribution using the
Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillworks.llm.columns import (
    WHITESPACE_CHARS,
    has_word,
    with_columns_evaluated_once,
    row_key,
    extract_terms,
    text_or_empty,
    exclude_by_key,
    extract_words,
)
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import top_n_per_group
from tillworks.storage.workspace import materialize, scratch_tables

SYMBOLS = "#*$%&|<>"
# Character classes counted after whitespace and lowercase letters are removed.
RARER_CLASSES = {
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r".,;:!?'\"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}",
}
# Caseless letters and combining marks are treated as lowercase.
SMALL_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
CHARACTER_CLASSES = ("space", "small", *RARER_CLASSES, "other")
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    Histograms with few observations are noisy. The word histogram is therefore checked only for
    documents with at least `min_histogram_words` words, and each squared distance threshold is
    increased by `chance_factor` times the divergence expected from sampling noise at that length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.25
    min_histogram_words: int = 80
    chance_factor: float = 2.0
    common_words: int = 20
    max_common_word_length: int = 5
    min_reference_documents: int = 10


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each row of `doc_id`, `text` and `lang`.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by a repeated trigram. `base_failed` flags documents with too few words or too
    many repeated words. `kept` flags those that pass these base rules and also have `char_distance`
    and `word_distance` within the thresholds.

    Reference distributions are built from `trusted`, or from `documents` if it is omitted, using
    the deduplicated documents that pass the base rules. A null language is treated as a separate
    language. If a language has too few documents for a reference, or a document has too few words,
    the distance is null and that check is skipped. A null text is treated as empty and fails as too
    short. Every row gets a result, even with a null or duplicate id.
    """
    return _compute_verdicts(documents, rules, trusted).drop("row_key")


def keep_passing_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged."""
    rejected = (
        _compute_verdicts(documents, rules, trusted)
        .filter("NOT kept")
        .select("row_key")
    )
    return exclude_by_key(
        documents, row_key("lang", "text"), materialize(rejected, "low-quality")
    )


def _compute_verdicts(
    documents: DataFrame, rules: QualityRules, trusted: DataFrame | None
) -> DataFrame:
    with scratch_tables(documents.sparkSession) as store:
        reference_docs = documents if trusted is None else trusted
        common_words = store(
            _find_common_words(_texts(reference_docs), rules), "common-words"
        )

        def materialize_metrics(df: DataFrame) -> DataFrame:
            return store(
                _compute_metrics(lookup_join(_texts(df), common_words, "lang"), rules),
                "measures",
            )

        metrics = materialize_metrics(documents)
        references = _build_reference_distributions(
            metrics if trusted is None else materialize_metrics(trusted), rules
        )
        with_references = lookup_join(metrics, store(references, "references"), "lang")
        return materialize(_apply_rules(with_references, rules), "verdicts")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        row_key("lang", "text"), text_or_empty("lang"), text_or_empty()
    )


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the short words with the highest document frequency in each language."""
    terms = texts.select(
        "lang", explode(array_distinct(extract_terms(col("text")))).alias("word")
    )
    short_terms = terms.filter(length("word") <= rules.max_common_word_length)
    doc_frequencies = short_terms.groupBy("lang", "word").count()
    top_words = top_n_per_group(
        doc_frequencies, "lang", rules.common_words, desc("count"), "word"
    )
    return top_words.groupBy("lang").agg(
        sort_array(collect_list("word")).alias("common")
    )


def _compute_metrics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the base metrics and the character and word histograms for each text."""
    text = col("text")
    # Strip ASCII lowercase and spaces first, which is much faster than Unicode category lookups.
    stripped_text = regexp_replace(text, "[a-z ]+", "")
    features = with_columns_evaluated_once(
        texts,
        words=extract_words(text),
        rarer=regexp_replace(
            stripped_text, f"[{SMALL_LETTERS}{WHITESPACE_CHARS}]+", ""
        ),
        n_chars=length(text),
    )
    features = with_columns_evaluated_once(
        features, windows=_sorted_windows(col("words")), uses=_common_word_occurrences()
    )
    features = features.withColumn("word_chars", length(concat_ws("", "words")))
    lines = F.filter(split(text, "\n"), has_word)
    counts = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": _count_characters("rarer", SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("words"), col("windows")),
    }
    metrics = features.select(
        "row_key",
        "lang",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _character_counts().alias("char_counts"),
        _common_word_counts(rules).alias("word_counts"),
        "n_chars",
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumns(
        {
            "char_counts": _append_remainder(col("char_counts"), col("n_chars")),
            "word_counts": _append_remainder(col("word_counts"), col("n_words")),
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
        }
    )


def _sorted_windows(words: Column) -> Column:
    """Return the start positions of all word n-grams, sorted so that equal n-grams are adjacent."""
    num_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    shifted = [F.slice(words, n + 1, num_windows) for n in range(REPEAT_WINDOW)]
    positions = F.slice(sequence(lit(0), num_windows), 1, num_windows).alias("position")
    return sort_array(arrays_zip(*shifted, positions))["position"]


def _count_repeated_words(words: Column, windows: Column) -> Column:
    def ngrams_match(pair: Column) -> Column:
        offsets = reversed(range(REPEAT_WINDOW))
        return reduce(
            and_, (words[pair.one + n] == words[pair.other + n] for n in offsets)
        )

    def get_word_positions(pair: Column) -> Column:
        return array(
            *(
                start + n
                for start in (pair.one, pair.other)
                for n in range(REPEAT_WINDOW)
            )
        )

    next_windows = F.slice(windows, 2, size(windows))
    repeats = F.filter(
        arrays_zip(windows.alias("one"), next_windows.alias("other")), ngrams_match
    )
    return size(array_distinct(flatten(transform(repeats, get_word_positions))))


def _count_characters(column: str, characters: str) -> Column:
    return length(regexp_replace(column, f"[^{characters}]+", ""))


def _character_counts() -> Column:
    """Count the characters in each of CHARACTER_CLASSES except the last ("other")."""
    whitespace_count = col("n_chars") - col("word_chars")
    lowercase_count = col("word_chars") - length("rarer")
    rarer_counts = [
        _count_characters("rarer", characters) for characters in RARER_CLASSES.values()
    ]
    return array(whitespace_count, lowercase_count, *rarer_counts)


def _common_word_occurrences() -> Column:
    """Extract all occurrences of common words, ignoring case and surrounding punctuation."""
    padded_text = concat(lit(" "), lower(concat_ws(" ", "words")), lit(" "))
    alternation = concat_ws("|", "common")
    pattern = concat(lit(r" \p{Punct}*+("), alternation, lit(r")\p{Punct}*+(?= )"))
    return regexp_extract_all(padded_text, pattern)


def _common_word_counts(rules: QualityRules) -> Column:
    without_each_word = (
        array_remove("uses", get("common", n)) for n in range(rules.common_words)
    )
    return array(
        *(
            coalesce(size("uses") - array_size(remaining), lit(0))
            for remaining in without_each_word
        )
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    """Append a final bin holding `total` minus the sum of `counts`."""
    return array_append(counts, total - _array_sum(counts))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _build_reference_distributions(
    metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the reference character and word distributions for each language.

    Character frequencies use the median so that junk documents add no symbols to the reference.
    Rounding limits the distinct values the median has to buffer. Word frequencies use the mean
    because short documents lack many of the common words.
    """
    histograms = metrics.filter("NOT base_failed").select(
        "lang", "char_counts", "word_counts"
    )
    with_totals = with_columns_evaluated_once(
        histograms.distinct(),
        chars=_array_sum(col("char_counts")),
        words=_array_sum(col("word_counts")),
    )
    char_exprs = [
        f"median(round(char_counts[{n}] / chars, 4))"
        for n in range(len(CHARACTER_CLASSES))
    ]
    word_exprs = [
        f"avg(try_divide(word_counts[{n}], words))"
        for n in range(rules.common_words + 1)
    ]
    return (
        with_totals.groupBy("lang")
        .agg(
            array(*map(expr, char_exprs)).alias("char_reference"),
            array(*map(expr, word_exprs)).alias("word_reference"),
            F.count("*").alias("documents"),
        )
        .filter(col("documents") >= rules.min_reference_documents)
        .drop("documents")
    )


def _apply_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    histogram_cols = ("char_counts", "char_reference", "word_counts", "word_reference")
    with_totals = with_columns_evaluated_once(
        metrics, **{f"{name}_total": _array_sum(col(name)) for name in histogram_cols}
    )
    with_distances = with_columns_evaluated_once(
        with_totals,
        char_distance=when(
            col("n_words") >= rules.min_words, _jensen_shannon_distance("char")
        ),
        word_distance=when(
            col("n_words") >= rules.min_histogram_words,
            _jensen_shannon_distance("word"),
        ),
    )
    is_char_outlier = _exceeds_threshold(
        "char", rules.max_char_distance, rules.chance_factor
    )
    is_word_outlier = _exceeds_threshold(
        "word", rules.max_word_distance, rules.chance_factor
    )
    return with_distances.select(
        "row_key",
        "row_key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~(col("base_failed") | is_char_outlier | is_word_outlier)).alias("kept"),
        "char_distance",
        "word_distance",
    )


def _jensen_shannon_distance(prefix: str) -> Column:
    """Return a histogram's Jensen-Shannon distance to its reference, or null if either is empty."""

    def compute_bin_divergence(count: Column, expected: Column) -> Column:
        observed_prob = try_divide(count, f"{prefix}_counts_total")
        reference_prob = try_divide(expected, f"{prefix}_reference_total")
        kl_terms = (
            when(prob == 0, 0.0).otherwise(
                prob * log2(2 * prob / (observed_prob + reference_prob)) / 2
            )
            for prob in (observed_prob, reference_prob)
        )
        return sum(kl_terms)

    divergence = _array_sum(
        zip_with(f"{prefix}_counts", f"{prefix}_reference", compute_bin_divergence)
    )
    return F.round(sqrt(F.abs(divergence)), 6)


def _exceeds_threshold(prefix: str, threshold: float, chance_factor: float) -> Column:
    """Check whether the distance exceeds `threshold` after allowing for sampling noise.

    A sample of size n over k bins diverges from its source by about (k - 1) / (8 n ln 2) bits.
    """
    num_bins = size(f"{prefix}_counts")
    sample_size = col(f"{prefix}_counts_total")
    sampling_noise = try_divide(num_bins - 1, 8 * math.log(2) * sample_size)
    is_outlier = (
        col(f"{prefix}_distance") ** 2 > threshold**2 + chance_factor * sampling_noise
    )
    return coalesce(is_outlier, lit(False))
