"""Tests that boilerplate lines are removed only from the hosts that repeat them."""

import pytest
from pyspark.sql.functions import lit, try_parse_url

from tests.llm.support import table
from tests.support import assert_matches_sql, to_multiset, sample_archive
from tillworks.llm.boilerplate import (
    BoilerplateRules,
    boilerplate_report,
    strip_boilerplate,
)
from tillworks.llm.jobs import boilerplate_free_texts


def collect_texts(df):
    return dict(df.select("doc_id", "text").collect())


def test_sample_matches_reference_sql(spark):
    archive = sample_archive("sf0.01")
    cleaned_df = boilerplate_free_texts(spark, archive)
    assert_matches_sql(cleaned_df, boilerplate_free_texts, archive)
    assert not cleaned_df.filter("n_dropped_lines > 0").isEmpty()


def test_ratio_is_per_host_and_counts_pages_not_occurrences(spark):
    small_host_rows = [(n, f"menu\nsmall {n}", None, "small") for n in range(3)]
    large_host_rows = [
        (10 + n, f"menu\nmenu\nlarge {n}" if n < 3 else "", None, "large")
        for n in range(6)
    ]
    cleaned = collect_texts(
        boilerplate_report(
            table(spark, small_host_rows + large_host_rows), BoilerplateRules(0.5, 2)
        )
    )
    assert (cleaned[0], cleaned[10]) == ("small 0", "menu\nmenu\nlarge 0")


def test_preserves_edge_case_rows_and_their_columns(spark, as_if_large):
    rows = [
        (1, "top\n\none\n \ntop"),
        (1, "top\n\ntwo\n "),
        (None, "top"),
        (2, None),
        (3, "top "),
    ]
    docs = table(spark, [(*row, "en", "site", 99) for row in rows] + [(4, "top")] * 3)
    expected = [(1, "\none\n "), (1, "\ntwo\n "), (None, ""), (2, None), (3, "top ")]
    expected += [(4, "top")] * 3
    rules = BoilerplateRules(min_pages=2)
    stripped_df = strip_boilerplate(docs, rules)
    assert stripped_df.dtypes == docs.dtypes
    actual_df = stripped_df.select("doc_id", "text", "n_chars", "host")
    assert to_multiset(actual_df) == to_multiset(
        (n, t, None if t is None else len(t), "extra") for n, t in expected
    )
    counts_df = boilerplate_report(docs, rules).select("n_lines", "n_dropped_lines")
    assert to_multiset(counts_df) == to_multiset(
        [(5, 2), (4, 1), (1, 1), (0, 0), *[(1, 0)] * 4]
    )


def test_strips_long_boilerplate_with_host_parsed_from_url(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (n, f"{boilerplate}\nown {n}", None, f"https://shop.example/{n}")
        for n in range(5)
    ]
    stripped_df = strip_boilerplate(
        table(spark, rows), host=try_parse_url("source", lit("HOST"))
    )
    assert collect_texts(stripped_df) == {n: f"own {n}" for n in range(5)}


@pytest.mark.parametrize("count_once, left", [(False, ""), (True, "much copied")])
def test_keeps_heavily_duplicated_text_when_copies_count_once(spark, count_once, left):
    texts = ["menu\nmuch copied"] * 10 + [f"menu\npage {n}" for n in range(20)]
    docs = table(spark, [(n, text, None, "site") for n, text in enumerate(texts)])
    cleaned = collect_texts(
        strip_boilerplate(docs, BoilerplateRules(copies_count_once=count_once))
    )
    assert (cleaned[0], cleaned[10]) == (left, "page 0")
