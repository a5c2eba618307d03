"""Line-level deduplication: remove boilerplate lines repeated across a site's pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    get,
    length,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.columns import has_word, with_columns_evaluated_once
from tillworks.operators.joins import lookup_join
from tillworks.storage.workspace import materialize, scratch_tables


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a line as boilerplate on a host.

    The line must appear on more than `max_ratio` of the host's pages, and on at least `min_pages`.
    Each row counts as a page. With `copies_count_once`, identical texts on a host count as one
    page, so that a heavily duplicated document is not mistaken for boilerplate.
    """

    max_ratio: float = 0.1
    min_pages: int = 5
    copies_count_once: bool = False


def boilerplate_report(
    documents: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    host: str | Column = "source",
) -> DataFrame:
    """Return `doc_id`, `text` without boilerplate, `n_lines` and `n_dropped_lines` for each row.

    Text is split on line feeds and lines are compared exactly. A host's boilerplate is removed from
    all of its pages without affecting other hosts. `host` is a column name or an expression, such
    as `try_parse_url(url, 'HOST')`.

    Blank lines are always kept, and pages with a null host are unchanged. Null text stays null and
    has zero lines. A page containing only boilerplate is kept with empty text.
    IDs are passed through, so they may be null or duplicated.
    """
    return _remove_boilerplate_lines(documents, rules, host).selectExpr(
        "row.doc_id", "text", "n_lines", "n_lines - n_kept AS n_dropped_lines"
    )


def strip_boilerplate(
    documents: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    host: str | Column = "source",
) -> DataFrame:
    """Remove boilerplate from `text` as in `boilerplate_report`, keeping all rows and columns.

    `n_chars` is recomputed if present.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
        )
    return (
        _remove_boilerplate_lines(documents, rules, host)
        .select(row.alias("row"))
        .select("row.*")
    )


def _remove_boilerplate_lines(
    documents: DataFrame, rules: BoilerplateRules, host: str | Column
) -> DataFrame:
    """Detect boilerplate by counting line hashes, then filter each text without exploding it."""
    pages = documents.select(struct("*"), host, "text").toDF("row", "host", "text")
    joined_df = lookup_join(
        pages, _boilerplate_by_host(pages.dropna(subset="host"), rules), "host"
    )
    split_df = with_columns_evaluated_once(joined_df, lines=split("text", "\n"))
    content_lines = F.filter(
        "lines", lambda line: ~_sorted_contains(col("digests"), xxhash64(line))
    )
    return with_columns_evaluated_once(split_df, kept=content_lines).select(
        "row",
        array_join("kept", "\n").alias("text"),
        expr("bigint(nvl(array_size(lines), 0)) AS n_lines"),
        expr("bigint(nvl(array_size(kept), 0)) AS n_kept"),
    )


def _boilerplate_by_host(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return each host's boilerplate line hashes as a sorted `digests` array.

    Regardless of page count, the array size is below the host's mean lines per page / `max_ratio`.
    """
    lines = F.filter(split("text", "\n"), has_word)
    digests = array_distinct(transform(lines, lambda line: xxhash64(line)))
    hashed_df = pages.select(
        "host", xxhash64("text").alias("page"), digests.alias("digests")
    )
    with scratch_tables(pages.sparkSession) as checkpoint:
        if rules.copies_count_once:
            hashed_df = checkpoint(
                hashed_df.dropDuplicates(["host", "page"]), "distinct-pages"
            )
        occurrences_df = hashed_df.select(
            "host", explode_outer("digests").alias("digest")
        ).dropna()
        frequent_df = (
            occurrences_df.groupBy("host", "digest")
            .count()
            .filter(col("count") >= rules.min_pages)
        )
        page_counts_df = checkpoint(
            hashed_df.groupBy("host").agg(count("*").alias("pages")), "host-pages"
        )
        boilerplate_df = (
            lookup_join(
                checkpoint(frequent_df, "frequent-lines"),
                page_counts_df,
                "host",
                "inner",
            )
            .filter(col("count") / col("pages") > rules.max_ratio)
            .groupBy("host")
            .agg(sort_array(collect_list("digest")).alias("digests"))
        )
        return materialize(boilerplate_df, "boilerplate")


def _sorted_contains(values: Column, target: Column) -> Column:
    """Check whether a sorted array contains `target`.

    Binary search avoids quadratic work for long pages on hosts with many boilerplate lines.
    """

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return when(get(values, next_index) <= target, next_index).otherwise(index)

    bits = sequence(ceil(log2(array_size(values))), lit(0))
    return get(values, aggregate(bits, lit(0), advance)).eqNullSafe(target)
