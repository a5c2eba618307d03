"""Column expressions and DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    xxhash64,
)

from tillworks.operators.narrowing import sparse_lookup_join

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(column), lit("")).alias(column)


def extract_words(text: Column) -> Column:
    """Split text into words on whitespace, without normalization."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")


def extract_terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens from text."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def has_word(text: Column) -> Column:
    """Check whether text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark may inline a regular column expression into a filter, or into a lambda, where it is
    re-evaluated for every array element. Generator output is never inlined.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline_outer(array(struct(*fields))))


def row_key(*content_cols: str) -> Column:
    """Build a join key from `doc_id` and a content hash, to handle null and duplicate IDs."""
    return struct("doc_id", xxhash64(*content_cols).alias("content")).alias("row_key")


def exclude_by_key(
    documents: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join documents on `key` against single-column `excluded_keys`, keeping all columns."""
    keyed_df = documents.select(struct("*").alias("row"), key.alias("key"))
    return sparse_lookup_join(
        keyed_df, excluded_keys.toDF("key"), "key", "left_anti"
    ).select("row.*")
