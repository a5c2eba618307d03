"""Split pipe-delimited lines into fields and parse them into typed values.

The export format has no quoting or trimming, and Spark's casts are more permissive than the
format (they accept ' 7', '+7' and '1e2'), so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    replace,
    split,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from tillworks.schemas import AMOUNT, DATETIME, INTEGER, TEXT

SEPARATOR = "|"
DATETIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")

# Regex for valid values of each type. Timestamps may have any suffix, such as '.0'.
PARSE_PATTERNS = {
    INTEGER: r"\A-?[0-9]{1,18}\z",
    AMOUNT: r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z",
    DATETIME: r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, keeping empty ones. An empty line has one empty field."""
    return split(line, "\\" + SEPARATOR)


def field_count(line: Column | str) -> Column:
    """Count the fields in a line."""
    return octet_length(line) - octet_length(replace(line, lit(SEPARATOR))) + 1


def has_fields(line: Column | str, min_count: int) -> Column:
    """Check whether a line has at least `min_count` fields. Requires `min_count` >= 2."""
    return octet_length(substring_index(line, SEPARATOR, min_count - 1)) < octet_length(
        line
    )


def first_field(line: Column | str) -> Column:
    """Return the text before the first separator, or the whole line if it has none."""
    return substring_index(line, SEPARATOR, 1)


def field_or_last(line: Column | str, position: int) -> Column:
    """Return the field at a 1-based position, or the last field if the line has too few."""
    return last_field(substring_index(line, SEPARATOR, position))


def last_field(line: Column | str) -> Column:
    """Return the text after the last separator, or the whole line if it has none."""
    return substring_index(line, SEPARATOR, -1)


def parse_as(text: Column, data_type: DataType) -> Column:
    """The value of a field in the given type; null if the field is missing or unreadable."""
    if data_type == TEXT:
        return text
    value = substring(text, 1, DATETIME_LENGTH) if data_type == DATETIME else text
    return when(
        text.rlike(PARSE_PATTERNS[data_type]), value.try_cast(data_type.simpleString())
    )
