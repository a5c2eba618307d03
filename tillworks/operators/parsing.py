"""Parse text lines (a `value` column) into records, for batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    get,
    inline,
    isnull,
    lit,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillworks.functions.fields import (
    first_field,
    has_fields,
    last_field,
    field_or_last,
    parse_as,
    split_fields,
)
from tillworks.schemas import INTEGER, TEXT


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse each line into the schema's fields by position, followed by the `keep` columns.

    Extra fields are ignored. A missing or malformed field becomes null. If `strict`, it instead
    fails the job with the line in the error message, even if the field is unused downstream.
    """
    if not strict:
        return _with_split_fields(lines).select(*_typed_field_columns(schema), *keep)
    invalid_field = _first_null_column_name(schema.names)
    message = format_string(
        "missing or unreadable %s in line: %s", invalid_field, "value"
    )
    return (
        with_pushdown_barrier(_with_split_fields(lines), *_typed_field_columns(schema))
        .filter(when(invalid_field.isNull(), True).otherwise(raise_error(message)))
        .select(*schema.names, *keep)
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed fields and a rejection `reason`, which is null for valid lines.

    In order of precedence, the reason is `empty_line`, `field_count` for too many or too few
    fields, or the name of the first malformed field.
    """
    reason = (
        when(col("value") == "", "empty_line")
        .when(size("_fields") != len(schema), "field_count")
        .otherwise(
            _first_null_column_name(
                [field.name for field in schema if field.dataType != TEXT]
            )
        )
    )
    records = with_pushdown_barrier(
        _with_split_fields(lines), *_typed_field_columns(schema)
    )
    return records.withColumn("reason", reason).drop("_fields")


def with_record_id(lines: DataFrame) -> DataFrame:
    """Add `record_id` from the first field, dropping lines where it is not a valid integer."""
    record_id = parse_as(first_field("value"), INTEGER).alias("record_id")
    return with_pushdown_barrier(lines, record_id).filter("record_id IS NOT NULL")


def get_latest_records(
    lines: DataFrame, schema: StructType, per_file: bool = False
) -> DataFrame:
    """Return the latest typed record for each id, with its source `file_name`.

    Only lines with all fields and a valid id are considered. File names sort in delivery order, so
    the line with the greatest file name is kept, with ties broken by the greatest line value. Each
    task emits one line per id, and only the retained lines are fully parsed. With `per_file`,
    records are deduplicated within each file instead.
    """
    latest_lines = (
        with_record_id(lines.filter(has_fields("value", len(schema))))
        .groupBy(["record_id", "file_name"] if per_file else ["record_id"])
        .agg(F.max(struct("file_name", "value")).alias("line"))
        .select("line.*")
    )
    return parse_lines(latest_lines, schema, keep=["file_name"])


def split_lines_lenient(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split lines into string columns without failing or producing nulls.

    Short lines are padded with their last field, and the last column always holds the last field.
    """
    *leading, last = column_names
    columns = [
        field_or_last("value", position).alias(name)
        for position, name in enumerate(leading, start=1)
    ]
    return lines.select(*columns, last_field("value").alias(last))


def _with_split_fields(lines: DataFrame) -> DataFrame:
    return with_pushdown_barrier(lines, split_fields("value").alias("_fields"))


def _typed_field_columns(schema: StructType) -> list[Column]:
    return [
        parse_as(get("_fields", position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]


def with_pushdown_barrier(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown on them.

    A filter pushed below a plain projection re-evaluates a column each time it references it.
    """
    return df.select("*", inline(array(struct(*columns))))


def _first_null_column_name(column_names: Sequence[str]) -> Column:
    return coalesce(*(when(isnull(name), name) for name in column_names), lit(None))
