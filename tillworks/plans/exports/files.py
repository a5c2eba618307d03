"""Convert the pipe-delimited orders folder to CSV, Parquet, ORC and JSON.

Fields are preserved as raw strings. Every job fails on an existing target unless given a `mode`.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from tillworks.concurrency import run_concurrently
from tillworks.operators.order_lines import (
    parse_completed_orders,
    parse_order_records,
    with_count_marker,
)
from tillworks.schemas import INTEGER, ORDER_RECORD_SCHEMA, TEXT, build_schema
from tillworks.sizing import get_stored_bytes
from tillworks.sources.lines import LineSource, read_lines
from tillworks.sources.memory import empty_table
from tillworks.storage.folders import SaveMode, publish
from tillworks.storage.paths import join_path
from tillworks.storage.workspace import new_work_path

CSV_RECORD_SCHEMA = build_schema(_c0=TEXT, _c1=TEXT, _c2=TEXT, _c3=TEXT, _c4=TEXT)
JSON_RECORD_SCHEMA = build_schema(
    _1=build_schema(_1=TEXT, _2=TEXT, _3=TEXT, _4=TEXT), _2=INTEGER
)
COLUMN_REPORT_SCHEMA = build_schema(
    format=TEXT, column_path=TEXT, data_type=TEXT, filled_num=INTEGER
)
COMPACTED_FILE_BYTES = 2**30


def publish_orders(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Publish all order records as a Parquet folder, using the given save `mode`."""
    return publish(
        parse_order_records(read_lines(spark, source, "orders")), target, mode=mode
    )


def publish_completed_orders(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Publish the completed orders as a Parquet folder, using the given save `mode`."""
    return publish(
        parse_completed_orders(read_lines(spark, source, "orders")), target, mode=mode
    )


def completed_orders_to_csv(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    single_file: bool = False,
    few_quotes: bool = False,
) -> DataFrame:
    """Export the completed orders and a constant 1 as headerless CSV; empty fields read as null.

    By default all fields are quoted so that text round-trips unchanged. With `few_quotes`, fields
    are quoted only when needed, and a reader may mistake a leading U+FEFF for a byte order mark.
    """
    df = with_count_marker(parse_completed_orders(read_lines(spark, source, "orders")))
    # Use repartition rather than coalesce so that parsing still runs in parallel.
    df = df.repartition(1) if single_file else df
    published = publish(df, target, "csv", quoteAll=not few_quotes)
    return published if published.columns else empty_table(spark, CSV_RECORD_SCHEMA)


def order_statuses_from_csv(
    spark: SparkSession, source: LineSource, target: str | None = None
) -> DataFrame:
    """Export the completed orders as CSV, and read just their ids and statuses back by position."""
    exported = completed_orders_to_csv(spark, source, target)
    return exported.selectExpr("_c0 AS order_id", "_c3 AS status")


def orders_to_parquet(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert all orders to Parquet columns `_1` to `_5`; `strict` fails on missing fields."""
    return publish(
        _to_flat_records(
            parse_order_records(read_lines(spark, source, "orders"), strict)
        ),
        target,
    )


def orders_to_nested_orc(
    spark: SparkSession, source: LineSource, target: str | None = None
) -> DataFrame:
    """Convert all orders to ORC rows of (record, 1), and return them flattened."""
    nested = _to_nested_records(
        parse_order_records(read_lines(spark, source, "orders"))
    )
    return _flatten_nested_records(publish(nested, target, "orc"))


def orders_to_nested_json(
    spark: SparkSession, source: LineSource, target: str | None = None
) -> DataFrame:
    """Convert all orders to JSON lines of (record, 1); return them flattened with inferred types."""
    nested = _to_nested_records(
        parse_order_records(read_lines(spark, source, "orders"))
    )
    published = publish(nested, target, "json")
    return _flatten_nested_records(
        published if published.columns else empty_table(spark, JSON_RECORD_SCHEMA)
    )


def export_schema_report(
    spark: SparkSession, source: LineSource, target: str | None = None
) -> DataFrame:
    """Write all four formats under `target`, read them back and report their populated columns."""
    root = target or new_work_path(spark, "order-exports")
    lines = read_lines(spark, source, "orders")
    records = parse_order_records(lines)
    exports = {
        "csv": with_count_marker(parse_completed_orders(lines)),
        "parquet": _to_flat_records(records),
        "orc": _to_nested_records(records),
        "json": _to_nested_records(records),
    }

    def export_and_describe(file_format: str) -> DataFrame:
        published = publish(
            exports[file_format], join_path(root, file_format), file_format
        )
        return _describe_columns(published, file_format)

    reports = run_concurrently(
        spark, [partial(export_and_describe, file_format) for file_format in exports]
    )
    return reduce(DataFrame.unionByName, reports).filter("filled_num > 0")


def order_files_compaction(
    spark: SparkSession,
    source: LineSource,
    target: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Compact the raw order lines into at most `files` text files; return each line's count.

    The default is one file per GiB of input. The read is always distributed, and each file is
    written by a single task.
    """
    lines = read_lines(spark, source, "orders")
    files = files or get_stored_bytes(lines) // COMPACTED_FILE_BYTES + 1
    published = publish(lines.select("value").repartition(files), target, "text")
    return published.groupBy("value").agg(count("*").alias("line_num"))


def orders_in_one_file(
    spark: SparkSession, source: LineSource, target: str | None = None
) -> DataFrame:
    """Compact the order lines into one file, for consumers that cannot read multiple files."""
    return order_files_compaction(spark, source, target, files=1)


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{position}" for position in range(1, len(df.columns) + 1)))


def _to_flat_records(records: DataFrame) -> DataFrame:
    return _rename_by_position(with_count_marker(records))


def _to_nested_records(records: DataFrame) -> DataFrame:
    return _to_flat_records(
        _rename_by_position(records).select(struct("*").alias("record"))
    )


def _flatten_nested_records(nested: DataFrame) -> DataFrame:
    return nested.select("_1.*", "_2").toDF(*ORDER_RECORD_SCHEMA.names, "marker")


def _describe_columns(df: DataFrame, file_format: str) -> DataFrame:
    column_stats = [
        struct(lit(file_format), lit(path), lit(type_name), count(path))
        for path, type_name in _leaf_columns(df.schema)
    ]
    if not column_stats:
        return empty_table(df.sparkSession, COLUMN_REPORT_SCHEMA)
    stats_df = df.agg(array(*column_stats).alias("columns"))
    return stats_df.select(inline("columns")).toDF(*COLUMN_REPORT_SCHEMA.names)


def _leaf_columns(schema: StructType, prefix: str = "") -> Iterator[tuple[str, str]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_columns(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType.simpleString()
