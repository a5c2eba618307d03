"""Bulk load all export folders into typed tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tillworks.concurrency import run_concurrently
from tillworks.operators.parsing import parse_lines, validate_lines
from tillworks.schemas import DATETIME, EXPORT_SCHEMAS, TEXT, TOTAL
from tillworks.sources.database import Database
from tillworks.sources.lines import list_export_tables, read_export
from tillworks.storage.folders import SaveMode, read_folder, write_folder
from tillworks.storage.paths import join_path
from tillworks.storage.workspace import new_work_path

QUARANTINE_FOLDER = "quarantine"


def bulk_load_exports(
    spark: SparkSession, source: str, target: str | Database | None = None
) -> DataFrame:
    """Append each export folder to the table of the same name, and return control totals.

    `target` is a database or a folder of Parquet tables. Every line becomes a row, with null for
    unparseable fields. The totals are computed from the target tables after the load.
    """
    target = target or new_work_path(spark, "tables")

    def load_table(table: str) -> DataFrame:
        df = parse_lines(read_export(spark, source, table), EXPORT_SCHEMAS[table])
        if isinstance(target, Database):
            target.write(df, table, "append")
            return compute_control_totals(target.read(table), table)
        write_folder(df, join_path(target, table), mode="append")
        return compute_control_totals(
            read_folder(spark, join_path(target, table), schema=df.schema), table
        )

    loads = [partial(load_table, table) for table in list_export_tables(spark, source)]
    # Load database tables sequentially to stay within the connection limit.
    is_sequential = isinstance(target, Database)
    totals = (
        [load() for load in loads] if is_sequential else run_concurrently(spark, loads)
    )
    return reduce(DataFrame.unionByName, totals)


def compute_control_totals(df: DataFrame, table: str) -> DataFrame:
    """Compute the row count, non-null count and total of each column in a single pass.

    The total is the sum of values for numbers, the sum of lengths for strings, and null for
    timestamps.
    """
    column_stats = [
        struct(
            lit(table),
            lit(field.name),
            count("*"),
            count(field.name),
            _control_total_expr(field),
        )
        for field in EXPORT_SCHEMAS[table]
    ]
    totals = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return totals.toDF("table_name", "column_name", "row_num", "filled_num", "total")


def export_line_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Write valid export lines to typed tables, and return the rejected lines with reasons.

    One Parquet table per export folder and a `quarantine` table are written under `target`. Every
    line ends up in exactly one of them.
    """
    root = target or new_work_path(spark, "validated")
    tables, rejects = {}, []
    for table in list_export_tables(spark, source):
        schema = EXPORT_SCHEMAS[table]
        lines = validate_lines(read_export(spark, source, table), schema)
        tables[table] = lines.filter("reason IS NULL").select(*schema.names)
        invalid_lines = lines.filter("reason IS NOT NULL")
        rejects.append(
            invalid_lines.select(
                lit(table).alias("folder"), "file_name", "value", "reason"
            )
        )
    tables[QUARANTINE_FOLDER] = reduce(DataFrame.unionByName, rejects)
    writes = [
        partial(write_folder, tables[name], join_path(root, name), mode=mode)
        for name in tables
    ]
    run_concurrently(spark, writes)
    return read_folder(
        spark,
        join_path(root, QUARANTINE_FOLDER),
        schema=tables[QUARANTINE_FOLDER].schema,
    )


def _control_total_expr(field: StructField) -> Column:
    if field.dataType == DATETIME:
        return lit(None).cast("decimal(38,2)")
    column = col(field.name)
    value = length(column) if field.dataType == TEXT else column.cast(TOTAL)
    return zeroifnull(F.sum(value)).cast("decimal(38,2)")
