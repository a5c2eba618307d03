"""Readers for the shop's database tables, over JDBC or from an archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField

from tillworks.schemas import DATABASE_SCHEMAS, short_name
from tillworks.sources.archive import read_archived
from tillworks.sources.database import Database
from tillworks.storage.workspace import materialize

TableSource = str | Database


def archived_name(table: str) -> str:
    """Return the archive table name for a database table."""
    return f"db_{table}"


def read_table(
    spark: SparkSession,
    source: TableSource,
    table: str,
    *columns: str,
    where: Column | None = None,
) -> DataFrame:
    """Read the given columns of a table, using their short names and declared types.

    `where` is a filter on those columns. Database reads fetch only the requested rows and columns
    and materialize them in the work folder, so a plan that uses the table twice sees consistent
    data and executor loss does not trigger another database read.
    """
    schema = DATABASE_SCHEMAS[table]
    if isinstance(source, Database):
        df = select_table_columns(
            source.read(table, key=schema.names[0]), table, *columns
        )
        source_columns = [name for name in schema.names if short_name(name) in columns]
        if where is not None and source.can_compare(table, *source_columns):
            df = df.filter(where)
        df = materialize(df, table)
    else:
        df = read_archived(spark, source, archived_name(table), schema)
        df = select_table_columns(df, table, *columns)
    # Reapply the filter in Spark, since database comparisons may ignore case and trailing spaces.
    return df if where is None else df.filter(where)


def select_table_columns(rows: DataFrame, table: str, *columns: str) -> DataFrame:
    """Select a table's source columns, aliased to their short names.

    Columns are cast only on a type mismatch, since a cast can prevent predicate pushdown.
    """
    fields = {short_name(field.name): field for field in DATABASE_SCHEMAS[table]}
    dtypes = {name.lower(): dtype for name, dtype in rows.dtypes}

    def cast_if_needed(field: StructField) -> str:
        dtype = field.dataType.simpleString()
        return (
            field.name
            if dtypes.get(field.name) == dtype
            else f"CAST({field.name} AS {dtype})"
        )

    return rows.selectExpr(
        *(f"{cast_if_needed(fields[column])} AS {column}" for column in columns)
    )
