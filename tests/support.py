"""Helpers for building small test datasets and comparing job results with reference SQL."""

import inspect
import os
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.schemas import (
    DATABASE_SCHEMAS,
    DOCUMENT_SCHEMA,
    FOLDER_LINE_SCHEMA,
    LINE_SCHEMA,
    STUDENT_SCHEMA,
)
from tillworks.session import settings

ARCHIVE_TABLES = {
    "catalog_files": FOLDER_LINE_SCHEMA,
    "order_files": LINE_SCHEMA,
    "order_item_files": LINE_SCHEMA,
    "user_logs": LINE_SCHEMA,
    "students": STUDENT_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
    **{f"db_{table}": schema for table, schema in DATABASE_SCHEMAS.items()},
}
SQL_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sample_archive(scale_factor: str) -> str:
    """Return the sample archive path for a scale factor: sf0.001, sf0.01 or sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query with AQE disabled and return the total shuffle records written."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.metrics().contains("shuffleRecordsWritten"):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def write_archive(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write an archive and return its path. Omitted tables are empty; short rows are padded with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in ARCHIVE_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the archive table's schema."""
    schema = to_arrow_schema(ARCHIVE_TABLES[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_text(folder: Path, files: dict[str, Iterable[str]]) -> str:
    """Write text files and a `_SUCCESS` marker to mimic an export, and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    (folder / "_SUCCESS").touch()
    return str(folder)


def unpack_archive(archive: str, root: Path) -> None:
    """Extract an archive's raw lines to text files under `root/exports/<folder>` and `root/logs`."""
    export_dirs = {
        "order_files": "exports/orders",
        "order_item_files": "exports/order_items",
    }
    files_by_dir = {}
    for table in ("catalog_files", "order_files", "order_item_files", "user_logs"):
        for row in pq.read_table(f"{archive}/{table}.parquet").to_pylist():
            subdir = (
                f"exports/{row['folder']}"
                if "folder" in row
                else export_dirs.get(table, "logs")
            )
            files_by_dir.setdefault(subdir, {}).setdefault(row["file_name"], []).append(
                row["value"]
            )
    for subdir, files in files_by_dir.items():
        write_text(root / subdir, files)


def list_data_files(folder: Path | str) -> list[Path]:
    """Recursively list the Spark `part-*` files in a directory, sorted by path."""
    return sorted(file for file in Path(folder).rglob("part-*") if file.is_file())


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison, formatting floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.10g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def to_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def sql_file(job: Callable) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(sql: str, archive: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query an archive with DuckDB and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_TABLES:
            path = Path(archive) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (c[0], SQL_TYPE_NAMES.get(c[1].lower(), c[1].lower())) for c in schema
        ]
        return dtypes, connection.execute(sql).fetchall()


def query(archive: str, sql: str) -> list[tuple]:
    """Query an archive with DuckDB and return only the rows."""
    return run_sql(sql, archive)[1]


def assert_matches_sql(result_df: DataFrame, job: Callable, archive: str) -> None:
    """Assert that the result's column names, types and rows match the job's reference SQL."""
    expected_dtypes, expected_rows = run_sql(
        sql_file(job).read_text(encoding="utf-8"), archive
    )
    assert result_df.dtypes == expected_dtypes
    actual = to_multiset(result_df)
    expected = to_multiset(expected_rows)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}, missing: {missing}"
