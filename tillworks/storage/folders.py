"""Readers and writers for folders of text, CSV, JSON, Parquet or ORC files."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillworks.errors import TargetExistsError
from tillworks.storage.paths import is_read_from
from tillworks.storage.workspace import new_work_path

log = logging.getLogger(__name__)

SaveMode = Literal["error", "overwrite", "append"]

# Override the session config: write one file per partition and overwrite the entire folder.
WRITE_OPTIONS = {"maxRecordsPerFile": "0", "partitionOverwriteMode": "static"}
# Options that let text round-trip unchanged. Spark's CSV defaults trim fields, treat backslashes
# as escapes, and drop an unquoted U+FEFF at the start of a file. Its JSON default drops all-null
# columns.
FORMAT_OPTIONS = {
    "text": {},
    "csv": {
        "quoteAll": "true",
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
    "orc": {},
}

BYTE_ORDER_MARK = "\ufeff"
WRITERS_PER_VALUE = 8


def write_folder(
    rows: DataFrame,
    folder: str,
    file_format: str = "parquet",
    mode: SaveMode = "error",
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Write one file per partition of `rows`.

    If the folder exists, mode "overwrite" replaces it, "append" adds files to it, and "error"
    leaves it intact and raises TargetExistsError.
    """
    if mode == "overwrite" and is_read_from(rows, folder):
        raise ValueError(
            f"overwriting {folder} would destroy the input that lies in it"
        )
    if file_format == "text":
        rows = _preserve_leading_bom(rows)
    writer = rows.write.format(file_format).mode(mode).partitionBy(*partition_by)
    with refusing_existing(folder):
        writer.options(**WRITE_OPTIONS | FORMAT_OPTIONS[file_format] | options).save(
            folder
        )
    log.info("wrote %s to %s", file_format, folder)


@contextmanager
def refusing_existing(folder: str) -> Iterator[None]:
    """Translate Spark's PATH_ALREADY_EXISTS error into TargetExistsError."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            raise TargetExistsError(f"folder {folder} already exists") from error
        raise


def repartition_for_write(rows: DataFrame, column: str, id_column: str) -> DataFrame:
    """Rebalance rows so a write partitioned by `column` produces few, evenly sized files.

    Rows are salted with a hash of `id_column` to spread each partition value across several tasks.
    Adaptive query execution then splits skewed partitions and coalesces small ones.
    """
    salt = pmod(xxhash64(id_column), lit(WRITERS_PER_VALUE))
    return (
        rows.withColumn("_writer", salt)
        .hint("rebalance", column, "_writer")
        .drop("_writer")
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a folder, inferring the schema from its files if none is given."""
    return spark.read.load(
        folder, file_format, schema, **FORMAT_OPTIONS[file_format] | options
    )


def publish(
    rows: DataFrame,
    target: str | None,
    file_format: str = "parquet",
    mode: SaveMode = "error",
    **options: str | bool,
) -> DataFrame:
    """Write rows to `target`, or to a new work folder, and read the output back.

    The read uses no explicit schema, so CSV returns string columns `_c0`, `_c1`, ... and JSON
    returns inferred types. Both return no columns if the output is empty.
    """
    spark = rows.sparkSession
    folder = target or new_work_path(spark, file_format)
    write_folder(rows, folder, file_format, mode, **options)
    return read_folder(spark, folder, file_format)


def _preserve_leading_bom(lines: DataFrame) -> DataFrame:
    """Duplicate a leading BOM in each file's first row, since readers strip the first one."""
    column = lines.columns[0]
    # The low 33 bits of this ID are the row index within the partition, and thus within the file.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    has_leading_bom = is_first_row & col(column).startswith(BYTE_ORDER_MARK)
    escaped = concat(lit(BYTE_ORDER_MARK), column)
    return lines.withColumn(
        column, when(has_leading_bom, escaped).otherwise(col(column))
    )
