"""Dump database tables as pipe-delimited text that a bulk loader can restore losslessly."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, rpad, when
from pyspark.sql.types import AtomicType, BinaryType, StructField

from tillworks.errors import TargetExistsError
from tillworks.functions.fields import DATETIME_LENGTH, SEPARATOR, first_field
from tillworks.schemas import DATABASE_SCHEMAS, DATETIME, TEXT
from tillworks.sources.archive import read_archived
from tillworks.sources.database import Database
from tillworks.sources.tables import TableSource, archived_name
from tillworks.storage.folders import publish
from tillworks.storage.paths import join_path, exists
from tillworks.storage.workspace import new_work_path

NULL = r"\N"
# Character -> escape sequence. The backslash must come first to avoid double escaping.
ESCAPES = {"\\": r"\\", SEPARATOR: r"\|", "\n": r"\n", "\r": r"\r"}
TABLE_SPEC_PATTERN = re.compile(
    r"([\w.]+)(?::(\w+)(?::([1-9]\d*)(?::(-?\d+):(-?\d+))?)?)?"
)


@dataclass(frozen=True)
class Selection:
    """A table to read, with optional partition column, partition count and inclusive id bounds."""

    table: str
    key: str | None = None
    slices: int | None = None
    bounds: tuple[int, int] | None = None

    @classmethod
    def parse(cls, spec: str) -> "Selection":
        """Parse a `table[:key[:slices[:low:high]]]` spec."""
        if not (match := TABLE_SPEC_PATTERN.fullmatch(spec)):
            raise ValueError(f"{spec!r} is not table[:key[:slices[:low:high]]]")
        table, key, num_partitions, low, high = match.groups()
        return cls(
            table,
            key,
            num_partitions and int(num_partitions),
            low and (int(low), int(high)),
        )

    def read(self, spark: SparkSession, source: TableSource) -> DataFrame:
        """Read the selected rows. Archive reads follow the file layout and ignore `slices`."""
        if isinstance(source, Database):
            num_partitions = self.slices or source.connections
            if self.bounds:
                return source.read_id_range(
                    self.table, self.key, *self.bounds, num_partitions
                )
            return replace(source, connections=num_partitions).read(
                self.table, self.key
            )
        if self.table not in DATABASE_SCHEMAS:
            raise ValueError(
                f"an archive has only the tables {', '.join(DATABASE_SCHEMAS)}"
            )
        df = read_archived(
            spark, source, archived_name(self.table), DATABASE_SCHEMAS[self.table]
        )
        return df.filter(col(self.key).between(*self.bounds)) if self.bounds else df


def database_to_export_folders(
    spark: SparkSession,
    source: TableSource,
    target: str | None = None,
    tables: Sequence[str] = tuple(DATABASE_SCHEMAS),
) -> DataFrame:
    r"""Dump each table as text to a new folder `<target>/<table>`, and return the lines.

    Tables are specified as `table[:key[:slices[:low:high]]]`. Null is written as \N, and
    backslashes, pipes and line breaks in strings are escaped so that every row is one line.
    Nothing is written if any of the folders already exists.
    """
    root = target or new_work_path(spark, "dump")
    selections = list(map(Selection.parse, tables))
    for folder in (join_path(root, selection.table) for selection in selections):
        if exists(spark, folder):
            raise TargetExistsError(f"folder {folder} already exists")

    def dump_table(selection: Selection) -> DataFrame:
        df = selection.read(spark, source)
        lines = df.select(
            concat_ws(SEPARATOR, *map(_serialize_field, df.schema)).alias("value")
        )
        return publish(lines, join_path(root, selection.table), "text").select(
            lit(selection.table).alias("table_name"),
            first_field("value").try_cast("long").alias("record_id"),
            "value",
        )

    return reduce(DataFrame.union, map(dump_table, selections))


def _serialize_field(column: StructField) -> Column:
    if column.dataType == BinaryType() or not isinstance(column.dataType, AtomicType):
        raise ValueError(
            f"{column.simpleString()} cannot be written as text without loss"
        )
    text = col(f"`{column.name}`").cast("string")
    if column.dataType == TEXT:
        for character, escaped in ESCAPES.items():
            text = F.replace(text, lit(character), lit(escaped))
    elif column.dataType == DATETIME:
        padded_timestamp = rpad(text, DATETIME_LENGTH + len(".ffffff"), "0")
        text = when(text.contains("."), padded_timestamp).otherwise(text)
    return coalesce(text, lit(NULL))
