"""Helpers for creating DataFrames from in-memory collections."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, is_dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def table_from_list(
    spark: SparkSession, items: Iterable[Any], schema: StructType | None = None
) -> DataFrame:
    """Create a DataFrame from scalars, tuples or records (dataclasses, named tuples, Rows, dicts).

    Without a schema, types are inferred and columns are named `value` for scalars, `_1`, `_2`, ...
    for tuples, and by field name for records. With a schema, records are matched by name, and
    scalars and tuples by position.
    """
    records = [_as_record(item, schema) for item in items]
    if not records:
        if schema is None:
            raise ValueError("an empty list needs a declared schema")
        return empty_table(spark, schema)
    names = (
        schema.names
        if schema
        else dict.fromkeys(name for record in records for name in record)
    )
    # Passing an Arrow table produces a relation of known size that needs no Python worker.
    columns = {name: [record.get(name) for record in records] for name in names}
    return spark.createDataFrame(pa.table(columns), schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def _as_record(item: Any, schema: StructType | None) -> Mapping[str, Any]:
    if isinstance(item, Mapping):
        return item
    if is_dataclass(item):
        return asdict(item)
    if isinstance(item, Row) and hasattr(item, "__fields__"):
        return item.asDict()
    if hasattr(item, "_asdict"):
        return item._asdict()
    values = item if isinstance(item, tuple) else (item,)
    if schema:
        return dict(zip(schema.names, values, strict=True))
    if isinstance(item, tuple):
        return {f"_{position}": value for position, value in enumerate(values, start=1)}
    return {"value": item}
