"""Partitioned JDBC reads and exactly-once JDBC writes."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import get_args

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillworks.errors import SettingsError, TargetExistsError
from tillworks.sources.slices import (
    KeyRange,
    balanced_id_ranges,
    balanced_key_ranges,
    last_digit_predicates,
    equal_id_ranges,
)
from tillworks.storage.folders import SaveMode
from tillworks.storage.workspace import scratch_tables

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.tillworks.db."
ENVIRONMENT_PREFIX = "TILLWORKS_DB_"
# The shop's timestamps are wall-clock times and must not shift with the session time zone.
DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
# Without these, the MySQL driver ignores fetchsize and batchsize: it buffers an entire partition
# and inserts one row at a time.
MYSQL_OPTIONS = {"useCursorFetch": "true", "rewriteBatchedStatements": "true"}
DEFAULT_CONNECTIONS = 8
WRITE_ATTEMPTS = 3
ORDERED_TYPES = (DateType, NumericType, StringType, TimestampNTZType)


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, options (user, password, ...) and a connection limit."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build a client from `spark.tillworks.db.*`, falling back to `TILLWORKS_DB_*` env vars.

        `url` is required and `connections` is optional. All other keys are passed as JDBC options.
        """
        env_vars = {name.lower(): value for name, value in os.environ.items()}
        settings = {
            **_extract_prefixed_settings(ENVIRONMENT_PREFIX.lower(), env_vars),
            **_extract_prefixed_settings(SETTING_PREFIX, spark.conf.getAll),
        }
        if "url" not in settings:
            raise SettingsError(f"set {SETTING_PREFIX}url or {ENVIRONMENT_PREFIX}URL")
        url = settings.pop("url")
        connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
        return cls(spark, url, settings, connections)

    def read(self, table: str, key: str | None = None) -> DataFrame:
        """Read a full table using the database's schema.

        The read is range-partitioned on `key`, which defaults to the first column and must be a
        numeric, date, timestamp or string column.
        """
        table_df = self._scan(table)
        key_field = _find_column(table_df, key) if key else table_df.schema[0]
        return self._scan(table, self._slices(table, key_field))

    def read_id_range(
        self, table: str, key: str, low: int, high: int, num_partitions: int
    ) -> DataFrame:
        """Read rows where `low <= key <= high`. Partition n fetches only the nth subrange."""
        column = self._quote(_find_column(self._scan(table), key).name)
        return self._scan(table, equal_id_ranges(column, low, high, num_partitions))

    def write(self, df: DataFrame, table: str, mode: SaveMode = "error") -> None:
        """Write a DataFrame to a table, creating it if needed. See `write_folder` for `mode`.

        A task that loses its executor just after committing is retried and inserts duplicates.
        Tasks therefore write to a staging table, which is copied to the target in a single
        transaction only if its row count matches. `df` is evaluated once.
        """
        if mode not in get_args(SaveMode):
            raise ValueError(f"mode must be one of {', '.join(get_args(SaveMode))}")
        if mode == "error" and self.has_table(table):
            raise TargetExistsError(f"table {table} already exists")
        with scratch_tables(self.spark) as materialize:
            self._stage_and_copy(materialize(df, "database-rows"), table, mode)

    def has_table(self, table: str) -> bool:
        """Return whether the table can be queried. Connection errors propagate."""
        return self._accepts(f"SELECT 1 FROM {table} WHERE 1 = 0")

    def can_compare(self, table: str, *columns: str) -> bool:
        """Return whether the database can compare these columns. Many cannot compare CLOBs."""
        table_df = self._scan(table)
        order_by = ", ".join(
            self._quote(_find_column(table_df, column).name) for column in columns
        )
        return self._accepts(
            f"SELECT {order_by} FROM {table} WHERE 1 = 0 ORDER BY {order_by}"
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements on the database in a single transaction."""
        with self._connection() as connection:
            for sql in statements:
                connection.createStatement().execute(sql)
            connection.commit()

    def _stage_and_copy(self, df: DataFrame, table: str, mode: SaveMode) -> None:
        expected_count = df.count()
        for _ in range(WRITE_ATTEMPTS):
            with self._staging_table(table) as staging_table:
                self._insert(df, staging_table, "error")
                count = self._query(f"SELECT COUNT(*) AS n FROM {staging_table}")[0][0]
                if count == expected_count:
                    self._insert(
                        df.limit(0), table, "error" if mode == "error" else "ignore"
                    )
                    self._copy(
                        staging_table, table, df.columns, replace=mode == "overwrite"
                    )
                    log.info("wrote %d rows to table %s", expected_count, table)
                    return
            log.warning(
                "staged %d rows for table %s instead of %d",
                count,
                table,
                expected_count,
            )
        raise RuntimeError(
            f"no attempt to stage {table} delivered exactly {expected_count} rows"
        )

    def _accepts(self, sql: str) -> bool:
        with self._connection() as connection:
            try:
                connection.createStatement().execute(sql)
            except Py4JJavaError:
                return False
        return True

    def _slices(self, table: str, key: StructField) -> list[str]:
        column = self._quote(key.name)
        dtype = key.dataType

        def fetch_stats(predicate: str) -> KeyRange:
            aggs = f"MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n"
            ((low, high, count),) = self._query(
                f"SELECT {aggs} FROM {table} WHERE {predicate}"
            )
            return KeyRange(low, high, int(count))

        if isinstance(dtype, IntegralType) or (
            isinstance(dtype, DecimalType) and dtype.scale == 0
        ):
            return self._balanced_slices(table, column)
        if not isinstance(dtype, ORDERED_TYPES):
            raise ValueError(
                f"{table} cannot be read in slices of {key.name}; name another key"
            )
        if self.can_compare(table, key.name):
            return balanced_key_ranges(column, self.connections, fetch_stats)
        log.warning(
            "%s of %s has no order, so every slice scans the table", key.name, table
        )
        return last_digit_predicates(column, self.connections)

    def _balanced_slices(self, table: str, column: str) -> list[str]:
        def fetch_ranges(source: str) -> list[KeyRange]:
            rows = self._query(
                f"SELECT MIN(id) AS lo, MAX(id) AS hi, COUNT(id) AS n FROM {source}"
            )
            return [KeyRange(*(int(value or 0) for value in row)) for row in rows]

        def fetch_histogram(key_range: KeyRange, bucket_width: int) -> list[KeyRange]:
            return fetch_ranges(
                f"(SELECT {column} AS id, FLOOR({column} / {bucket_width}) AS bucket FROM {table}"
                f" WHERE {column} BETWEEN {key_range.low} AND {key_range.high}) ids GROUP BY bucket"
            )

        (full_range,) = fetch_ranges(f"(SELECT {column} AS id FROM {table}) ids")
        return balanced_id_ranges(column, full_range, self.connections, fetch_histogram)

    def _copy(
        self, staging_table: str, table: str, columns: list[str], replace: bool
    ) -> None:
        target_df = self._scan(table)
        target_cols = ", ".join(
            self._quote(_find_column(target_df, name).name) for name in columns
        )
        source_cols = ", ".join(map(self._quote, columns))
        deletes = [f"DELETE FROM {table}"] if replace else []
        self.execute(
            *deletes,
            f"INSERT INTO {table} ({target_cols}) SELECT {source_cols} FROM {staging_table}",
        )

    def _query(self, sql: str) -> list[Row]:
        """Collect the result of a count or histogram query (a few hundred rows at most)."""
        return self._scan(f"({sql}) answer").collect()

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = self._properties()
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _insert(self, df: DataFrame, table: str, mode: str) -> None:
        properties = self._properties(numPartitions=str(self.connections))
        df.write.jdbc(self.url, table, mode, properties)

    def _properties(self, **overrides: str) -> dict[str, str]:
        driver_options = MYSQL_OPTIONS if self.url.startswith("jdbc:mysql:") else {}
        return {**DEFAULT_OPTIONS, **driver_options, **self.options, **overrides}

    def _quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    @contextmanager
    def _staging_table(self, table: str) -> Iterator[str]:
        staging_table = f"{table}_load_{uuid.uuid4().hex[:12]}"
        try:
            yield staging_table
        finally:
            if self.has_table(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a connection from Spark's JDBC factory, rolling back uncommitted work on exit."""
        jvm = self.spark._jvm
        properties = jvm.PythonUtils.toScalaMap(
            self._properties(url=self.url, dbtable="unused")
        )
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        connection_factory = self._dialect().createConnectionFactory(
            options_class(properties)
        )
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def _find_column(df: DataFrame, name: str) -> StructField:
    """Look up a column case-insensitively, since many databases case-fold unquoted identifiers."""
    for schema_field in df.schema:
        if schema_field.name.lower() == name.lower():
            return schema_field
    raise ValueError(f"no column {name} among {', '.join(df.columns)}")


def _extract_prefixed_settings(
    prefix: str, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name[len(prefix) :]: settings[name]
        for name in settings
        if name.startswith(prefix)
    }
