"""Versioned Parquet tables with atomic updates."""

import re
from bisect import insort
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from tillworks.operators.narrowing import build_key_range_filter, apply_bloom_filter
from tillworks.sizing import estimate_size_in_bytes
from tillworks.sources.memory import empty_table
from tillworks.storage.paths import join_path, exists, list_subfolders

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
KEY_COLUMN_METADATA = {"tillworks.key": True}
VERSION_FOLDER_PATTERN = re.compile(
    r"[0-9]+-[0-9]+-(full|changes|since(?P<since>[0-9]+))"
)


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as Parquet folders named `<version>-<attempt>-<full|changes|sinceN>`.

    Each write creates a new folder, which is committed once Spark writes `_SUCCESS`, so an
    interrupted run leaves the table unchanged. Rewriting a version supersedes the previous attempt,
    making batch replays idempotent. Nothing is overwritten or deleted. Only one job may write at a
    time, and an instance sees only the versions present at its first use, plus its own writes.

    `key` lists the non-null columns to upsert on; without a key, rows are appended. Folders are
    compacted, at least `min_merge` at a time, when the combined size of the newer ones reaches that
    of the oldest in the group. This keeps the folder count and write amplification low, and small
    changes never rewrite a large base. Rows are sorted by the first column within each partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    min_merge: int = 4
    _sizes: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table, loading its schema and key from the Parquet metadata."""
        folders = cls(spark, path, StructType()).live_folders()
        if not folders:
            raise FileNotFoundError(f"{path} holds no complete version of a table")
        schema = spark.read.parquet(join_path(path, folders[-1])).schema
        return cls(
            spark,
            path,
            schema,
            tuple(f.name for f in schema if f.metadata == KEY_COLUMN_METADATA),
        )

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        folders = self.live_folders()
        return _parse_version(folders[-1]) if folders else -1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        return self._combine(self.live_folders(before), self._scan)

    def read_for(
        self, batch_df: DataFrame, *columns: str, before: int | None = None
    ) -> DataFrame:
        """Read rows matching a materialized batch on `columns`, allowing a few false positives.

        `columns` must start with the table's first column, an integer, and be a subset of the key
        if there is one. Only row groups covering the batch's IDs are read, and non-matching rows
        are filtered out without a shuffle.
        """
        folders = self.live_folders(before)
        if not folders:
            return self._scan()
        range_filter = build_key_range_filter(batch_df, columns[0])

        def scan_filtered(*names: str) -> DataFrame:
            return apply_bloom_filter(
                self._scan(*names).filter(range_filter), batch_df, *columns
            )

        return self._combine(folders, scan_filtered)

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as a full snapshot and return the stored rows."""
        return self._write(df, version, "full")

    def add(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert or append rows and return them as stored. Expects at most one row per key."""
        written_df = self._write(df, version, "changes")
        live_folders = self.live_folders(before=version + 1)
        if folders := self._due_for_merging(live_folders):
            merged_df = self._combine(folders, self._scan).repartitionByRange(
                self.schema.names[0]
            )
            kind = (
                "full"
                if folders == live_folders
                else f"since{_parse_start_version(folders[0])}"
            )
            self._write(merged_df, version, kind)
        return written_df

    def add_unseen(self, batch_df: DataFrame, version: int, *columns: str) -> DataFrame:
        """Add and return the rows of a materialized batch with no earlier match on `columns`."""
        existing_df = self.read_for(batch_df, *columns, before=version)
        return self.add(batch_df.join(existing_df, list(columns), "left_anti"), version)

    def live_folders(self, before: int | None = None) -> list[str]:
        """Return the committed folders that make up the snapshot, oldest first."""
        folders = []
        for folder in reversed(self._folders):
            is_in_range = before is None or _parse_version(folder) < before
            if is_in_range and exists(
                self.spark, join_path(self.path, folder, "_SUCCESS")
            ):
                folders.insert(0, folder)
                before = _parse_start_version(folder)
                if folder.endswith("full"):
                    break
        return folders

    def obsolete_paths(self) -> list[str]:
        """Return the paths no longer needed to read the table or replay its latest version."""
        latest_version = self.last_version()
        retained = {*self.live_folders(), *self.live_folders(before=latest_version)}
        candidates = (
            folder
            for folder in self._folders
            if _parse_version(folder) < latest_version
        )
        return [
            join_path(self.path, folder)
            for folder in candidates
            if folder not in retained
        ]

    def _due_for_merging(self, folders: list[str]) -> list[str]:
        for start in range(len(folders) - self.min_merge + 1):
            if self._size(folders[start]) <= sum(map(self._size, folders[start + 1 :])):
                return folders[start:]
        return []

    def _size(self, folder: str) -> int:
        if folder not in self._sizes:
            self._sizes[folder] = estimate_size_in_bytes(self._scan(folder))
        return self._sizes[folder]

    @cached_property
    def _folders(self) -> list[str]:
        """All version folders, committed or not. Cached because streaming jobs create many."""
        names = (
            list_subfolders(self.spark, self.path)
            if exists(self.spark, self.path)
            else []
        )
        return list(filter(VERSION_FOLDER_PATTERN.fullmatch, names))

    def _scan(self, *folders: str) -> DataFrame:
        paths = [join_path(self.path, folder) for folder in folders]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _combine(self, folders: list[str], scan: Callable[..., DataFrame]) -> DataFrame:
        """Merge the folders' rows, keeping the latest row per key if the table has a key."""
        if not self.key or len(folders) < 2:
            return scan(*folders)
        base_df, *delta_dfs = map(scan, folders)
        changes_df = (
            delta_dfs[0] if len(delta_dfs) == 1 else self._newest_rows(delta_dfs)
        )
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti")
        return unchanged_df.unionByName(changes_df).select(*self.schema.names)

    def _newest_rows(self, dfs: list[DataFrame]) -> DataFrame:
        indexed_dfs = [
            df.withColumn("_age", lit(index)) for index, df in enumerate(dfs)
        ]
        latest_cols = [
            max_by(c, "_age").alias(c) for c in self.schema.names if c not in self.key
        ]
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*self.key)
            .agg(*latest_cols)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        previous_attempts = [
            name for name in self._folders if _parse_version(name) == version
        ]
        attempt = (
            int(previous_attempts[-1].split("-")[1]) + 1 if previous_attempts else 0
        )
        folder = f"{version:012d}-{attempt:06d}-{kind}"
        insort(self._folders, folder)
        df = df.to(self.schema.toNullable()).sortWithinPartitions(self.schema.names[0])
        for column in self.schema.names:
            df = df.withMetadata(
                column, KEY_COLUMN_METADATA if column in self.key else {}
            )
        df.write.option(SUCCESS_MARKER_SETTING, "true").parquet(
            join_path(self.path, folder)
        )
        return self._scan(folder)


def _parse_version(folder: str) -> int:
    return int(folder.split("-")[0])


def _parse_start_version(folder: str) -> int:
    """Return the earliest version whose changes are included in the folder."""
    return int(
        VERSION_FOLDER_PATTERN.fullmatch(folder)["since"] or _parse_version(folder)
    )
