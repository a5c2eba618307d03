"""Join a large table to a lookup table, salting hot keys to handle data skew."""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tillworks.sizing import fits_broadcast, get_shuffle_partitions

log = logging.getLogger(__name__)

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
SALT_COLUMN = "_salt"
UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")
SAMPLE_FRACTION = 0.01
# A key is hot if it has at least HOT_KEY_ROWS rows and fills at least 1 / HOT_KEYS_PER_PARTITION
# of an average partition.
HOT_KEY_ROWS = 2_000
HOT_KEYS_PER_PARTITION = 4
# Split hot keys into buckets small enough for hash partitioning to distribute them evenly.
SALT_BUCKETS_PER_PARTITION = 64


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key (inner, left, semi or anti).

    Uses a plain join if `lookup_table`, or `rows` in an inner join, is within the session's
    broadcast threshold. Otherwise both sides are shuffled and the hot keys of `rows` are salted.
    If `rows` is expensive to compute, pass the stored table its keys come from as `origin` to
    detect hot keys there instead.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_table) or (how == "inner" and fits_broadcast(rows)):
        return rows.join(lookup_table, keys, how)
    hot_keys = HotKeys.find(rows if origin is None else origin, keys)
    return (
        hot_keys.spread(rows)
        .join(hot_keys.replicate(lookup_table), hot_keys.join_keys, how)
        .drop(SALT_COLUMN)
    )


def key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys, cast to their types in `rows` to match across tables."""
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"


@dataclass(frozen=True)
class HotKeys:
    """A salting plan for skewed join keys, including null, that would overload a task.

    Hot keys are detected in a sample, which only affects partitioning: every row is still joined.
    `pieces` is a SQL expression for a key's number of salt buckets, or None if no key is hot.
    """

    keys: tuple[str, ...]
    pieces: str | None

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        derive_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> "HotKeys":
        """Detect hot keys in one pass. `derive_keys` computes expensive keys on the sample only."""
        num_partitions = get_shuffle_partitions(rows)
        max_hot_keys = HOT_KEYS_PER_PARTITION * num_partitions
        sample = derive_keys(rows.sample(SAMPLE_FRACTION, seed=0))
        hash_sql = key_hash_sql(sample, keys)
        counts = sample.groupBy(expr(hash_sql).alias("digest")).count()
        hot_keys = (
            counts.withColumn(
                "share", col("count") / counts.agg(F.sum("count")).scalar()
            )
            .filter(
                f"share >= 1 / {max_hot_keys} AND count >= {HOT_KEY_ROWS * SAMPLE_FRACTION}"
            )
            .orderBy(desc("share"))
            .take(max_hot_keys)
        )
        if not hot_keys:
            return cls(tuple(keys), None)
        log.info("spreading %d hot values of %s", len(hot_keys), ", ".join(keys))
        tiers = defaultdict(list)
        for key in hot_keys:
            num_buckets = key.share * num_partitions * SALT_BUCKETS_PER_PARTITION
            tiers[2 ** math.ceil(math.log2(num_buckets))].append(f"{key.digest}L")
        cases = [
            f"WHEN {hash_sql} IN ({', '.join(tiers[n])}) THEN {n}"
            for n in sorted(tiers)
        ]
        return cls(tuple(keys), f"CASE {' '.join(cases)} ELSE 1 END")

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt column if any key is hot."""
        return [*self.keys, SALT_COLUMN] if self.pieces else list(self.keys)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt rows with hot keys by hashing their content and input partition id.

        Unlike a random number or row position, both are stable across task retries, so no row is
        duplicated or lost. Only identical rows from the same partition always share a salt.
        """
        hashable_columns = (
            name for name, dtype in rows.dtypes if not UNHASHABLE_TYPE.search(dtype)
        )
        columns_sql = ", ".join(f"`{name}`" for name in hashable_columns)
        return self._salted(
            rows, f"pmod(hash({columns_sql}, spark_partition_id()), {self.pieces})"
        )

    def replicate(self, lookup_table: DataFrame) -> DataFrame:
        """Replicate lookup rows with hot keys once per salt value."""
        return self._salted(lookup_table, f"explode(sequence(0, {self.pieces} - 1))")

    def _salted(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        return rows.withColumn(SALT_COLUMN, expr(salt_sql)) if self.pieces else rows
