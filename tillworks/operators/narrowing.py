"""Prefilter a large table to the rows that may match a batch, without shuffling the table."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

from tillworks.operators.joins import key_hash_sql, lookup_join
from tillworks.sizing import fits_broadcast

# Size limits for the broadcast Bloom filter, which has one 64-bit block per row. At ten million
# keys, the false positive rate is about 1%.
MIN_BLOCKS = 2**16
MAX_BLOCKS = 2**21
BITS_PER_KEY = 3
MAX_RANGES = 32
# Ids are first grouped into log-scale buckets, with this many per power of two.
BUCKETS_PER_DOUBLING = 64


def apply_bloom_filter(rows: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return all rows whose keys are in the batch, plus a few false positives.

    Uses a blocked Bloom filter of bounded size, so a huge batch only adds false positives.
    """
    return _filter_by_key_blocks(rows, batch, keys, "left_semi")


def sparse_lookup_join(
    rows: DataFrame, lookup_table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run `lookup_join` against a stored table that few rows match, shuffling only likely matches.

    Left and anti joins scan `rows` twice, unless the lookup table can be broadcast.
    """
    if fits_broadcast(lookup_table):
        return lookup_join(rows, lookup_table, key, how)
    joined = lookup_join(
        apply_bloom_filter(rows, lookup_table, key), lookup_table, key, how, origin=rows
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        _filter_by_key_blocks(rows, lookup_table, [key], "left_anti"),
        allowMissingColumns=True,
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate covering the batch's integer ids in a few ranges, for Parquet data skipping.

    The ranges exclude the widest gaps between ids.
    """
    bucket = expr(f"floor(asinh({key}) / ln(2) * {BUCKETS_PER_DOUBLING})")
    bounds = batch.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key))
    bounds = sorted(row[1:] for row in bounds.collect())
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted({0, *widest_gaps[: MAX_RANGES - 1], len(bounds)})
    ranges = (
        col(key).between(bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(splits)
    )
    return reduce(Column.__or__, ranges, lit(False))


def _filter_by_key_blocks(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hash_sql = key_hash_sql(rows, keys)
    num_blocks = min(max(batch.count(), MIN_BLOCKS), MAX_BLOCKS)
    block_id = expr(f"pmod({hash_sql}, {num_blocks})")
    shifts = (
        f"int(shiftright({hash_sql}, {58 - 6 * i}) & 63)" for i in range(BITS_PER_KEY)
    )
    key_mask = expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))
    blocks = batch.groupBy(block_id.alias("_block")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (block_id == col("_block")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(broadcast(blocks), might_contain, how)
