"""SQL predicates that partition a database table for parallel JDBC reads."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from string import digits
from typing import NamedTuple

HISTOGRAM_BUCKETS = 256

Key = int | float | Decimal | date | str


class KeyRange(NamedTuple):
    """The minimum key, maximum key and row count of a key range."""

    low: Key
    high: Key
    rows: int


def equal_id_ranges(column: str, low: int, high: int, num_partitions: int) -> list[str]:
    """Build predicates that split `[low, high]` into equal-width ranges, excluding other IDs."""
    if num_partitions < 1 or low > high:
        raise ValueError(
            "need at least one slice, and a lowest id no greater than the highest"
        )
    boundaries = [
        low + (high - low + 1) * i // num_partitions for i in range(num_partitions + 1)
    ]
    return [
        f"{column} BETWEEN {start} AND {end - 1}" for start, end in pairwise(boundaries)
    ]


def balanced_id_ranges(
    column: str,
    full_range: KeyRange,
    num_partitions: int,
    fetch_histogram: Callable[[KeyRange, int], Sequence[KeyRange]],
) -> list[str]:
    """Build ID range predicates with similar row counts that cover every row exactly once.

    IDs are unevenly distributed, so equal-width ranges would put nearly all rows in one or two
    partitions. Dense ranges are split recursively with `fetch_histogram(key_range, bucket_width)`
    until each is well below the target partition size. The first and last ranges are open-ended.
    """
    target_rows = full_range.rows / num_partitions

    def split_range(stats: KeyRange) -> Iterator[tuple[str, int]]:
        should_split = stats.rows > max(target_rows / 2, 1) and stats.low < stats.high
        buckets = (
            fetch_histogram(stats, (stats.high - stats.low) // HISTOGRAM_BUCKETS + 1)
            if should_split
            else []
        )
        if len(buckets) > 1:
            for bucket in sorted(buckets):
                yield from split_range(bucket)
        else:
            yield str(stats.high), stats.rows

    return _merge_ranges(column, split_range(full_range), target_rows)


def balanced_key_ranges(
    column: str, num_partitions: int, fetch_stats: Callable[[str], KeyRange]
) -> list[str]:
    """Build balanced range predicates for date, timestamp, fractional or string keys.

    Like `balanced_id_ranges`, but dense ranges are bisected. `fetch_stats(predicate)` queries the
    database, so string ranges follow its collation.
    """
    full_range = fetch_stats("1 = 1")
    target_rows = full_range.rows / num_partitions

    def split_range(
        lower: str | None, upper: str | None, stats: KeyRange
    ) -> Iterator[tuple[str, int]]:
        midpoint = (
            _midpoint_literal(stats.low, stats.high)
            if stats.rows > max(target_rows / 4, 1)
            else None
        )
        halves = [(lower, midpoint), (midpoint, upper)] if midpoint else []
        subranges = [
            fetch_stats(_range_predicate(column, *bounds)) for bounds in halves
        ]
        if subranges and all(subrange.rows for subrange in subranges):
            for bounds, subrange in zip(halves, subranges):
                yield from split_range(*bounds, subrange)
        else:
            yield upper, stats.rows

    return _merge_ranges(column, split_range(None, None, full_range), target_rows)


def last_digit_predicates(column: str, num_partitions: int) -> list[str]:
    """Build predicates that partition unsortable text by last digit, covering every row once."""
    groups = [
        digits[i::num_partitions] for i in range(1, min(num_partitions, len(digits)))
    ]
    predicates = [
        " OR ".join(f"{column} LIKE '%{digit}'" for digit in group) for group in groups
    ]
    catch_all = (
        f"{column} IS NULL OR NOT ({' OR '.join(predicates)})"
        if predicates
        else "1 = 1"
    )
    return [catch_all, *predicates]


def _merge_ranges(
    column: str, ranges: Iterable[tuple[str, int]], target_rows: float
) -> list[str]:
    """Merge ascending `(upper_bound, row_count)` ranges into partition predicates."""
    splits, cumulative_rows = [], 0
    for (upper_bound, row_count), _ in pairwise(ranges):
        cumulative_rows += row_count
        if cumulative_rows >= target_rows * (len(splits) + 1):
            splits.append(upper_bound)
    first, *rest = (
        _range_predicate(column, *bounds) for bounds in pairwise([None, *splits, None])
    )
    return [f"{first} OR {column} IS NULL", *rest]


def _range_predicate(column: str, lower: str | None, upper: str | None) -> str:
    conditions = [
        f"{column} {op} {bound}" for op, bound in ((">", lower), ("<=", upper)) if bound
    ]
    return " AND ".join(conditions) or "1 = 1"


def _midpoint_literal(low: Key, high: Key) -> str | None:
    """Return a portable SQL literal for a split point in `[low, high)`, or None if unavailable."""
    if low == high:
        return None
    if isinstance(low, str):
        prefix = os.path.commonprefix([low, high])
        low_code, high_code = (
            ord(text[len(prefix) :][:1] or " ") for text in (low, high)
        )
        midpoint = prefix + chr((low_code + high_code + 1) // 2)
        midpoint = low if midpoint == high else midpoint
        is_safe_literal = midpoint.isprintable() and not set(midpoint) & set("\\'")
        return f"'{midpoint}'" if is_safe_literal else None
    midpoint = low + (high - low) / 2
    if isinstance(low, date):
        return f"{{{'ts' if isinstance(low, datetime) else 'd'} '{midpoint}'}}"
    return str(midpoint) if math.isfinite(midpoint) else None
