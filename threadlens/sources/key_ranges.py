"""Convert lookup keys into range predicates that enable page skipping in sorted Parquet files.

A batch typically looks up many recent keys and a few old ones. Ranges are therefore split at the widest gaps
between keys: the recent keys share one range, and each late-arriving key gets its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise, zip_longest
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

# Rows per Parquet page, the smallest unit a lookup can read.
PAGE_ROWS = 1000

MAX_RANGES = 2048

# Limit on the keys, or buckets of adjacent keys, collected to the driver.
_MAX_BUCKETS = 16_384

# A key may have many rows, so a few splits are always made. Further splits need a gap wider than a page of keys.
_UNCONDITIONAL_SPLITS = 15
_RANGES_PER_SCAN = 64

Range = tuple[object, object]


def covering_ranges(
    keys: DataFrame, max_ranges: int = MAX_RANGES, listed: int = _MAX_BUCKETS
) -> list[Range]:
    """Return sorted, disjoint, inclusive ranges that cover all values of a single-column DataFrame."""
    ranges = _merge_overlapping_ranges(
        _bucket_bounds(keys.toDF("key").dropna(), listed)
    )
    if not ranges:
        return []
    distance = _build_key_distance(
        [bound for key_range in ranges for bound in key_range]
    )
    gaps = {
        i: distance(left[1], right[0])
        for i, (left, right) in enumerate(pairwise(ranges), 1)
    }
    widest_gaps = enumerate(nlargest(max_ranges - 1, gaps, key=gaps.get))
    split_points = sorted(
        i
        for rank, i in widest_gaps
        if rank < _UNCONDITIONAL_SPLITS or gaps[i] > PAGE_ROWS
    )
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise([0, *split_points, len(ranges)])
    ]


def filter_by_ranges(df: DataFrame, key: str, ranges: Sequence[Range]) -> DataFrame:
    """Return rows whose key is in one of the disjoint `ranges`. Long range lists are split across several filters."""
    predicates = [col(key).between(low, high) for low, high in ranges] or [lit(False)]
    filters = (
        reduce(or_, predicates[i : i + _RANGES_PER_SCAN])
        for i in range(0, len(predicates), _RANGES_PER_SCAN)
    )
    return reduce(DataFrame.union, map(df.where, filters))


def _bucket_bounds(keys: DataFrame, listed: int) -> list[Range]:
    """Return the min and max key per prefix bucket, shortening the prefix until at most `listed` buckets remain."""
    key_str = col("key").cast("string")
    suffix_length = 0
    while True:
        buckets = keys.groupBy(F.left(key_str, length(key_str) - suffix_length)).agg(
            F.min("key"), F.max("key")
        )
        _, min_keys, max_keys = buckets.limit(listed + 1).toArrow().columns
        if len(min_keys) <= listed:
            return sorted(zip(min_keys.to_pylist(), max_keys.to_pylist()))
        suffix_length += 1 + suffix_length // 4


def _merge_overlapping_ranges(ranges: list[Range]) -> list[Range]:
    merged = ranges[:1]
    for low, high in ranges[1:]:
        if low <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(high, merged[-1][1])
        else:
            merged.append((low, high))
    return merged


def _build_key_distance(values: list) -> Callable[[object, object], float]:
    """Build a function that estimates how many keys fit between two keys.

    Strings are treated as mixed-radix numbers whose digits are the characters observed at each position.
    """
    if isinstance(values[0], date):
        return lambda low, high: (high - low) / timedelta(days=1)
    if not isinstance(values[0], str):
        return lambda low, high: high - low
    chars_by_position = zip_longest(*set(values), fillvalue="")
    ranks_by_position = [
        {char: rank for rank, char in enumerate(sorted(set(chars)))}
        for chars in chars_by_position
    ]

    def distance(low: str, high: str) -> int:
        total = 0
        for ranks, low_char, high_char in zip_longest(
            ranks_by_position, low, high, fillvalue=""
        ):
            total = total * len(ranks) + ranks[high_char] - ranks[low_char]
        return total

    return distance
