"""Row-level helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    flatten,
    get,
    ifnull,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` exactly once.

    Spark does not apply subexpression elimination inside lambdas, so an expensive expression used in one
    would otherwise be recomputed for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def most_frequent(items: Column, k: int) -> Column:
    """Return the `k` most frequent distinct strings in an array, breaking ties by first occurrence.

    Runs in O(n log n) time. Only duplicates are counted, and short texts have few or none.
    """
    return let(items, lambda bound: F.slice(_top_k_by_frequency(bound, k), 1, k))


def _top_k_by_frequency(items: Column, k: int) -> Column:
    """Return the distinct items with the `k` most frequent first.

    Tie-breaking relies on `array_intersect` and `array_union` preserving the order of their first argument.
    """

    def order_by_run_length(runs: Column) -> Column:
        def items_with_run_length(length: Column) -> Column:
            return array_intersect(
                items, F.filter(runs, lambda run: run["length"] == length)["item"]
            )

        top_lengths = F.slice(
            sort_array(array_distinct(runs["length"]), asc=False), 1, k
        )
        return array_union(
            flatten(transform(top_lengths, items_with_run_length)), items
        )

    def rank_items(duplicates: Column) -> Column:
        return when(
            size(duplicates) > 0, let(_runs(duplicates), order_by_run_length)
        ).otherwise(items)

    def find_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items, lambda item, idx: item == get(sorted_items, idx - 1)
        )

    return let(let(sort_array(items), find_duplicates), rank_items)


def _runs(sorted_items: Column) -> Column:
    """Run-length encode a sorted array as `(item, length)` structs."""

    def build_runs(starts: Column) -> Column:
        def build_run(start: Column, run_idx: Column) -> Column:
            return make_struct(
                item=sorted_items[start],
                length=ifnull(get(starts, run_idx + 1), size(sorted_items)) - start,
            )

        return transform(starts, build_run)

    starts = transform(
        sorted_items,
        lambda item, idx: when(~item.eqNullSafe(get(sorted_items, idx - 1)), idx),
    )
    return let(array_compact(starts), build_runs)


def concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays in order. Unlike `concat`, this treats null arrays as empty."""
    return flatten(array_compact(array(*arrays)))


def explode_non_null(*structs: Column) -> Column:
    """Return a generator expression that emits one row per non-null struct."""
    return inline(array_compact(array(*structs)))


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
