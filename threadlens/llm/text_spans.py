"""Locating and replacing parts of a text in built-in functions only, in time about linear in its length.

A span is a struct with a `start` and an `end` in code points, from 0 and with the end left out.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    concat_ws,
    element_at,
    flatten,
    floor,
    greatest,
    ifnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from threadlens.functions.arrays import let, make_struct

_NUMBERS_PER_GROUP = 64
_CHUNK_LENGTH = 256


def cumulative_aggregate(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Zero, followed by the running sum or maximum of an array of integers.

    Appending to an array copies it, so the numbers are taken in groups, each starting from the ones before it.
    """

    def scan(some: Column, start: Column) -> Column:
        return aggregate(
            some,
            array(start),
            lambda done, number: array_append(
                done, combine(element_at(done, -1), number)
            ),
        )

    def grouped(all_numbers: Column) -> Column:
        firsts = sequence(lit(1), size(all_numbers) + 1, lit(_NUMBERS_PER_GROUP))
        return transform(
            firsts, lambda first: F.slice(all_numbers, first, _NUMBERS_PER_GROUP)
        )

    def through(groups: Column) -> Column:
        totals = transform(
            groups,
            lambda group: aggregate(group, lit(0), lambda one, two: combine(one, two)),
        )
        starts = F.slice(scan(totals, lit(0)), 1, size(groups))
        return flatten(
            zip_with(
                groups,
                starts,
                lambda group, at: F.slice(scan(group, at), 1, _NUMBERS_PER_GROUP),
            )
        )

    return let(let(numbers, grouped), through)


def find_matches(text: Column, pattern: str) -> Column:
    """The span and `value` of each leftmost, non-overlapping match of a pattern that never matches nothing."""

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(cumulative_aggregate(steps, add), 2, size(values))
        spans = zip_with(
            values,
            ends,
            lambda value, end: make_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def split_into_chunks(text: Column) -> Column:
    """The text in a form from which `excerpt` can take any part without reading all that lies before it."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_LENGTH}}}+"), 0)


def slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """The text from `start` to before `end`, which is nothing if `end` comes first."""
    first = floor(start / _CHUNK_LENGTH).cast("int")
    length = greatest(end - start, lit(0))
    around = F.slice(chunks, first + 1, floor(length / _CHUNK_LENGTH).cast("int") + 2)
    return substring(array_join(around, ""), start % _CHUNK_LENGTH + 1, length)


def outermost_spans(spans: Column) -> Column:
    """The spans that lie within no other, by their start. Of equal ones the first stays."""

    def uncovered(ordered: Column) -> Column:
        reached = cumulative_aggregate(ordered["end"], greatest)
        return array_compact(
            zip_with(
                ordered, reached, lambda span, before: when(span["end"] > before, span)
            )
        )

    keyed = transform(
        spans,
        lambda span, at: make_struct(
            start=span["start"], shorter=-span["end"], at=at, span=span
        ),
    )
    return let(sort_array(keyed)["span"], uncovered)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each of the `outermost` spans exchanged for its `replacement`."""

    def rewritten(chunks: Column) -> Column:
        def up_to(span: Column, start: Column) -> Column:
            return concat_ws(
                "",
                slice_chunks(chunks, start, ifnull(span["start"], F.length(text))),
                span["replacement"],
            )

        return array_join(zip_with(spans, array_prepend(spans["end"], 0), up_to), "")

    return when(size(spans) > 0, let(split_into_chunks(text), rewritten)).otherwise(
        text
    )
