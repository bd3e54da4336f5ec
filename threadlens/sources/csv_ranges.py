"""Split large CSV files with multiline quoted fields into byte ranges that can be read in parallel.

A line either starts a record or continues a quoted field, and local context cannot always tell which. A first pass
therefore scans each range speculatively from both quote states (Ge et al. 2019). Chaining the results from the start
of the file gives each range its actual start state and record offset. A record belongs to the range where it starts.
"""

from __future__ import annotations

import csv
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from io import BufferedReader

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from threadlens.scratch import materialize
from threadlens.sources.file_tree import FileTree, is_compressed

# A range covering an entire file. `end_byte` is null for the last range of any file.
_WHOLE_FILE_RANGE = {
    "first_byte": 0,
    "end_byte": None,
    "in_quotes": 0,
    "records_before": 0,
}
RANGE_COLUMNS = tuple(_WHOLE_FILE_RANGE)

# Only a leading quote opens a quoted field, so the one in `5" disk` is a literal.
_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD = re.compile(_FIELD + rb"(?:," + _FIELD + rb")*+")
_BLANK_LINES = (b"\n", b"\r\n", b"\r")

# Only LF and CRLF end a record, so a bare CR is masked during parsing by a surrogate that decoded text never contains.
_BARE_CR = re.compile(r"\r(?!\n|\Z)")
_CR_PLACEHOLDER = chr(0xD800)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_into_ranges(tree: FileTree, files: DataFrame) -> DataFrame:
    """Add `RANGE_COLUMNS` to `files`, splitting each large, uncompressed file into one row per byte range."""
    total_bytes, max_file_size = files.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    split_size = tree.split_bytes(total_bytes)
    size = col("size")
    first_byte = col("first_byte")
    whole_files = files.withColumns(
        {name: lit(value).cast("bigint") for name, value in _WHOLE_FILE_RANGE.items()}
    )
    if max_file_size <= split_size:
        return whole_files
    should_split = (size > split_size) & ~is_compressed()
    ranges = files.filter(should_split).withColumn(
        "first_byte", explode(sequence(lit(0), size - 1, lit(split_size)))
    )
    ranges = ranges.withColumns(
        {
            "end_byte": when(first_byte + split_size < size, first_byte + split_size),
            "size": lit(split_size),
        }
    )
    quote_states = tree.read(
        ranges, _scan_quote_states, "ends_quoted array<bigint>, records array<bigint>"
    )
    resolved_ranges = materialize(
        _resolve_quote_states(quote_states)
        .withColumn("size", lit(split_size))
        .select(*whole_files.columns),
        "csv-ranges",
    )
    return whole_files.filter(~should_split).union(resolved_ranges)


def read_range(
    content: BufferedReader, part: dict
) -> tuple[list[str], Iterator[tuple[int, list[str]]]]:
    """Return the file header and the records in one `split_into_ranges` range, with 1-based file positions."""
    csv.field_size_limit(sys.maxsize)
    _skip_byte_order_mark(content)
    records = _parse_records(content, None)
    header = next(records, [])
    end_byte = part["end_byte"]
    if not part["first_byte"] and end_byte is None:
        return header, enumerate(records, 1)
    _seek_line(content, part["first_byte"])
    if part["in_quotes"]:
        next(
            (
                line
                for line in _iter_until_offset(end_byte, content, content)
                if not _ends_quoted(line, True)
            ),
            None,
        )
    numbered_records = enumerate(
        _parse_records(content, end_byte), part["records_before"]
    )
    return header, (
        (position, record) for position, record in numbered_records if position
    )


def _scan_quote_states(
    content: BufferedReader, part: dict
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield a range's final quote state and count of record starts, for both an unquoted and a quoted start."""
    _seek_line(content, part["first_byte"])
    quote_states, record_counts = [False, True], [0, 0]
    for line in _iter_until_offset(part["end_byte"], content, content):
        if line not in _BLANK_LINES:
            record_counts = [
                count + (not in_quotes)
                for count, in_quotes in zip(record_counts, quote_states)
            ]
        if b'"' in line:
            transitions = {
                in_quotes: _ends_quoted(line, in_quotes)
                for in_quotes in set(quote_states)
            }
            quote_states = [transitions[in_quotes] for in_quotes in quote_states]
    yield list(map(int, quote_states)), record_counts


def _resolve_quote_states(quote_states: DataFrame) -> DataFrame:
    """Add each range's start state (`in_quotes`) and record offset (`records_before`).

    A range with the same end state for both start states determines the state regardless of earlier ranges.
    Every other range either preserves the state or flips it.
    """
    end_if_unquoted = col("ends_quoted")[0]
    end_if_quoted = col("ends_quoted")[1]
    file_window = Window.partitionBy("path").orderBy("first_byte")
    segment_window = Window.partitionBy("path", "fixed").orderBy("first_byte")
    record_count = col("records")[col("in_quotes")]
    return (
        quote_states.withColumn(
            "fixed", count_if(end_if_unquoted == end_if_quoted).over(file_window)
        )
        .withColumn("after", F.sum(end_if_unquoted).over(segment_window) % 2)
        .withColumn("in_quotes", lag("after", default=0).over(file_window))
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
    )


def _ends_quoted(line: bytes, begins_quoted: bool) -> bool:
    return not _COMPLETE_RECORD.fullmatch(b'"' + line if begins_quoted else line)


def _seek_line(content: BufferedReader, first_byte: int) -> None:
    """Seek to the first line that starts at or after `first_byte`."""
    content.seek(max(first_byte - 1, 0))
    if first_byte:
        content.readline()
    else:
        _skip_byte_order_mark(content)


def _skip_byte_order_mark(content: BufferedReader) -> None:
    if content.peek(len(BOM_UTF8)).startswith(BOM_UTF8):
        content.read(len(BOM_UTF8))


def _iter_until_offset(
    end_byte: int | None, content: BufferedReader, items: Iterator
) -> Iterator:
    """Yield the lines or records that start before `end_byte`. `items` must read lazily from `content`."""
    while (end_byte is None or content.tell() < end_byte) and (
        item := next(items, None)
    ) is not None:
        yield item


def _parse_records(
    content: BufferedReader, end_byte: int | None
) -> Iterator[list[str]]:
    reader = csv.reader(
        _BARE_CR.sub(_CR_PLACEHOLDER, line.decode(errors="replace")) for line in content
    )
    for record in filter(None, _iter_until_offset(end_byte, content, reader)):
        yield [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
