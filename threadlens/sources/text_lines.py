"""Read numbered lines from any mix of text files: a few huge ones, a million small ones, or both.

Spark's text reader splits a large file into byte ranges that are read in parallel in the JVM, but it opens every
path on the driver first and cannot split most compressed files. It is therefore used only for large, splittable
files. Executors stream the rest as blocks of whole lines, which are split in the JVM. A task that decompresses a
large file only writes its blocks to shared storage, so that they can be parsed in parallel.

A split's starting line number is unknown at read time. It is derived afterwards from the line count of each split,
without rereading any file.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    rtrim,
    split,
    struct,
    url_decode,
)

from threadlens.operators.joins import broadcast_or_salt
from threadlens.scratch import TEMP_TEXT_WRITE_OPTIONS, materialize, scratch_folder
from threadlens.sources.file_tree import FileTree, is_compressed
from threadlens.sources.zstd_frames import (
    ZSTD_SUFFIX_PATTERN,
    frame_ranges,
    open_frames,
)

_SCHEME_AND_HOST = r"^[^/]*(?://[^/]*)?"
_GLOB_CHARACTER = r"[][{}*?\\]"

# Spark reads Parquet in batches of 4,096 rows, so a batch of blocks takes 32 MB.
_BLOCK_BYTES = 8 << 10
_BLOCK_SCHEMA = "place bigint, block binary"


def read_numbered_lines(
    tree: FileTree, files: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read each `line` of the given files and apply `parse`, which may modify it and add columns, but not rows.

    Each row has its `path`, a 1-based `line_no` within the file, and a 0-based `ordinal` across all files in path
    order. Only a line feed terminates a line. Trailing carriage returns and a file's byte order mark are stripped,
    and invalid UTF-8 bytes become replacement characters.
    """
    path = col("path")
    # Hadoop cannot open a file name that contains a colon.
    is_splittable = (~is_compressed() | path.endswith(".bz2")) & ~path.contains(":")
    split_bytes = tree.split_bytes(files.agg(F.sum("size")).first()[0] or 0)
    large_files = files.filter(col("size") > split_bytes)
    splittable = dict(large_files.select("path", is_splittable).collect())
    lines = _explode_blocks(
        _read_whole_files(tree, files.filter(col("size") <= split_bytes))
    )
    if any(splittable.values()):
        lines = lines.unionByName(
            _read_split_lines(tree, list(filter(splittable.get, splittable)))
        )
    if not all(splittable.values()):
        zstd_files = large_files.filter(path.rlike(ZSTD_SUFFIX_PATTERN))
        other_files = large_files.filter(
            ~is_splittable & ~path.rlike(ZSTD_SUFFIX_PATTERN)
        )
        blocks = _read_frame_ranges(tree, zstd_files, split_bytes).unionByName(
            _read_whole_files(tree, other_files)
        )
        lines = lines.unionByName(
            _explode_blocks(_redistribute_blocks(blocks, split_bytes))
        )
    lines = lines.withColumn("line", rtrim("line", lit("\r")))
    return _add_line_numbers(
        materialize(parse(lines), "lines", TEMP_TEXT_WRITE_OPTIONS)
    )


def _read_whole_files(tree: FileTree, files: DataFrame) -> DataFrame:
    whole_files = files.select(
        "path", "size", lit(0).cast("bigint").alias("first_byte")
    )
    return tree.read(
        whole_files, lambda content, _: _iter_line_blocks(content), _BLOCK_SCHEMA
    )


def _read_frame_ranges(tree: FileTree, files: DataFrame, split_bytes: int) -> DataFrame:
    def find_splits(content: BinaryIO, _: dict) -> Iterator[tuple[int, int]]:
        return frame_ranges(content, split_bytes)

    splits = tree.read(
        files.select("path", "size"),
        find_splits,
        "first_byte bigint, end_byte bigint",
        as_stored=True,
    )
    splits = materialize(
        splits.withColumn("size", col("end_byte") - col("first_byte")), "frames"
    )
    return tree.read(
        splits, _iter_frame_range_blocks, _BLOCK_SCHEMA, as_stored=True
    ).drop("end_byte")


def _iter_frame_range_blocks(
    content: BinaryIO, run: dict
) -> Iterator[tuple[int, bytes]]:
    stream = open_frames(content, run["first_byte"], run["end_byte"])
    remainder = open_frames(content, run["end_byte"])
    return _iter_line_blocks(stream, remainder, opens_file=run["first_byte"] == 0)


def _iter_line_blocks(
    stream: BinaryIO, remainder: BinaryIO | None = None, opens_file: bool = True
) -> Iterator[tuple[int, bytes]]:
    """Yield `(place, block)` pairs: the index of a block's first line within the split, and its newline-joined lines.

    A split owns every line that follows one of its line feeds. The first split also owns the file's first line.
    """

    def read_blocks() -> Iterator[bytes]:
        while (block := stream.read(_BLOCK_BYTES) + stream.readline()).endswith(b"\n"):
            yield block
        if last_block := block + (remainder.readline() if remainder else b""):
            yield last_block

    if opens_file or stream.readline().endswith(b"\n"):
        line_offset = 0
        bom = codecs.BOM_UTF8 if opens_file else b""
        for block in read_blocks():
            yield line_offset, block.removeprefix(bom).removesuffix(b"\n")
            line_offset = line_offset + block.count(b"\n")
            bom = b""


def _redistribute_blocks(blocks: DataFrame, split_bytes: int) -> DataFrame:
    """Stage blocks in files of `split_bytes` bytes of text. A shuffle would put a whole dump on one executor's disk."""
    spark = blocks.sparkSession
    path = f"{scratch_folder(spark, 'blocks')}/rows"
    blocks.write.options(
        **TEMP_TEXT_WRITE_OPTIONS, maxRecordsPerFile=max(split_bytes // _BLOCK_BYTES, 1)
    ).parquet(path)
    return spark.read.schema(blocks.schema).parquet(path)


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    lines = posexplode(split(make_valid_utf8(col("block").cast("string")), "\n")).alias(
        "in_block", "line"
    )
    exploded = blocks.select("path", "first_byte", "place", lines)
    return exploded.withColumn("place", col("place") + col("in_block")).drop("in_block")


def _read_split_lines(tree: FileTree, paths: list[str]) -> DataFrame:
    """Read files with Spark's text reader. Lines in a split share its `first_byte` and have consecutive `place` values."""
    escaped_paths = [
        re.sub(_GLOB_CHARACTER, r"\\\g<0>", f"{tree.root}/{path}") for path in paths
    ]
    file_uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    root_length = len(re.sub(_SCHEME_AND_HOST, "", tree.root)) + 1
    return tree.spark.read.text(escaped_paths, lineSep="\n").select(
        regexp_replace(file_uri, f"(?s){_SCHEME_AND_HOST}.{{{root_length}}}", "").alias(
            "path"
        ),
        col("_metadata.file_block_start").alias("first_byte"),
        monotonically_increasing_id().alias("place"),
        make_valid_utf8("value").alias("line"),
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    lines = lines.withColumn("range", struct("path", "first_byte"))
    ranges = lines.groupBy("range").agg(
        F.min("place").alias("first_place"), count("*").alias("lines")
    )
    # These windows process only one narrow row per range, never the lines themselves.
    file_window = Window.partitionBy("range.path").orderBy("range")
    global_window = Window.orderBy("range")
    running_totals = {
        "line_no": F.sum("lines").over(file_window) + 1,
        "ordinal": F.sum("lines").over(global_window),
    }
    offsets = (
        (total - col("lines") - col("first_place")).alias(name)
        for name, total in running_totals.items()
    )
    with_offsets = broadcast_or_salt(
        lines,
        materialize(ranges.select("range", *offsets), "ranges"),
        "range",
        ["place"],
    )
    line_numbers = {name: col(name) + col("place") for name in running_totals}
    return with_offsets.withColumns(line_numbers).drop("range", "first_byte", "place")
