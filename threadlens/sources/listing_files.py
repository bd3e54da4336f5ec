"""Read directory trees of listing CSV files whose schemas differ from file to file.

Spark's CSV reader matches columns by position, assumes one schema for all files and one line ending per file,
and limits the fields per record. Instead, each task streams its files through Python's CSV parser and selects
the known columns by header name, and Spark then casts them. Large files are split across tasks.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    find_in_set,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

from threadlens import schemas
from threadlens.functions.authors import NO_AUTHOR
from threadlens.functions.times import (
    to_local_date,
    epoch_to_timestamp,
    iso_to_timestamp,
)
from threadlens.functions.values import parse_as_type
from threadlens.operators.snapshots import COMMENT_SUFFIX
from threadlens.sources.csv_ranges import RANGE_COLUMNS, split_into_ranges, read_range
from threadlens.sources.file_tree import FileTree

POSTS, COMMENTS = "posts", "comments"
RAW_COLUMNS = {
    POSTS: schemas.POST | schemas.POST_METADATA,
    COMMENTS: schemas.COMMENT | schemas.COMMENT_METADATA | schemas.REPLY_LINKS,
}
FEATURE_COLUMNS = {
    POSTS: schemas.LENGTHS | schemas.CALENDAR | schemas.SENTIMENT | schemas.KEYWORDS,
    COMMENTS: {"comment_length": "int"} | schemas.SENTIMENT,
}

# Files with one of these in place of a listing name are exports from an earlier analysis.
EXPORT_NAMES = ("combined", "clean")


@dataclass(frozen=True)
class ListingLayout:
    """Identifies listing files by path, matching only the names in `listings` if given.

    A listing is either the file `<prefix>_<listing>_data.csv`, with `_comments_data.csv` for comments, or
    the partition `<prefix>_<kind>/listing=<listing>/` that the collection job writes.
    """

    prefix: str = "forum"
    listings: Sequence[str] | None = None

    def dataset(self, root: str, kind: str) -> str:
        return f"{root}/{self.prefix}_{kind}"

    def identify(self, files: DataFrame) -> DataFrame:
        """Add `kind` ('posts' or 'comments') and `listing`, parsed from `path`. Both are null for other files."""
        prefix_pattern = f"(?s)(?:^|/){re.escape(self.prefix)}_"
        name = col("_name")
        partition_pattern = (
            rf"{prefix_pattern}({POSTS}|{COMMENTS})/listing=([^/]+)/part-[^/]*\.csv\z"
        )
        encoded_listing = replace(
            regexp_extract("path", partition_pattern, 2), lit("+"), lit("%2B")
        )
        suffix = when(
            regexp_extract("path", partition_pattern, 1) == COMMENTS, COMMENT_SUFFIX
        )
        file_name = regexp_extract("path", rf"{prefix_pattern}([^/]*)_data\.csv\z", 1)
        listing = regexp_replace(name, rf"{COMMENT_SUFFIX}\z", "")
        has_valid_name = (name != "") & ~file_name.isin(*EXPORT_NAMES)
        is_listing = (
            has_valid_name
            if self.listings is None
            else has_valid_name & listing.isin(*self.listings)
        )
        kind = when(name.endswith(COMMENT_SUFFIX), COMMENTS).otherwise(POSTS)
        return (
            files.withColumn(
                "_name",
                concat_ws("", file_name, try_url_decode(encoded_listing), suffix),
            )
            .withColumns(
                {"kind": when(is_listing, kind), "listing": when(is_listing, listing)}
            )
            .drop("_name")
        )


ANY_LISTINGS = ListingLayout()
STANDARD_LAYOUT = ListingLayout(
    listings=("latest", "this_week", "this_month", "all_time")
)


class ListingFiles:
    """Reads the listing files in a tree, optionally restricted to the files in `only`. No other file is opened.

    Attributes:
        files: The `path` and `size` of every file, plus `kind` and `listing` for listing files.
    """

    def __init__(
        self,
        tree: FileTree,
        layout: ListingLayout = STANDARD_LAYOUT,
        only: DataFrame | None = None,
    ):
        self._tree = tree
        self.files = layout.identify(tree.files if only is None else only)

    def has_files(self, kind: str) -> bool:
        """Return whether any listing file of this kind exists, even an empty one."""
        return not self.files.filter(col("kind") == kind).isEmpty()

    def records(self, kind: str) -> DataFrame:
        """Return all records of one kind with a fixed schema, regardless of the columns in each file.

        In addition to the raw columns, the result has `path`, `listing`, `created_datetime`, the `time_source`
        it was parsed from, and the record's 1-based `position` in its file.
        """
        return self.scan(kind).filter(is_record()).drop("header")

    def scan(self, kind: str, with_features: bool = False) -> DataFrame:
        """Return the records plus a placeholder row per file at position 0, with the `header` used by `file_has`.

        `with_features` adds the feature columns written by the collection job. They are null if a file lacks them.
        """
        df = self._read(
            [kind], RAW_COLUMNS[kind] | (FEATURE_COLUMNS[kind] if with_features else {})
        )
        return df.drop("kind").withColumn("author", nullif("author", lit(NO_AUTHOR)))

    def load_log(self) -> DataFrame:
        """Return each file's kind, record count, invalid timestamp and missing id counts, and date range."""
        created_at = col("created_datetime")
        listing_stats = (
            self._read([POSTS, COMMENTS], {"id": "string", "created_utc": "double"})
            .groupBy("path", "kind", "time_source")
            .agg(
                count_if(is_record()).alias("records"),
                count_if(is_record() & created_at.isNull()).alias("bad_times"),
                count_if(is_record() & col("id").isNull()).alias("missing_ids"),
                to_local_date(F.min(created_at)).alias("first_date"),
                to_local_date(F.max(created_at)).alias("last_date"),
            )
        )
        ignored_files = self.files.filter(col("kind").isNull()).select(
            "path", lit("ignored").alias("kind")
        )
        return listing_stats.unionByName(ignored_files, allowMissingColumns=True)

    def _read(self, kinds: list[str], columns: Mapping[str, str]) -> DataFrame:
        column_names = [*columns, "created_datetime"]
        schema = f"position bigint, header string, {schemas.to_ddl(dict.fromkeys(column_names, 'string'))}"
        time_source = (
            when(file_has(["created_utc"]), "created_utc")
            .when(file_has(["created_datetime"]), "created_datetime")
            .otherwise("none")
        )
        epoch_timestamp = when(
            col("time_source") == "created_utc", epoch_to_timestamp(col("created_utc"))
        )
        ranges = split_into_ranges(
            self._tree, self.files.filter(col("kind").isin(kinds))
        )
        return (
            self._tree.read(ranges, _csv_parser(column_names), schema)
            .drop(*RANGE_COLUMNS)
            .withColumns(
                {
                    name: parse_as_type(col(name), data_type)
                    for name, data_type in columns.items()
                }
            )
            .withColumn("time_source", time_source)
            .withColumn(
                "created_datetime",
                epoch_timestamp.otherwise(iso_to_timestamp(col("created_datetime"))),
            )
        )


def is_record() -> Column:
    """Return whether a scanned row is a data record rather than a file's placeholder row."""
    return col("position") > 0


def file_has(columns: Iterable[str]) -> Column:
    """Return whether a scanned row's source file has all the given columns."""
    return reduce(and_, (find_in_set(lit(name), "header") > 0 for name in columns))


def _csv_parser(column_names: list[str]) -> Callable[[BinaryIO, dict], Iterator[tuple]]:
    """Build a range parser that yields each row's position, the `column_names` in the header, and a value per column."""

    def parse(content: BinaryIO, part: dict) -> Iterator[tuple]:
        header, records = read_range(content, part)
        column_indices = [
            header.index(name) if name in header else sys.maxsize
            for name in column_names
        ]
        present_columns = ",".join(name for name in column_names if name in header)
        if not part["first_byte"]:
            yield 0, present_columns, *[None] * len(column_names)
        for position, record in records:
            num_fields = len(record)
            yield position, present_columns, *[
                record[i] or None if i < num_fields else None for i in column_indices
            ]

    return parse
