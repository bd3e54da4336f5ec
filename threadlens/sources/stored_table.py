"""A keyed Parquet table with atomic, idempotent upserts, for jobs that may be interrupted at any time."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from threadlens.filesystem import Folder
from threadlens.operators.snapshots import keep_first
from threadlens.sources.key_ranges import PAGE_ROWS, covering_ranges, filter_by_ranges

# Up to this size, a full scan is cheaper than computing key ranges for page skipping.
_SMALL_BYTES = 64 << 10

# A key lookup reads a page from every file whose range covers the key, so larger writes are range-partitioned.
_MAX_UNSORTED_ROWS = 50_000


class _Segment(NamedTuple):
    """A directory of rows changed by versions `first` to `last`. If `ordered`, its files have disjoint key ranges."""

    first: int
    last: int
    ordered: bool = False

    @property
    def name(self) -> str:
        is_rewrite = self.ordered and self.first == self.last
        return f"{self.first:012d}-{self.last:012d}{'-ordered' * is_rewrite}"


class StoredTable:
    """A merge-on-read table stored as versioned segments (directories) of changed rows.

    Write cost depends on the rows written, not on the table size. A segment becomes visible only once Spark
    writes its `_SUCCESS` marker, so readers never see a partial write, and writing an already committed version
    is a no-op. Recent segments are compacted every `compact_every` versions, and a large write is immediately
    range-partitioned by key. Superseded segments are no longer read and can be expired. Concurrent writers are
    not supported.

    Files are sorted by the first key column, and key lookups push range predicates down to the scan. This
    skips the pages of all other keys, so lookup cost is largely independent of the table size.

    Args:
        key: The primary key columns. They must not be null.
        prefer: The sort order used to deduplicate rows with the same key. By default the latest version is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        prefer: Sequence[Column | str] = (),
        compact_every: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._prefer = list(prefer)
        self._compact_every = compact_every
        self._schema: StructType | None = None
        self.key = list(key)
        self.path = self._folder.path

    def exists(self, before: float = math.inf) -> bool:
        """Return whether any version, optionally lower than `before`, has been committed."""
        return bool(self._parts(before))

    def has_version(self, version: int) -> bool:
        return version < self.next_version()

    def next_version(self) -> int:
        segments = self._parts()
        return segments[0].last + 1 if segments else 0

    def read(
        self, before: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table, or the snapshot prior to version `before`.

        `matching` holds values of the first key column and optionally of others. Non-matching rows are
        filtered out before versions are merged.
        """
        segments = self._parts(before)
        if not segments:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return _drop_tombstones(self._merged(segments, matching))

    def stored_keys(self, near: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the keys in `near` written by any version lower than `before`, plus some neighbouring keys.

        This needs no merge or join, making it a cheap lookup for tables whose keys are never deleted.
        """
        return self._scan(self._parts(before), near).select(*self.key)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the given version."""
        rewritten = _Segment(version, version, ordered=True)
        return _drop_tombstones(
            self._merged(
                [
                    (
                        rewritten
                        if self._is_complete(rewritten)
                        else _Segment(version, version)
                    )
                ]
            )
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert rows as `version` (by default the next one), deleting keys where `delete_if` is true.

        Keys must be unique in `df` unless the table has a `prefer` order.
        """
        version = self.next_version() if version is None else version
        if self.has_version(version):
            return
        if self._prefer:
            df = keep_first(df, self.key, self._prefer)
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        versioned_df = df.withColumns(
            {"_version": lit(version).cast("bigint"), "_deleted": is_deleted}
        )
        self._write(versioned_df, _Segment(version, version))
        self._compact()

    def _compact(self) -> None:
        """Compact recent segments, stopping at one that spans more versions than they do to limit write amplification."""
        latest, *older = self._parts()
        to_compact = [latest]
        for segment in older:
            if segment.last - segment.first >= latest.last - segment.last:
                break
            to_compact.append(segment)
        if len(to_compact) >= max(self._compact_every, 2):
            self._write(
                self._merged(to_compact),
                _Segment(to_compact[-1].first, latest.last, ordered=True),
            )
        elif self._needs_order(latest):
            self._write(self._merged([latest]), latest._replace(ordered=True))

    def _needs_order(self, segment: _Segment) -> bool:
        num_files = sum(
            name.startswith("part-") for name in self._folder.names(segment.name)
        )
        is_candidate = num_files > 1 and self._folder.size(segment.name) > _SMALL_BYTES
        return is_candidate and self._merged([segment]).count() > _MAX_UNSORTED_ROWS

    def _merged(
        self, segments: Sequence[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(segments, matching)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        return (
            keep_first(df, self.key, [*self._prefer, desc("_version")])
            if len(segments) > 1
            else df
        )

    def _scan(self, segments: Sequence[_Segment], near: DataFrame | None) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*(f"{self.path}/{segment.name}" for segment in segments))
        self._schema = df.schema
        if (
            near is None
            or sum(self._folder.size(segment.name) for segment in segments)
            <= _SMALL_BYTES
        ):
            return df
        return filter_by_ranges(
            df, self.key[0], covering_ranges(near.select(self.key[0]))
        )

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        df = df.repartitionByRange(*self.key) if segment.ordered else df
        writer = df.sortWithinPartitions(*self.key).write.options(**options)
        writer.parquet(f"{self.path}/{segment.name}", mode="overwrite")
        self._schema = df.schema

    def _parts(self, before: float = math.inf) -> list[_Segment]:
        """Return the fewest committed segments that cover all versions lower than `before`, newest first."""
        matches = (
            re.fullmatch(r"(\d+)-(\d+)(-ordered)?", name)
            for name in self._folder.names()
        )
        candidates = (
            _Segment(int(match[1]), int(match[2]), bool(match[3]))
            for match in matches
            if match
        )
        segments = []
        for segment in sorted(
            candidates,
            key=lambda segment: (-segment.last, segment.first, not segment.ordered),
        ):
            if segment.last < before and self._is_complete(segment):
                segments.append(segment)
                before = segment.first
        return segments

    def _is_complete(self, segment: _Segment) -> bool:
        return self._folder.contains(f"{segment.name}/_SUCCESS")


def add_to_running_totals(
    table: StoredTable, increments: DataFrame, version: int
) -> DataFrame:
    """Return `increments` (one row per key) with the table's previous totals added to the non-key columns."""
    if not table.exists(before=version):
        return increments
    measures = [name for name in increments.columns if name not in table.key]
    previous = table.read(
        before=version, matching=increments.select(*table.key)
    ).select(*increments.columns)
    return (
        increments.union(previous)
        .groupBy(*table.key)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col("_deleted")).drop("_version", "_deleted")
