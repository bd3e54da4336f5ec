"""Recursively list and read the files in a directory on the executors.

Spark's built-in file sources list every path in one process and skip directories whose names start with '.' or '_'.
Here the file list is a regular DataFrame, which can be filtered and joined before any file is opened.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from operator import length_hint
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlens.filesystem import Folder
from threadlens.scratch import materialize
from threadlens.sources.zstd_frames import ZSTD_SUFFIX_PATTERN, open_frames

_BYTES_PER_TASK = 64 << 20
_BUFFER_BYTES = 1 << 20

# A worker holds several copies of a batch: as Python objects, in Arrow's growing buffers, and in transit to the JVM.
_ROWS_PER_BATCH = 4096
_LENGTH_PER_BATCH = 1 << 20

# File extensions that indicate compression.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


class FileTree:
    """Lists and reads the files under `root`, on any file system that pyarrow can open from the executors."""

    def __init__(self, spark: SparkSession, root: str, split_bytes: int | None = None):
        self.spark = spark
        self._split_bytes = split_bytes
        self.root = Folder(spark, root).path
        self.location = re.sub("^s3[an]:", "s3:", self.root.removeprefix("file:"))

    @cached_property
    def files(self) -> DataFrame:
        """The relative `path` and `size` of every file, cached on first access."""
        location = self.location

        def expand_directories(
            batches: Iterator[pa.RecordBatch], recursive: bool
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = FileSystem.from_uri(location)
            for batch in batches:
                yield batch.filter(batch["size"].is_valid())
                for folder in batch["path"].filter(batch["size"].is_null()).to_pylist():
                    file_infos = filesystem.get_file_info(
                        FileSelector(
                            posixpath.join(base_path, folder), recursive=recursive
                        )
                    )
                    selected_infos = [
                        info
                        for info in file_infos
                        if info.is_file
                        or info.type == FileType.Directory
                        and not recursive
                    ]
                    paths = [
                        posixpath.relpath(info.path, base_path)
                        for info in selected_infos
                    ]
                    yield pa.record_batch(
                        [paths, [info.size for info in selected_infos]],
                        schema=batch.schema,
                    )

        # Directories have a null size. Repartition the first two levels, then walk each subtree in a single task.
        entries = self.spark.range(1, numPartitions=1).selectExpr(
            "'' AS path", "bigint(NULL) AS size"
        )
        for recursive in (False, False, True):
            entries = entries.mapInArrow(
                partial(expand_directories, recursive=recursive),
                "path string, size bigint",
            )
            if not recursive:
                entries = entries.repartition(
                    self.spark.sparkContext.defaultParallelism, "path"
                )
        return materialize(entries, "file-list")

    def split_bytes(self, total_bytes: int) -> int:
        """Return the size above which a file is split across tasks, for a scan of `total_bytes`.

        Unless set explicitly, it follows Spark's built-in readers: the bytes per core, clamped between
        `spark.sql.files.openCostInBytes` and `spark.sql.files.maxPartitionBytes`.
        """
        sql_conf = self.spark._jsparkSession.sessionState().conf()
        bytes_per_core = max(
            total_bytes // self.spark.sparkContext.defaultParallelism,
            sql_conf.filesOpenCostInBytes(),
        )
        return self._split_bytes or min(
            bytes_per_core, sql_conf.filesMaxPartitionBytes()
        )

    def read(
        self,
        files: DataFrame,
        parse: Callable[[BinaryIO, dict], Iterator[tuple]],
        schema: str,
        as_stored: bool = False,
    ) -> DataFrame:
        """Apply `parse` to each row of `files`, prefixing its output rows with the input columns except `size`.

        `parse` receives the file's content as a stream, and the input row. Files ending in '.gz', '.zst' etc. are
        decompressed unless `as_stored` is set. Streams that are not decompressed are seekable.
        """
        location = self.location
        file_metadata = files.drop("size")
        output_schema = StructType([*file_metadata.schema, *StructType.fromDDL(schema)])
        arrow_schema = to_arrow_schema(output_schema)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            filesystem, base_path = FileSystem.from_uri(location)
            for file in (file for batch in batches for file in batch.to_pylist()):
                path = posixpath.join(base_path, file["path"])
                # pyarrow rejects the long windows that large Zstandard files are usually compressed with.
                decompress = not as_stored and re.search(
                    _COMPRESSED_SUFFIX_PATTERN, path
                )
                is_zstd = re.search(ZSTD_SUFFIX_PATTERN, path)
                opener = (
                    filesystem.open_input_stream
                    if decompress and not is_zstd
                    else filesystem.open_input_file
                )
                with io.BufferedReader(opener(path), _BUFFER_BYTES) as content:
                    for row in parse(
                        open_frames(content) if decompress and is_zstd else content,
                        file,
                    ):
                        yield *file.values(), *row

        total_bytes = files.agg(F.sum("size")).first()[0] or 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _BYTES_PER_TASK),
        )
        return file_metadata.repartition(num_partitions).mapInArrow(
            lambda batches: _to_record_batches(read_files(batches), arrow_schema),
            output_schema,
        )


def is_compressed() -> Column:
    """Return whether `path` has a compressed file extension."""
    return col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing once the row limit or length limit (bytes and characters) is reached."""
    buffer, buffered_length = [], 0
    for row in rows:
        buffer.append(row)
        buffered_length += sum(map(length_hint, row))
        if len(buffer) == _ROWS_PER_BATCH or buffered_length >= _LENGTH_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_length = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
