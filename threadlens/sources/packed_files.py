"""Unpack a table of `path` and `content` into individual files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from threadlens.sources.file_tree import FileTree


def unpack_files(files: DataFrame, root: str) -> None:
    """Write each row as a UTF-8 file at its relative path under `root`, from the executors.

    Each file is written to a temporary path and then renamed, so readers and retried tasks never see a partial file.
    """
    location = FileTree(files.sparkSession, root).location

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(location)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if posixpath.isabs(path) or ".." in path.split("/"):
                    raise ValueError(f"{path!r} would lie outside the folder")
                target_path = posixpath.join(base_path, path)
                folder = posixpath.dirname(target_path)
                temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, target_path)
            yield batch.select(["path"])

    files.select("path", "content").mapInArrow(write_files, "path string").write.save(
        format="noop", mode="append"
    )
