"""Shared scratch storage for intermediate results, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from threadlens.filesystem import Folder

State = TypeVar("State")

# Dictionary encoding nearly doubles the write cost, which is not worth it for short-lived data.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# For text-heavy data, which Zstandard compresses much better than Snappy even at its fastest level.
TEMP_TEXT_WRITE_OPTIONS = TEMP_WRITE_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that lasts until the application ends."""
    return Folder(spark, shared_root(spark)).create_temporary(_unique_name(purpose))


def materialize(
    df: DataFrame, purpose: str, options: Mapping[str, str] = TEMP_WRITE_OPTIONS
) -> DataFrame:
    """Write `df` to temporary Parquet files and read it back, so it is computed only once.

    Unlike a cache or an RDD checkpoint, the copy has a known size for join planning and supports
    column pruning.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose), options)


class IterationCheckpoint:
    """Checkpoint for the state of an iterative job. Saving a new state deletes the previous one."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._root = Folder(spark, shared_root(spark))
        self._purpose = purpose
        self._current: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as the new state. `df` may read the previous state, which is deleted after the write."""
        return self.replace(partial(_write_and_reload, df))

    def replace(self, write_fn: Callable[[str], State]) -> State:
        """Call `write_fn` to write state to a new folder, delete the previous state and return the call's result."""
        name = _unique_name(self._purpose)
        new_state = write_fn(self._root.create_temporary(name))
        self.discard()
        self._current = name
        return new_state

    def discard(self) -> None:
        if self._current:
            self._root.discard_temporary(self._current)
            self._current = None


def _unique_name(purpose: str) -> str:
    return f"threadlens-{purpose}-{uuid.uuid4().hex}"


def _write_and_reload(
    df: DataFrame, folder: str, options: Mapping[str, str] = TEMP_WRITE_OPTIONS
) -> DataFrame:
    path = f"{folder}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
