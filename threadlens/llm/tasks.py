"""Helpers for running NumPy and Arrow code inside Spark tasks, on batch slices of bounded size."""

from __future__ import annotations

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name.rpartition(".")[2]
    )


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty("text"))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its code. Each Python worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload:
    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `function` to batch slices whose last column holds about `slice_size` bytes or list elements.

    Rows are never split, so memory is bounded by `slice_size` plus the longest row.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, slice_size):
            yield pa.record_batch(list(function(batch)), schema=output_schema)

    return map_batches(df, process_partition, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `function` with `mapInArrow`, releasing the worker's unused memory to the OS at the end of each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks, and their allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        last_col = batch.columns[-1]
        lengths = (
            pc.list_value_length(last_col)
            if pa.types.is_list(last_col.type)
            else pc.binary_length(last_col)
        )
        row_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
        slice_starts = np.flatnonzero(run_starts(row_offsets // slice_size))
        for start, num_rows in zip(
            slice_starts, np.diff(slice_starts, append=batch.num_rows)
        ):
            yield batch.slice(start, num_rows)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte array of all texts, and the start offset of each text followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`, starting at 0 and ending with the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
