"""Shuffle 64-bit keys in compressed blocks, which takes a fraction of the time and space of one row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.llm.tasks import (
    arrow_schema,
    map_batches,
    lengths_to_offsets,
    run_starts,
    iter_slices,
)

KEYS_PER_FLUSH = 2_000_000

_BLOCK_SCHEMA = (
    "shard int, mass long, size int, keys binary, counts binary, tags binary"
)


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with their counts and an optional tag per key."""

    keys: np.ndarray
    counts: np.ndarray
    tags: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        counts: np.ndarray | None = None,
        tags: np.ndarray | None = None,
    ) -> KeyCounts:
        """Aggregate unsigned keys given in any order. Without `counts`, each occurrence counts once."""
        order = None if counts is None and tags is None else np.argsort(keys)
        keys = np.sort(keys) if order is None else keys[order]
        starts = np.flatnonzero(run_starts(keys))
        bounds = np.append(starts, len(keys))
        sums = np.diff(
            bounds if counts is None else lengths_to_offsets(counts[order])[bounds]
        )
        return cls(keys[starts], sums, None if tags is None else tags[order[starts]])

    @classmethod
    def merged(cls, parts: Iterable[KeyCounts]) -> KeyCounts:
        return cls.of(
            *(
                None if column[0] is None else np.concatenate(column)
                for column in zip(*parts)
            )
        )


def build_count_blocks(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    num_shards: int,
) -> DataFrame:
    """Build blocks of key counts, each with the `shard` its keys hash to and the sum of its counts as `mass`.

    `extract_keys` returns the uniformly distributed keys of a batch, optionally followed by their tags. Counts are
    pre-aggregated in each task before the shuffle, so frequent keys do not cause skew.
    """
    output_schema = arrow_schema(_BLOCK_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *tags in rebatch_arrays(map(extract_keys, iter_slices(batches))):
            keys, counts, tags = KeyCounts.of(keys, None, *tags)
            blocks = []
            for shard, span in iter_runs(assign_shards(keys, num_shards)):
                packed_tags = (
                    None
                    if tags is None
                    else pa.compress(tags[span], "zstd", asbytes=True)
                )
                packed = (
                    pack_ascending(keys[span]),
                    pack(counts[span].astype(np.uint32)),
                    packed_tags,
                )
                blocks.append((shard, counts[span].sum(), len(keys[span]), *packed))
            if blocks:
                yield pa.record_batch(list(zip(*blocks)), schema=output_schema)

    return map_batches(texts, count_partition, _BLOCK_SCHEMA)


def read_blocks(blocks: pa.Table | pa.RecordBatch) -> Iterator[KeyCounts]:
    """Decode the rows produced by `build_count_blocks`."""
    for block in blocks.to_pylist():
        size, tags = block["size"], block["tags"]
        tags = (
            None
            if tags is None
            else np.frombuffer(pa.decompress(tags, 8 * size, "zstd"), np.uint64)
        )
        yield KeyCounts(
            unpack_ascending(block["keys"], size),
            unpack(block["counts"], size, np.uint32),
            tags,
        )


def rebatch_arrays(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of arrays column by column, flushing once the first column has `KEYS_PER_FLUSH` entries."""
    pending, num_entries = [], 0
    for part in parts:
        pending.append(part)
        num_entries += len(part[0])
        if num_entries >= KEYS_PER_FLUSH:
            batch = list(map(np.concatenate, zip(*pending)))
            pending = []
            num_entries = 0
            yield batch
    if pending:
        yield list(map(np.concatenate, zip(*pending)))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition the key space into equal shards, so that sorted keys have sorted shard ids."""
    return (keys >> 32) * np.uint64(num_shards) >> 32


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal values."""
    for start, end in pairwise([*np.flatnonzero(run_starts(values)), len(values)]):
        yield int(values[start]), slice(start, end)


def pack(numbers: np.ndarray) -> bytes:
    """Split numbers into byte planes and compress them, so that small numbers take only the bytes they need."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, dtype: type) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed, size * np.dtype(dtype).itemsize, "zstd"), np.uint8
    )
    return np.stack(planes.reshape(-1, size), axis=1).view(dtype).ravel()


def pack_ascending(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_ascending(packed: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(packed, size, np.uint64))
