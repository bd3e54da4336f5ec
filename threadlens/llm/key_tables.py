"""Count 64-bit keys over a corpus and sum their weights per text, for tables of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
    shiftright,
)

from threadlens.llm import key_blocks
from threadlens.llm.key_blocks import (
    KeyCounts,
    pack,
    pack_ascending,
    iter_runs,
    assign_shards,
    unpack,
    unpack_ascending,
)
from threadlens.llm.tasks import (
    SLICE_SIZE,
    arrow_schema,
    select_ids_and_texts,
    map_batches,
    broadcast_with_code,
    iter_slices,
)
from threadlens.scratch import materialize

_KEYS_PER_SHARD = 2_000_000
_FILTER_WORDS = 1 << 20
_FILTER_SHIFTS = (0, 6, 12)

# Sizing of each lookup task: the minimum and maximum number of weights it holds, and the bytes of text it serves.
_FEWEST_WEIGHTS = 100_000
_MOST_WEIGHTS = 1_000_000
_TEXT_BYTES_PER_CELL = 16 << 20

# A `batch` of consecutive texts sends `keys` with their text indices (`askers`), and gets `sums` for those indices.
_RESULT_SCHEMA = "batch long, size int, askers binary, sums binary, doc_ids array<long>"
_LOOKUP_SCHEMA = f"shard long, lane long, keys binary, {_RESULT_SCHEMA}"
_WEIGHT_SCHEMA = "shard long, size int, keys binary, weights binary"

# Maps texts to each token's text index and, for increasing n, the keys of the n-grams that end at each token.
NGrams = Callable[[pa.Array], tuple[np.ndarray, Iterable[np.ndarray]]]


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    max_keys: int,
    min_count: int = 1,
) -> DataFrame:
    """Return the `count` and `tag` of every `key` that occurs at least `min_count` times. `tag` defaults to the key.

    `extract_keys` returns the uniformly distributed keys of a batch and optionally their tags. `max_keys` is an upper
    bound on the total number of keys, used to choose the number of shards.
    """

    def merge_counts(blocks: pa.Table) -> pa.Table:
        keys, counts, tags = KeyCounts.merged(key_blocks.read_blocks(blocks))
        columns = {
            "key": keys.view(np.int64),
            "tag": (keys if tags is None else tags).view(np.int64),
            "count": counts,
        }
        return pa.table(columns).filter(counts >= min_count)

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = key_blocks.build_count_blocks(
        texts,
        extract_keys,
        max(2 * num_partitions, math.ceil(max_keys / _KEYS_PER_SHARD)),
    )
    return blocks.groupBy("shard").applyInArrow(
        merge_counts, "key long, tag long, count long"
    )


class KeyBloomFilter:
    """A Bloom filter over a table's uniformly distributed `key` column.

    Its size is fixed at 8 MB times `scale`, which must be a power of two. More keys only raise the false positive rate.
    """

    def __init__(self, table: DataFrame, scale: int = 1):
        self._words = np.zeros(scale * _FILTER_WORDS, np.int64)
        bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _FILTER_SHIFTS
            )
        )
        word = (
            shiftright("key", 18)
            .bitwiseAND(len(self._words) - 1)
            .cast("int")
            .alias("word")
        )
        for batch in (
            table.groupBy(word).agg(bit_or(bits).alias("bits")).toArrow().to_batches()
        ):
            self._words[batch["word"].to_numpy()] = batch["bits"].to_numpy()

    def might_have(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        bits = np.bitwise_or.reduce(
            [np.int64(1) << (keys >> shift & 63) for shift in _FILTER_SHIFTS]
        )
        return self._words[keys >> 18 & len(self._words) - 1] & bits == bits


def sum_weights(
    docs: DataFrame, table: DataFrame, ngrams: NGrams, broadcast_keys: int
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, and every weight column of `table` summed over the text's n-grams.

    The other columns of `table` are `key` and `count`. A key may have several rows with the same count, and the
    table must contain all suffixes of each of its n-grams.

    Up to `broadcast_keys` of the most frequent rows are broadcast, along with a Bloom filter of the other keys. Keys
    that pass the filter are sent in packed blocks to their shard, which returns one sum per text. Each shard has as
    many replicas (`lane`) as the volume of text requires. No text is shuffled.
    """
    weight_cols = [name for name in table.columns if name not in ("key", "count")]
    is_common = col("count") >= _find_count_threshold(table, broadcast_keys)
    rare_weights = table.where(~is_common).drop("count")
    common_weights = _WeightTable.of(
        *_as_arrays(table.where(is_common).drop("count").toArrow())
    )
    broadcast = broadcast_with_code(
        docs.sparkSession, (common_weights, KeyBloomFilter(rare_weights, scale=2))
    )

    texts = select_ids_and_texts(docs)
    num_rare = rare_weights.count()
    min_tasks = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / _TEXT_BYTES_PER_CELL
    )
    num_shards = max(
        1,
        math.ceil(num_rare / _MOST_WEIGHTS),
        min(min_tasks, num_rare // _FEWEST_WEIGHTS),
    )
    num_replicas = math.ceil(min_tasks / num_shards)
    lookup_schema = arrow_schema(_LOOKUP_SCHEMA)
    result_schema = arrow_schema(_RESULT_SCHEMA)

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_index, batch in enumerate(
            iter_slices(batches, 2 * SLICE_SIZE), partition_id
        ):
            sums, keys, askers = _look_up_common_weights(
                batch["text"], ngrams, *broadcast.value
            )
            local_block = {
                "shard": batch_index % num_shards,
                "doc_ids": batch["doc_id"].to_pylist(),
            }
            routing = {
                "batch": partition_id << 32 | batch_index,
                "lane": batch_index % num_replicas,
            }
            blocks = [
                local_block | _pack_result(np.arange(len(batch)), sums),
                *_build_lookup_blocks(keys, askers, num_shards),
            ]
            yield pa.RecordBatch.from_pylist(
                [block | routing for block in blocks], lookup_schema
            )

    def resolve_shard(lookups: pa.Table, weights: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(
                _resolve_lookups(
                    lookups, _WeightTable.unpacked(weights, len(weight_cols))
                )
            ),
            result_schema,
        )

    def merge_results(results: pa.Table) -> pa.Table:
        doc_ids, sums = _totals(results, len(weight_cols))
        return pa.table([doc_ids, *sums.T], ["doc_id", *weight_cols, "n_tokens"])

    # Sort so that a retried task produces the same batches.
    lookups = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), build_lookups, _LOOKUP_SCHEMA
    )
    weights = _build_weight_blocks(rare_weights, num_shards).withColumn(
        "lane", explode(sequence(lit(0), expr(f"{num_replicas - 1}L")))
    )
    results = (
        lookups.groupBy("shard", "lane")
        .cogroup(weights.groupBy("shard", "lane"))
        .applyInArrow(resolve_shard, _RESULT_SCHEMA)
    )
    schema = ", ".join(
        ["doc_id long", *(f"{name} double" for name in (*weight_cols, "n_tokens"))]
    )
    sums = materialize(
        results.groupBy("batch").applyInArrow(merge_results, schema), "weight-sums"
    )
    broadcast.destroy()
    return sums.select("doc_id", col("n_tokens").cast("long"), *weight_cols)


@dataclass
class _WeightTable:
    """An in-memory lookup table that maps each distinct key to a row of `values`."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> _WeightTable:
        codes, unique_keys = pd.factorize(keys)
        return cls(unique_keys, _sum_by_group(codes, values, len(unique_keys)))

    @classmethod
    def unpacked(cls, blocks: pa.Table, width: int) -> _WeightTable:
        keys = [np.zeros(0, np.uint64)]
        values = [np.zeros((0, width))]
        for block in blocks.to_pylist():
            keys.append(unpack_ascending(block["keys"], block["size"]))
            values.append(
                unpack(block["weights"], width * block["size"], np.float64)
                .reshape(width, -1)
                .T
            )
        return cls.of(np.concatenate(keys), np.concatenate(values))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def sums(
        self, keys: np.ndarray, askers: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed values for each of `count` texts, indexed by `askers`, and a mask of the keys found."""
        indices = self._index.get_indexer(keys)
        found = indices >= 0
        return (
            _sum_by_group(
                askers[found], self.values.take(indices[found], axis=0), count
            ),
            found,
        )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, count) for column in values.T],
        axis=1,
        dtype=np.float64,
    )


def _as_arrays(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = [column.to_numpy() for column in table.drop_columns("key").columns]
    return table["key"].to_numpy().view(np.uint64), np.stack(values, axis=1)


def _find_count_threshold(table: DataFrame, max_rows: int) -> int:
    """Find a low count threshold that at most `max_rows` rows reach, using a histogram whose bins grow by about 20%."""
    histogram = table.groupBy(floor(4 * log2("count"))).agg(
        F.max("count").alias("highest"), F.count("*").alias("rows")
    )
    cumulative_rows = 0
    for bucket in sorted(histogram.collect(), reverse=True):
        cumulative_rows += bucket.rows
        if cumulative_rows > max_rows:
            return bucket.highest + 1
    return 0


def _build_weight_blocks(table: DataFrame, num_shards: int) -> DataFrame:
    output_schema = arrow_schema(_WEIGHT_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in map(_as_arrays, batches):
            order = np.argsort(keys)
            parts = (
                (shard, order[span])
                for shard, span in iter_runs(assign_shards(keys[order], num_shards))
            )
            blocks = [
                (
                    shard,
                    len(idx),
                    pack_ascending(keys[idx]),
                    pack(values[idx].T.ravel()),
                )
                for shard, idx in parts
            ]
            yield pa.record_batch(list(zip(*blocks)), schema=output_schema)

    return map_batches(table, pack_partition, _WEIGHT_SCHEMA)


def _look_up_common_weights(
    texts: pa.Array,
    ngrams: NGrams,
    common_weights: _WeightTable,
    bloom_filter: KeyBloomFilter,
) -> tuple[np.ndarray, ...]:
    """Return each text's summed common weights and token count, then the unresolved keys and their text indices."""
    text_indices, keys_by_length = ngrams(texts)
    sums = 0
    unresolved_keys = []
    askers = []
    active = np.arange(len(text_indices))
    for keys in keys_by_length:
        found_sums, may_exist = common_weights.sums(
            keys[active], text_indices[active], len(texts)
        )
        misses = np.flatnonzero(~may_exist)
        unresolved = misses[bloom_filter.might_have(keys[active[misses]])]
        unresolved_keys.append(keys[active[unresolved]])
        askers.append(text_indices[active[unresolved]])
        may_exist[unresolved] = True
        sums = sums + found_sums
        active = active[may_exist]
    sums = np.column_stack([sums, np.bincount(text_indices, minlength=len(texts))])
    return sums, np.concatenate(unresolved_keys), np.concatenate(askers)


def _build_lookup_blocks(
    keys: np.ndarray, askers: np.ndarray, num_shards: int
) -> Iterator[dict]:
    order = np.argsort(keys)
    keys = keys[order]
    askers = askers[order].astype(np.uint32)
    for shard, span in iter_runs(assign_shards(keys, num_shards)):
        yield {
            "shard": shard,
            "size": len(keys[span]),
            "keys": pack_ascending(keys[span]),
            "askers": pack(askers[span]),
        }


def _pack_result(askers: np.ndarray, sums: np.ndarray) -> dict:
    return {
        "size": len(askers),
        "askers": pack(askers.astype(np.uint32)),
        "sums": pack(sums.T.ravel()),
    }


def _resolve_lookups(lookups: pa.Table, weights: _WeightTable) -> Iterator[dict]:
    """Yield per-text sums for each lookup block. The block with a batch's ids and local sums passes through."""
    for block in lookups.to_pylist():
        if block["keys"]:
            askers, inverse = np.unique(
                unpack(block["askers"], block["size"], np.uint32), return_inverse=True
            )
            sums, _ = weights.sums(
                unpack_ascending(block["keys"], block["size"]), inverse, len(askers)
            )
            block = {"batch": block["batch"], **_pack_result(askers, sums)}
        yield block


def _totals(results: pa.Table, width: int) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return a batch's document ids and, for each, its `width` weight sums followed by its token count."""
    doc_ids = pc.list_flatten(results["doc_ids"])
    totals = np.zeros((len(doc_ids), width + 1))
    for block in results.to_pylist():
        size = block["size"]
        num_columns = width + bool(block["doc_ids"])
        sums = unpack(block["sums"], num_columns * size, np.float64).reshape(
            num_columns, size
        )
        totals[unpack(block["askers"], size, np.uint32), :num_columns] += sums.T
    return doc_ids, totals
