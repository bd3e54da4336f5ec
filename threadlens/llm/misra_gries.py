"""Heavy-hitter detection in bounded memory with mergeable summaries (Misra and Gries 1982; Agarwal et al. 2012)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.key_blocks import KeyCounts, build_count_blocks, read_blocks

# Doubling the minimum required capacity halves the error, so keys below half the threshold are never returned.
_HEADROOM = 2
_COUNTERS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class MisraGriesSummary:
    """Approximate key counts that undercount by at most `error`. Exact counts have an error of zero."""

    counters: KeyCounts
    error: int = 0

    @classmethod
    def merged(
        cls, summaries: list[MisraGriesSummary], capacity: int
    ) -> MisraGriesSummary:
        """Sum the counters, then decrement all of them until at most `capacity` remain.

        Each decrement removes more than `capacity` occurrences, so the error stays below the total count divided
        by the capacity, regardless of merge order.
        """
        keys, counts, _ = KeyCounts.merged(summary.counters for summary in summaries)
        cutoff = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(keys) > capacity
            else 0
        )
        mask = counts > cutoff
        return cls(
            KeyCounts(keys[mask], counts[mask] - cutoff),
            cutoff + sum(summary.error for summary in summaries),
        )

    def survivors(self, threshold: int) -> np.ndarray:
        """Return keys whose true count may reach `threshold`. There are no false negatives if `error < threshold`."""
        return self.counters.keys[self.counters.counts + self.error >= threshold]


def find_frequent_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    max_total_keys: int,
    threshold: int,
) -> DataFrame:
    """Return every `key` occurring at least `threshold` times. False positives occur at least half that often.

    `extract_keys` returns uniformly distributed keys for a batch, at most `max_total_keys` across all batches.
    Each task shuffles exact counts of its input by key hash. Each partition merges them incrementally, with a
    capacity above its total count divided by the threshold, so only a small fraction of its keys stays in memory.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions,
        math.ceil(_HEADROOM * max_total_keys / threshold / _COUNTERS_PER_PARTITION),
    )

    def summarize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries, num_buffered = [], 0
        for batch in batches:
            capacity = _HEADROOM * batch["mass"][0].as_py() // threshold + 1
            for counters in read_blocks(batch):
                summaries.append(MisraGriesSummary(counters))
                num_buffered += len(counters.keys)
                if num_buffered > min(capacity, _COUNTERS_PER_PARTITION):
                    summaries = [MisraGriesSummary.merged(summaries, capacity)]
                    num_buffered = 0
        yield pa.record_batch(
            {
                "key": MisraGriesSummary.merged(summaries, capacity)
                .survivors(threshold)
                .view(np.int64)
            }
        )

    blocks = build_count_blocks(
        texts, lambda batch: (extract_keys(batch),), num_partitions
    )
    blocks_with_totals = blocks.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("shard"))
    )
    return blocks_with_totals.groupBy("shard").applyInArrow(summarize_shard, "key long")
