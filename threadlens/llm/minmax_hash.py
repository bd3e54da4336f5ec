"""Near-duplicate document detection using min-max hashing (Ji et al. 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard similarity, and
the same holds for the maximum. Keeping both gives a signature of the usual length from half as many permutations.
Matches on the minimum and the maximum are negatively correlated, which lowers the variance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from threadlens.llm.linking import (
    filter_shared_buckets,
    find_similarity_components,
    with_components,
    with_representatives,
)
from threadlens.llm.tasks import (
    Columns,
    select_ids_and_texts,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    run_starts,
)
from threadlens.llm.words import deterministic_random, splitmix64_mix, word_hashes
from threadlens.operators.joins import prefilter
from threadlens.scratch import IterationCheckpoint, materialize


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme in which each band holds the minima and maxima of `permutations_per_band` permutations.

    With the defaults, the false negative rate is 1 in 200,000 at similarity 0.8 and 1 in 160 million at 0.85.
    """

    bands: int = 40
    permutations_per_band: int = 3

    def miss_rate(self, similarity: float) -> float:
        return (1 - similarity ** (2 * self.permutations_per_band)) ** self.bands

    def signatures(self, items: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute signatures of shape (permutations, 2, sets) for non-empty sets of hashes that begin at `starts`."""
        num_permutations = self.bands * self.permutations_per_band
        factors, shifts = (
            deterministic_random(2 * num_permutations).astype(np.uint32).reshape(2, -1)
        )
        items = items.astype(np.uint32)
        permuted = np.empty_like(items)
        signatures = np.empty((num_permutations, 2, len(starts)), np.uint32)
        for factor, shift, (minima, maxima) in zip(factors | 1, shifts, signatures):
            np.multiply(items, factor, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute bucket keys of shape (sets, bands) by hashing each band's index and values."""
        keys = deterministic_random(self.bands)[:, None]
        for values in signatures.reshape(
            self.bands, 2 * self.permutations_per_band, -1
        ).swapaxes(0, 1):
            keys = splitmix64_mix(keys ^ values)
        return keys.T


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept` per row.

    Each document is represented as its set of shingles of `shingle_words` words, with A-Z lowercased; a shorter
    document is a single shingle. Documents are linked when their full sets of 64-bit shingle hashes have a Jaccard
    similarity of at least `threshold`. Identical sets are bucketed only once.

    Null, empty and blank texts have no shingles and are never linked. Texts of any length are hashed in full.
    There is one output row per input row: duplicate rows get the same result, and rows with a null id are excluded
    from matching and kept, with a null component. Empty input produces empty output.
    """
    if banding.miss_rate(threshold) > 0.001:
        raise ValueError(
            f"{banding} would miss pairs at {threshold}; use more bands or fewer permutations in each"
        )
    texts = select_ids_and_texts(docs)

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        items, offsets = shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        is_eligible = (sizes > 0) & batch["doc_id"].is_valid().to_numpy(
            zero_copy_only=False
        )
        digests = [
            xxhash.xxh3_128_digest(items[start:end]) for start, end in pairwise(offsets)
        ]
        buckets = (
            banding.buckets(banding.signatures(items, offsets[:-1][sizes > 0]))
            .ravel()
            .view(np.int64)
        )
        bucket_lists = to_list_array(
            buckets, banding.bands * lengths_to_offsets(sizes > 0)
        )
        return (
            batch["doc_id"],
            sizes,
            pa.array(digests, pa.binary(), mask=~is_eligible),
            bucket_lists,
        )

    def build_shingle_sets(batch: pa.RecordBatch) -> Columns:
        items, offsets = shingle_sets(batch["text"], shingle_words)
        return batch["id"], to_list_array(items.view(np.int64), offsets)

    signatures = map_slices(
        texts,
        compute_signatures,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )
    checkpoint = IterationCheckpoint(docs.sparkSession, "signatures")
    signatures = checkpoint.save(with_representatives(checkpoint.save(signatures)))
    postings = signatures.filter(col("doc_id") == col("id")).select(
        explode("buckets").alias("bucket"), "id"
    )
    members = filter_shared_buckets(postings)
    candidates = prefilter(texts.toDF("id", "text"), members.select("id"))
    sets = materialize(
        map_slices(candidates, build_shingle_sets, "id long, items array<long>"),
        "shingle-sets",
    )
    clustered = with_components(
        signatures, find_similarity_components(members, sets, threshold)
    )
    is_kept = col("doc_id").eqNullSafe(col("component"))
    return clustered.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words, offsets = word_hashes(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    bounds = lengths_to_offsets(shingle_counts)
    starts = np.arange(bounds[-1]) + np.repeat(
        offsets[:-1] - bounds[:-1], shingle_counts
    )
    text_lengths = np.repeat(word_counts, shingle_counts)
    shingles = splitmix64_mix(words[starts])
    for step in range(1, shingle_words):
        shingles = splitmix64_mix(
            shingles ^ words.take(starts + step, mode="clip") * (text_lengths > step)
        )
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles)
    distinct_mask[bounds[:-1][word_counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[bounds]
