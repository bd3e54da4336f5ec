"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

The tree scales with the input and is stored as a distributed table of subtrees, each fitted in a single task: one
root per vector dimension, then one subtree under every oversized leaf. A leaf of any subtree is called a bin.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from threadlens.llm.kmeans_tree import KMeansTree
from threadlens.llm.tasks import (
    Columns,
    arrow_schema,
    to_list_array,
    map_slices,
    run_starts,
    broadcast_with_code,
    iter_slices,
)
from threadlens.llm.words import splitmix64_mix
from threadlens.operators.joins import broadcast_or_salt, might_match
from threadlens.scratch import materialize

_HITS_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.int64()),
        ("bin", pa.int64()),
        ("score", pa.float64()),
    ]
)
_HITS_DDL = "query_id long, vec_id long, bin long, score double"
_SUBTREES_DDL = "parent long, bin long, centres array<double>, firsts array<int>, children array<int>"
_VECTORS_DDL = "vec_id long, embedding array<double>"
_QUEUES_DDL = f"{_VECTORS_DDL}, queue array<struct<distance: double, bin: long, shard: long, is_inner: boolean>>"

# A bin is oversized when its row count exceeds this multiple of the target leaf size.
_MAX_LEAF_SIZE_FACTOR = 2

_ROWS_PER_TRAVERSAL = 8192
_PROBES_PER_TASK = 1 << 16
_FIRST_VISITS, _LEAP = 64, 16
_VALUES_PER_SLICE = 1 << 17
_SCORES_PER_BATCH = 1 << 17
_PROBE_GROWTH_FACTOR = 1.1

# Matrix products can round equal vectors differently, so candidates this close to the cutoff are rescored row by row.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query and the recall measured at that setting."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, target_recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. Scores are exact, in double precision, and ties go to the
    smaller id. A query is compared only with vectors of the same dimension, excluding itself. Rows are dropped if
    the id or vector is null, or if the vector is all zeros or contains a null or non-finite value. Inputs are
    deduplicated by id, and empty inputs produce no rows.
    """
    index = NeighbourIndex(vectors)
    return index.search(queries, k, index.calibrate(queries, k, target_recall).visits)


class NeighbourIndex:
    """An index assigning each valid vector to a `bin` of at most twice `leaf_size` rows, barring near-duplicates.

    Each subtree is fitted on a hash-based sample of up to roughly `sample_numbers` vector components. Adjacent bins
    share a `shard` of about `shard_rows` rows, so a query is shuffled once per shard rather than once per bin.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_numbers: int = 1 << 22,
        branching: int = 32,
        leaf_size: int = 48,
        shard_rows: int = 2048,
    ):
        self._spark = vectors.sparkSession
        self._shard_rows = shard_rows
        self._bins_per_shard = max(1, shard_rows // leaf_size)
        pending = _assign_root_bins(vectors).withColumn("parent", col("bin"))
        levels = []
        finalized = []
        while not levels or not pending.isEmpty():
            levels.append(
                materialize(
                    _fit_subtrees(pending, sample_numbers, branching, leaf_size),
                    "subtrees",
                )
            )
            assigned = materialize(self._descended(pending, levels[-1]), "vector-index")
            bins = assigned.groupBy("parent", "bin").count()
            bins = bins.withColumn(
                "was_split", count("*").over(Window.partitionBy("parent")) > 1
            )
            oversized = bins.filter(
                col("was_split") & (col("count") > _MAX_LEAF_SIZE_FACTOR * leaf_size)
            ).select("bin")
            assigned = might_match(
                materialize(oversized, "crowded-bins"), assigned, "crowded"
            )
            finalized.append(
                assigned.filter(~col("crowded")).select(
                    "vec_id", "shard", "bin", "embedding"
                )
            )
            pending = assigned.filter("crowded").select(
                "vec_id", "embedding", "parent", "bin"
            )
        self.rows = reduce(DataFrame.union, finalized)
        self._levels = [
            *(_with_inner_bins(upper, lower) for upper, lower in pairwise(levels)),
            levels[-1],
        ]

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, max_probes: int = 400
    ) -> Calibration:
        """Increase the bins visited until recall on a query sample meets the target with a two-standard-error margin.

        Ground truth comes from one brute-force pass over all rows. A sufficiently wide search gives the rank of
        each true neighbour's bin, and those ranks determine which narrower searches are worth evaluating.
        """
        sample = materialize(
            _assign_root_bins(queries)
            .orderBy(F.hash("vec_id"), "vec_id")
            .limit(max_probes),
            "probes",
        )
        ground_truth = materialize(
            self._brute_force(sample.toArrow(), k).selectExpr(
                "query_id AS vec_id", "bin"
            ),
            "truth",
        )

        def collect_bin_ranks(visits: int) -> np.ndarray:
            ranks = ground_truth.join(
                self._routes(sample, visits), "vec_id"
            ).selectExpr("array_position(queue.bin, bin)")
            return np.array([rank or math.inf for (rank,) in ranks.collect()] or [1])

        def meets_target_recall(ranks: np.ndarray, visits: int) -> bool:
            recall = np.mean(ranks <= visits)
            return recall - 2 * math.sqrt(recall * (1 - recall) / len(ranks)) >= min(
                target_recall, 1
            )

        max_visits = max(_FIRST_VISITS, k + 1)
        while not meets_target_recall(
            baseline_ranks := collect_bin_ranks(max_visits), max_visits
        ):
            max_visits *= _LEAP
        visits, growth_factor = k + 1, _PROBE_GROWTH_FACTOR
        while visits < max_visits:
            if meets_target_recall(baseline_ranks, visits):
                ranks = (
                    collect_bin_ranks(visits)
                    if len(self._levels) > 1
                    else baseline_ranks
                )
                if meets_target_recall(ranks, visits):
                    return Calibration(visits, float(np.mean(ranks <= visits)))
                growth_factor *= growth_factor
            visits = math.ceil(visits * growth_factor)
        return Calibration(max_visits, float(np.mean(baseline_ranks <= max_visits)))

    def search(
        self, queries: DataFrame, k: int, visits: int, block_queries: int = 4096
    ) -> DataFrame:
        """Search each query's nearest `visits` bins, or more if needed to guarantee `k` results.

        A task holds up to roughly one shard of indexed rows and `block_queries` queries in memory.
        """
        routes = materialize(
            self._routes(_assign_root_bins(queries), max(visits, k + 1)), "query-routes"
        )
        probes = map_slices(
            routes,
            _explode_shard_probes,
            f"{_VECTORS_DDL}, shard long, bins array<long>",
            _PROBES_PER_TASK // 16,
        )

        def search_shard(query_block: pa.Table, rows: pa.Table) -> Columns:
            row_bins = rows["bin"].to_numpy()
            probed_bins = pc.list_flatten(query_block["bins"]).to_numpy()
            query_idx = np.repeat(
                np.arange(len(query_block)),
                pc.list_value_length(query_block["bins"]).to_numpy(),
            )
            groups = [
                (query_idx[probed_bins == bin_id], np.flatnonzero(row_bins == bin_id))
                for bin_id in np.unique(row_bins)
            ]
            return _search_top_k(query_block, rows, k, groups).columns

        hits = _cogroup_in_blocks(
            "shard",
            probes,
            block_queries,
            self.rows,
            self._shard_rows,
            search_shard,
            _HITS_DDL,
        )
        return _rank_hits(hits, k).select("query_id", "rank", "vec_id", "score")

    def _descended(self, vectors: DataFrame, subtrees: DataFrame) -> DataFrame:
        """Assign each vector to a leaf of its current bin's subtree, recording the current bin as `parent`."""
        bins_per_shard = self._bins_per_shard

        def assign_leaves(block: pa.Table, subtree: pa.Table) -> Columns:
            leaves = _deserialize_tree(subtree).leaves_of(
                _normalize_vectors(block["embedding"])
            )
            return (
                block["vec_id"],
                block["embedding"],
                block["bin"],
                *_locate_leaves(subtree, leaves, bins_per_shard),
            )

        schema = f"{_VECTORS_DDL}, parent long, bin long, shard long"
        return _cogroup_in_blocks(
            "bin", vectors, _ROWS_PER_TRAVERSAL, subtrees, 1, assign_leaves, schema
        )

    def _routes(self, queries: DataFrame, visits: int) -> DataFrame:
        """Return each query with a priority `queue` of its nearest `visits` bins.

        At each level, a bin that has a subtree is replaced by that subtree's nearest bins.
        """
        bins_per_shard = self._bins_per_shard

        def find_nearest_bins(block: pa.Table, subtree: pa.Table) -> Columns:
            tree = _deserialize_tree(subtree)
            vectors = _normalize_vectors(block["embedding"])
            nearest = np.array(
                [
                    list(islice(tree.best_bins_first(vector), visits))
                    for vector in vectors
                ]
            )
            leaves, distances = nearest.reshape(-1, 2).T
            bins, shards = _locate_leaves(subtree, leaves, bins_per_shard)
            inner_bins = (
                subtree["inner_bins"][0].as_py()
                if "inner_bins" in subtree.column_names
                else None
            )
            fields = {
                "distance": distances,
                "bin": bins,
                "shard": shards,
                "is_inner": np.isin(bins, inner_bins or []),
            }
            queues = to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.arange(0, len(bins) + 1, nearest.shape[1]),
            )
            return block["vec_id"], block["embedding"], queues

        def expand_bins(probes: DataFrame, subtrees: DataFrame) -> DataFrame:
            return _cogroup_in_blocks(
                "bin",
                probes,
                max(1, _PROBES_PER_TASK // visits),
                subtrees,
                1,
                find_nearest_bins,
                _QUEUES_DDL,
            )

        routes = expand_bins(queries, self._levels[0])
        inner_entries, leaf_entries = (
            expr(f"filter(queue, entry -> entry.is_inner = {flag})")
            for flag in (True, False)
        )
        merged_queue = F.slice(
            sort_array(flatten(collect_list("queue"))), 1, visits
        ).alias("queue")
        for subtrees in self._levels[1:]:
            routes = materialize(routes, "query-queues")
            expanded = expand_bins(
                routes.select(
                    "vec_id", "embedding", explode(inner_entries["bin"]).alias("bin")
                ),
                subtrees,
            )
            combined = routes.withColumn("queue", leaf_entries).unionByName(
                expanded.drop("embedding"), allowMissingColumns=True
            )
            routes = combined.groupBy("vec_id").agg(
                F.max("embedding").alias("embedding"), merged_queue
            )
        return routes

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        broadcast_queries = broadcast_with_code(
            self._spark, _group_by_dimension(queries)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits = _HITS_SCHEMA.empty_table()
            for batch in iter_slices(batches, _VALUES_PER_SLICE):
                for dim, rows in _group_by_dimension(pa.table(batch)).items():
                    if query_block := broadcast_queries.value.get(dim):
                        all_pairs = [
                            (np.arange(len(query_block)), np.arange(len(rows)))
                        ]
                        top_hits = _take_top_k(
                            pa.concat_tables(
                                [
                                    top_hits,
                                    _search_top_k(query_block, rows, k, all_pairs),
                                ]
                            ),
                            k,
                        )
            yield from top_hits.to_batches()

        return _rank_hits(self.rows.mapInArrow(scan_partition, _HITS_DDL), k)


def _assign_root_bins(vectors: DataFrame) -> DataFrame:
    """Deduplicate valid vectors by id and assign each to the root `bin` for its dimension."""
    deduplicated = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return materialize(
        deduplicated.withColumn("bin", size("embedding").cast("long")), "vectors"
    )


def _fit_subtrees(
    vectors: DataFrame, sample_numbers: int, branching: int, leaf_size: int
) -> DataFrame:
    """Fit a k-means tree per `bin`. Each bin's smallest id is always sampled, so no sample is empty."""
    output_schema = arrow_schema(_SUBTREES_DDL)

    def fit(sample: pa.Table) -> pa.Table:
        tree = KMeansTree.fit(
            _normalize_vectors(sample.sort_by("vec_id")["embedding"]),
            branching,
            leaf_size,
        )
        key_columns = sample["parent"][:1], sample["bin"][:1]
        return pa.table(
            [*key_columns, [tree.centres.ravel()], [tree.firsts], [tree.children]],
            schema=output_schema,
        )

    sampling_interval = ceil(F.sum(size("embedding")) / sample_numbers).alias("one_in")
    rates = materialize(
        vectors.groupBy("bin").agg(
            sampling_interval, F.min("vec_id").alias("smallest")
        ),
        "sampling-rates",
    )
    is_sampled = (pmod(xxhash64("vec_id", "bin"), "one_in") == 0) | (
        col("vec_id") == col("smallest")
    )
    return (
        broadcast_or_salt(vectors, rates, "bin", ["vec_id"])
        .filter(is_sampled)
        .groupBy("bin")
        .applyInArrow(fit, _SUBTREES_DDL)
    )


def _with_inner_bins(parent_level: DataFrame, child_level: DataFrame) -> DataFrame:
    """Add `inner_bins` to each subtree, listing its bins that have a subtree on the next level."""
    inner_bins = (
        child_level.groupBy("parent").agg(collect_list("bin")).toDF("bin", "inner_bins")
    )
    return materialize(parent_level.join(inner_bins, "bin", "left"), "subtrees")


def _explode_shard_probes(routes: pa.RecordBatch) -> Columns:
    """Explode each query's queue into one row per shard, with the bins to probe in that shard."""
    entries = routes["queue"].flatten()
    query_idx = np.repeat(
        np.arange(len(routes)), pc.list_value_length(routes["queue"]).to_numpy()
    )
    order = np.lexsort([entries.field("shard").to_numpy(), query_idx])
    shards = entries.field("shard").to_numpy()[order]
    starts = np.flatnonzero(run_starts(query_idx) | run_starts(shards))
    bins = to_list_array(
        entries.field("bin").take(order), np.append(starts, len(order))
    )
    return (
        routes["vec_id"].take(query_idx[starts]),
        routes["embedding"].take(query_idx[starts]),
        shards[starts],
        bins,
    )


def _deserialize_tree(subtree: pa.Table) -> KMeansTree:
    firsts = subtree["firsts"][0].as_py()
    children = subtree["children"][0].as_py()
    return KMeansTree(
        subtree["centres"][0].values.to_numpy().reshape(len(firsts), -1),
        firsts,
        children,
    )


def _locate_leaves(
    subtree: pa.Table, leaves: np.ndarray, bins_per_shard: int
) -> list[np.ndarray]:
    """Return the bin ids and shard ids for the given leaves of a subtree."""
    parent_hash, leaves = splitmix64_mix(
        subtree["bin"].to_numpy().view(np.uint64)
    ), leaves.astype(np.uint64)
    return [
        splitmix64_mix(parent_hash + local_ids).view(np.int64)
        for local_ids in (leaves, leaves // np.uint64(bins_per_shard))
    ]


def _cogroup_in_blocks(
    key: str,
    left: DataFrame,
    left_block_size: int,
    right: DataFrame,
    right_block_size: int,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func` to every pair of left and right blocks. Block sizes are approximate.

    Rows are hashed into blocks by `vec_id`, which a side needs if it can have multiple rows per key. Each side is
    replicated once per block of the other side.
    """
    tagged_keys = left.select(key, lit(True).alias("is_guest")).union(
        right.select(key, lit(False))
    )
    left_blocks = count_if("is_guest") / left_block_size
    right_blocks = count_if(~col("is_guest")) / right_block_size
    grids = tagged_keys.groupBy(key).agg(
        ceil(left_blocks).alias("row"), ceil(right_blocks).alias("column")
    )
    grids = materialize(grids.filter(least("row", "column") > 0), "meetings")
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    output_schema = arrow_schema(schema)

    def group_by_block(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        id_col = "vec_id" if "vec_id" in df.columns else key
        salted = broadcast_or_salt(df, grids, key, [id_col]).withColumn(
            salt_col, pmod(xxhash64(id_col), salt_col)
        )
        salted = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Set the partition count explicitly because the rows are small but expensive to process.
        return salted.repartition(shuffle_partitions, key, "row", "column").groupBy(
            key, "row", "column"
        )

    def apply_func(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            pa.table(list(func(left_block, right_block)), schema=output_schema)
            if left_block and right_block
            else output_schema.empty_table()
        )

    return (
        group_by_block(left, "row", "column")
        .cogroup(group_by_block(right, "column", "row"))
        .applyInArrow(apply_func, schema)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _group_by_dimension(vectors: pa.Table) -> dict[int, pa.Table]:
    dims = pc.list_value_length(vectors["embedding"])
    return {
        dim: vectors.filter(pc.equal(dims, dim)) for dim in pc.unique(dims).to_pylist()
    }


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(embeddings):
        return np.zeros((0, 1))
    vectors = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_top_k(
    queries: pa.Table,
    rows: pa.Table,
    k: int,
    groups: list[tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Return the top `k` rows per query. Each group pairs query indices with the row indices to score against."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vectors = _normalize_vectors(queries["embedding"])
    row_vectors = _normalize_vectors(rows["embedding"])
    bins = rows["bin"].to_numpy()
    hits = [_HITS_SCHEMA.empty_table()]
    top_scores = np.full((len(queries), k), -2.0)
    for group_query_idx, group_row_idx in groups:
        batch_size = max(1, _SCORES_PER_BATCH // len(group_row_idx))
        for batch_idx in (
            group_query_idx[start : start + batch_size]
            for start in range(0, len(group_query_idx), batch_size)
        ):
            scores = query_vectors[batch_idx] @ row_vectors[group_row_idx].T
            scores[query_ids[batch_idx, None] == row_ids[group_row_idx]] = -np.inf
            top_scores[batch_idx] = np.partition(
                np.hstack([top_scores[batch_idx], scores]), -k, axis=1
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                scores >= top_scores[batch_idx, :1] - _ROUNDING_TOLERANCE
            )
            query_idx = batch_idx[query_idx]
            row_idx = group_row_idx[row_idx]
            exact_scores = (query_vectors[query_idx] * row_vectors[row_idx]).sum(axis=1)
            hits.append(
                _take_top_k(
                    pa.table(
                        [
                            query_ids[query_idx],
                            row_ids[row_idx],
                            bins[row_idx],
                            exact_scores,
                        ],
                        schema=_HITS_SCHEMA,
                    ),
                    k,
                )
            )
    return _take_top_k(pa.concat_tables(hits), k)


def _take_top_k(hits: pa.Table, k: int) -> pa.Table:
    hits = hits.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    positions = np.arange(len(hits))
    return hits.filter(
        positions
        - np.maximum.accumulate(positions * run_starts(hits["query_id"].to_numpy()))
        < k
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)
