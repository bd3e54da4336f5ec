"""Distributed connected components for graphs too large to fit on a single machine."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from threadlens.operators.joins import MAX_HOT_KEYS, MAX_SHARDS
from threadlens.scratch import IterationCheckpoint

# Target rows per task for a single key. Wide rows contain a text or a full shingle set.
WIDE_ROWS_PER_SHARD = 128
NARROW_ROWS_PER_SHARD = 8192


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = WIDE_ROWS_PER_SHARD,
    counted_in: str | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys (large duplicate groups, component hubs) across many tasks.

    These operators chain dozens of such joins, so hot keys are inlined in the query plan to avoid a broadcast
    join on either side. The join is the same whether or not any key is hot. Key counts are computed from `facts`
    first, unless `counted_in` names a column of `lookup` that already holds them.
    """
    key_hash = xxhash64(col(key).cast(facts.schema[key].dataType))
    counts = (
        lookup.select(key_hash, counted_in)
        if counted_in
        else facts.groupBy(key_hash).count()
    )
    shard_count = _shard_count(counts.toDF("_key", "count"), rows_per_shard)
    shards = col("_shards")
    facts, lookup = (
        df.withColumn("_key", key_hash).withColumn("_shards", shard_count)
        for df in (facts, lookup)
    )
    salted_facts = facts.withColumn("_shard", pmod(xxhash64(*spread_by), shards))
    replicated_lookup = lookup.withColumn(
        "_shard", explode(sequence(lit(0), shards - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "_shard"], how).drop(
        "_key", "_shards", "_shard"
    )


def _shard_count(counts: DataFrame, rows_per_shard: int) -> Column:
    """Build an expression for the number of shards per `_key`, rounded up to a power of two."""
    hot_keys = defaultdict(list)
    for key_hash, count in (
        counts.filter(col("count") > rows_per_shard)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    ):
        hot_keys[min(1 << (count // rows_per_shard).bit_length(), MAX_SHARDS)].append(
            f"{key_hash}L"
        )
    cases = " ".join(
        f"WHEN _key IN ({', '.join(hashes)}) THEN {shards}L"
        for shards, hashes in hot_keys.items()
    )
    return expr(f"CASE {cases} ELSE 1L END" if cases else "1L")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (`id`, `other`) edges, return each `id` connected to a smaller one, with the smallest as `component`.

    Edges point from the larger id to the smaller. In each iteration, a node keeps only its minimum target,
    links its other targets to that minimum, then advances to that target's own minimum (pointer jumping).
    Path lengths halve until the graph is a star forest.
    """
    checkpoint = IterationCheckpoint(pairs.sparkSession, "components")
    directed_edges = pairs.select(
        greatest("id", "other").alias("id"), least("id", "other").alias("target")
    )
    edges = checkpoint.save(directed_edges.filter(col("id") != col("target")))
    while not _is_star_forest(edges):
        parents = edges.groupBy("id").agg(F.min("target").alias("lowest"))
        relinked = salted_join(edges, parents, "id", ["target"]).filter(
            col("target") != col("lowest")
        )
        grandparents = parents.toDF("lowest", "further")
        shortcuts = salted_join(parents, grandparents, "lowest", ["id"], "left")
        shortcuts = shortcuts.select(
            "id", coalesce("further", "lowest").alias("target")
        )
        edges = checkpoint.save(
            shortcuts.union(relinked.select("target", "lowest")).distinct()
        )
    return edges.toDF("id", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(posexplode(array("id", "target")).alias("side", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return node_stats.filter((col("side") == 0) & (col("links") > 1)).count() == 0
