"""Prune set-similarity join candidates without computing intersections. No filter produces false negatives.

With items sorted by ascending frequency, similar sets must share a prefix item (prefix filter; Chaudhuri et al.
2006), and its position bounds their overlap (positional filter; Xiao et al. 2008). Item bitmaps then give a lower
bound on their difference (bitmap filter; Sandes et al. 2020). Pages built from the same template are therefore
paired only on their non-template content, at a cost of a few machine words each.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from threadlens.llm.components import NARROW_ROWS_PER_SHARD, salted_join
from threadlens.operators.joins import prefilter
from threadlens.scratch import materialize

_BITMAP_WORDS = 16

# Sets that share an item are compared in tiles of roughly this many rows per side.
_TILE = 1024


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    """Check whether two sets with this overlap reach a Jaccard similarity of `threshold`, using integer arithmetic."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    overlap = overlap.cast("long")
    return (
        overlap * ratio.denominator >= (size + other_size - overlap) * ratio.numerator
    )


def build_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the `id`, `size`, `shared` items (rarest first) and `prefix` of each set that may match another.

    Items unique to one set would sort first, so they are omitted and the prefix is shortened accordingly.
    """
    # The checksum distinguishes different sets that have the same id.
    with_checksum = sets.select(
        "id", F.size("items").alias("size"), F.hash("items").alias("checksum"), "items"
    )
    entries = with_checksum.select(
        "id", "size", "checksum", explode("items").alias("item")
    )
    counts = materialize(
        entries.groupBy("item").count().filter(col("count") > 1), "shared-items"
    )
    entries = prefilter(entries, counts.select("item"))
    with_counts = salted_join(
        entries,
        counts,
        "item",
        ["id"],
        rows_per_shard=NARROW_ROWS_PER_SHARD,
        counted_in="count",
    )
    items_by_frequency = array_distinct(
        sort_array(collect_list(struct("count", "item")))["item"]
    )
    sorted_sets = (
        with_counts.groupBy("id", "size", "checksum")
        .agg(items_by_frequency.alias("shared"))
        .drop("checksum")
    )
    prefix_length = F.size("shared") - ceil(col("size") * threshold - 1e-9) + 1
    return sorted_sets.filter(prefix_length > 0).withColumn(
        "prefix", F.slice("shared", 1, prefix_length)
    )


def candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return distinct (`id`, `other`) candidate pairs from `build_prefixes` output with an added `component` column.

    Sets in the same connected component are never paired. For each item, only sets outside its largest component
    are on the probe side of the join, so the cost of an already connected duplicate cluster is linear in its size.
    """
    entries = _get_candidate_entries(prefixes, threshold)
    is_probe = col("component") != col("largest")
    num_probe_tiles, num_index_tiles = (
        ceil(col(name) / _TILE) for name in ("strays", "holders")
    )
    shuffle_partitions = int(
        prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def partition_by_tile(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(xxhash64("id"), num_salts))
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), num_replicas - 1))
        )
        # Set the partition count explicitly because the rows are small but expensive to process.
        return replicated.repartition(shuffle_partitions, "item", "row", "column")

    left = partition_by_tile(
        entries.filter(is_probe), "row", num_probe_tiles, "column", num_index_tiles
    ).alias("one")
    right = partition_by_tile(
        entries, "column", num_index_tiles, "row", num_probe_tiles
    ).alias("other")

    def col_pair(name: str) -> tuple[Column, Column]:
        return col(f"one.{name}"), col(f"other.{name}")

    join_condition = F.expr(
        """one.item = other.item AND one.row = other.row AND one.column = other.column
        AND one.component != other.component AND (one.id < other.id OR other.component = other.largest)
        AND (one.previous = other.previous) IS NOT TRUE"""
    )
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(one.bits_{i} ^ other.bits_{i})" for i in range(_BITMAP_WORDS)
        )
    )
    positional_filter = meets_jaccard_threshold(
        least(*col_pair("rest")), *col_pair("size"), threshold
    )
    bitmap_filter = meets_jaccard_threshold(
        shiftright(sum(col_pair("n_shared")) - hamming_distance, 1),
        *col_pair("size"),
        threshold,
    )
    return (
        left.join(right, join_condition & positional_filter & bitmap_filter)
        .select(*col_pair("id"))
        .toDF("id", "other")
        .distinct()
    )


def _get_candidate_entries(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of the prefix items that may be a set's first match with a set in another component.

    Each row has the set's preceding item (`previous`) and remaining item count (`rest`), plus the item's set count
    (`holders`), its largest component (`largest`) and the number of sets outside that component (`strays`).
    """
    hashed = prefixes.withColumn(
        "hashes", transform("shared", lambda item: xxhash64(item))
    )
    with_bitmaps = hashed.select(
        "id",
        "component",
        "size",
        F.size("shared").alias("n_shared"),
        "prefix",
        *_build_bitmap(),
    )
    entries = materialize(with_bitmaps, "prefixes").select(
        "*", posexplode("prefix").alias("position", "item")
    )
    positional_cols = {
        "rest": col("n_shared") - col("position"),
        "previous": get("prefix", col("position") - 1),
    }
    entries = entries.withColumns(positional_cols).drop("prefix", "position")

    # Skip items that have the same predecessor in every set, since that earlier item already covers their pairs.
    predecessor = coalesce("previous", xxhash64("id"))
    component_stats = entries.groupBy("item", "component").agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.min(predecessor).alias("low"),
        F.max(predecessor).alias("high"),
    )
    item_stats = component_stats.groupBy("item").agg(
        F.sum("holders").alias("holders"),
        (F.sum("holders") - F.max("holders")).alias("strays"),
        F.max(struct("holders", "component"))["component"].alias("largest"),
        F.min("smallest").alias("smallest"),
        (F.min("low") < F.max("high")).alias("may_be_first"),
    )
    candidate_items = materialize(
        item_stats.filter((col("strays") > 0) & col("may_be_first")), "contested-items"
    )
    entries = prefilter(entries, candidate_items.select("item"))
    with_stats = salted_join(
        entries,
        candidate_items,
        "item",
        ["id"],
        rows_per_shard=NARROW_ROWS_PER_SHARD,
        counted_in="holders",
    )
    can_meet_threshold = meets_jaccard_threshold(
        col("rest"), col("size"), col("smallest"), threshold
    )
    return materialize(with_stats.filter(can_meet_threshold), "prefix-index")


def _build_bitmap() -> list[Column]:
    """Build bitmap columns by flipping one bit per value in `hashes`.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference.
    """
    flip_template = "if(shiftright(hash, 6) & {last} = {word}, bits ^ shiftleft(1L, int(hash & 63)), bits)"
    word_exprs = (
        flip_template.format(last=_BITMAP_WORDS - 1, word=i)
        for i in range(_BITMAP_WORDS)
    )
    return [
        F.expr(f"aggregate(hashes, 0L, (bits, hash) -> {expr}) AS bits_{i}")
        for i, expr in enumerate(word_exprs)
    ]
