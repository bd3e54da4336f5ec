"""Find connected components of similar sets from candidate buckets, without generating all pairs in a bucket.

Every member is compared with the most central member of its bucket, which links a group of duplicates in linear time.
Only buckets that still span several components need more work. Their sets go through exact prefix, position and bitmap
filters, and only the remaining pairs are intersected. Any two similar sets that share a bucket therefore end up in
the same component, regardless of bucket size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from threadlens.llm.components import (
    NARROW_ROWS_PER_SHARD,
    connected_components,
    salted_join,
)
from threadlens.llm.prefix_filter import (
    candidate_pairs,
    build_prefixes,
    meets_jaccard_threshold,
)
from threadlens.operators.joins import prefilter
from threadlens.scratch import materialize

# Each set counts as at least `_ITEMS_PER_SET` items, which also bounds the number of sets in a block.
_ITEMS_PER_BLOCK, _ITEMS_PER_SET = 20_000, 100


def with_representatives(df: DataFrame) -> DataFrame:
    """Add `id`, the smallest `doc_id` among rows with the same `digest`. Null digests never match."""
    groups = (
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), count("*").alias("rows"))
    )
    duplicates = groups.filter(col("rows") > 1).drop("rows")
    return salted_join(df, duplicates, "digest", ["doc_id"], "left").withColumn(
        "id", coalesce("id", "doc_id")
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` from `find_similarity_components` to the output of `with_representatives`."""
    return salted_join(df, components, "id", ["doc_id"], "left").withColumn(
        "component", _component_or_id()
    )


def filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Keep the (`bucket`, `id`) rows whose bucket has multiple members, and add the bucket size as `population`."""
    buckets = postings.groupBy("bucket").agg(count("*").alias("population"))
    shared_buckets = materialize(
        buckets.filter(col("population") > 1), "crowded-buckets"
    )
    postings = prefilter(postings, shared_buckets.select("bucket"))
    members = salted_join(
        postings, shared_buckets, "bucket", ["id"], counted_in="population"
    )
    return materialize(members, "bucket-members")


def find_similarity_components(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each `id` linked to a smaller one, directly or transitively, with the smallest as its `component`.

    `members` comes from `filter_shared_buckets`, and `sets` holds the distinct `items` of each member id. A link
    requires a Jaccard similarity of at least `threshold` on these full sets.
    """
    # An original shares more buckets with its edited copies than they share with each other.
    centrality = members.withColumn(
        "company", F.sum("population").over(Window.partitionBy("id"))
    )
    centres = centrality.groupBy("bucket").agg(
        F.max(struct("company", "id")).alias("centre")
    )
    non_centres = salted_join(members, centres, "bucket", ["id"]).filter(
        col("id") != col("centre.id")
    )
    non_centres = materialize(non_centres, "bucket-followers")
    centre_pairs = non_centres.select("id", col("centre.id").alias("other"))
    components = connected_components(
        _verify_candidate_pairs(centre_pairs, sets, threshold)
    )

    clustered = non_centres.filter(col("population") > 2).join(components, "id", "left")
    clustered = materialize(
        clustered.withColumn("component", _component_or_id()), "classed-members"
    )
    bucket_flags = clustered.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = salted_join(
        clustered, bucket_flags.filter("mixed"), "bucket", ["id"]
    ).groupBy("id", "component")
    unresolved = materialize(
        unresolved.agg(F.max("centre")["id"].alias("home")), "unsettled-sets"
    )
    if unresolved.isEmpty():
        return components
    sets = prefilter(sets, unresolved.select("id"))
    pairs = materialize(
        candidate_pairs(
            build_prefixes(sets, threshold).join(unresolved, "id"), threshold
        ),
        "open-pairs",
    )
    if pairs.isEmpty():
        return components
    return connected_components(
        _find_cross_component_links(pairs, unresolved, sets, threshold).union(
            components
        )
    )


def _component_or_id() -> Column:
    return coalesce("component", "id")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the (`id`, `other`) pairs whose full sets meet `threshold`. A size filter avoids needless intersections."""
    pairs = materialize(pairs.distinct(), "candidate-pairs")
    other_sets = sets.select(
        col("id").alias("other"), col("items").alias("other_items")
    )
    joined = salted_join(pairs, other_sets, "other", ["id"]).join(sets, "id")
    sizes = size("items"), size("other_items")
    overlap = size(array_intersect("items", "other_items"))
    is_similar = meets_jaccard_threshold(
        least(*sizes), *sizes, threshold
    ) & meets_jaccard_threshold(overlap, *sizes, threshold)
    return joined.filter(is_similar).select("id", "other")


def _find_cross_component_links(
    pairs: DataFrame, members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between the components of the pairs whose full sets meet `threshold`.

    An outlier at the edge of a cluster is paired with many of its members. Sets with the same `home` (bucket centre)
    are therefore grouped into bounded-size blocks, so its set is shuffled once per block rather than once per pair.
    """
    paired_ids = pairs.select(explode(array("id", "other")).alias("id"))
    paired_sets = materialize(
        prefilter(sets, paired_ids).join(members, "id"), "paired-sets"
    )
    total_items = F.sum(greatest(size("items"), lit(_ITEMS_PER_SET)))
    block_counts = paired_sets.groupBy("home").agg(
        ceil(total_items / _ITEMS_PER_BLOCK).alias("blocks")
    )
    block_key = struct("home", pmod(xxhash64("id"), "blocks").alias("number"))
    assigned_sets = salted_join(paired_sets, block_counts, "home", ["id"]).withColumn(
        "block", block_key
    )
    blocks = assigned_sets.groupBy("block").agg(
        collect_list(struct("id", "component", "items")).alias("residents")
    )

    block_lookup = assigned_sets.select(col("id").alias("other"), "block")
    probes = salted_join(
        pairs, block_lookup, "other", ["id"], rows_per_shard=NARROW_ROWS_PER_SHARD
    ).groupBy("id", "block")
    probes = materialize(
        probes.agg(collect_set("other").alias("partners")), "block-visits"
    ).join(paired_sets, "id")
    candidates = F.filter(
        "residents", lambda member: array_contains("partners", member["id"])
    )
    joined = salted_join(probes, blocks, "block", ["id"]).select(
        "component", "items", explode(candidates).alias("other")
    )
    overlap = size(array_intersect("items", "other.items"))
    similar_pairs = joined.filter(
        meets_jaccard_threshold(overlap, size("items"), size("other.items"), threshold)
    )
    return (
        similar_pairs.select("component", "other.component")
        .toDF("id", "other")
        .distinct()
    )
