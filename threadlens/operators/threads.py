"""Join comments to their posts and reconstruct reply trees."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substr,
    when,
)

from threadlens.operators.joins import join_lookup, prefilter
from threadlens.operators.ranking import is_top_level
from threadlens.operators.snapshots import union_listings
from threadlens.scratch import IterationCheckpoint, materialize

# Reddit's type prefix for comment ids in references such as `parent_id`.
COMMENT_PREFIX = "t1_"


def attach_post_context(
    comments: DataFrame, posts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the post's `subreddit` and `category` to each comment. Use a 'left' join to keep unmatched comments."""
    context = posts.select(col("id").alias("post_id"), "subreddit", "category")
    return join_lookup(
        comments.drop("subreddit", "category"),
        context,
        "post_id",
        spread_by=["id"],
        how=how,
    )


def parent_comment_id() -> Column:
    """Return the parent comment's id, or null for a top-level comment or a malformed `parent_id`."""
    parent_id = col("parent_id")
    has_comment_parent = ~is_top_level() & parent_id.startswith(COMMENT_PREFIX)
    return when(has_comment_parent, substr(parent_id, lit(len(COMMENT_PREFIX) + 1)))


def reply_trees(comments: DataFrame) -> DataFrame:
    """Compute each comment's `root_id`, `depth` from the root, `status` and `tree_size`.

    The status is 'complete' if the root is a top-level comment and 'broken' if the root's parent is missing.
    It is 'cycle' if the parent chain leads into a cycle, in which case the other three columns are null.

    Uses pointer jumping: each iteration replaces a comment's ancestor pointer with that ancestor's pointer, so
    a chain of length n takes log2(n) iterations. Each iteration shuffles and writes only unresolved comments
    and their targets. An ancestor with very many descendants is handled like any skewed join key.
    """
    parent_id = parent_comment_id()
    is_resolved = col("status").isNotNull()
    links = comments.select(
        "id",
        parent_id.alias("target"),
        col("id").alias("last_known"),
        lit(0).alias("depth"),
        when(is_top_level(), "complete")
        .when(parent_id.isNull(), "broken")
        .alias("status"),
        lit(False).alias("settled_earlier"),
    )
    checkpoints = []
    resolved = []
    prev_pending_count = math.inf
    while True:
        checkpoints.append(IterationCheckpoint(comments.sparkSession, "reply-links"))
        links, pending_count = _checkpoint_and_count_pending(links, checkpoints[-1])
        resolved.append(links.filter(is_resolved & ~col("settled_earlier")))
        # The pending comment nearest a root always resolves, so no progress means the rest lead into cycles.
        if pending_count in (0, prev_pending_count):
            break
        links = _jump_pointers(links)
        prev_pending_count = pending_count

    cycles = links.filter(~is_resolved).select("id", lit("cycle").alias("status"))
    trees = union_listings([*resolved, cycles]).select(
        "id", col("last_known").alias("root_id"), "depth", "status"
    )
    trees = materialize(trees, "reply-trees")
    for checkpoint in checkpoints:
        checkpoint.discard()
    sizes = trees.groupBy("root_id").agg(count("*").alias("tree_size"))
    return join_lookup(trees, sizes, "root_id", spread_by=["id"], how="left").select(
        *trees.columns, "tree_size"
    )


def _jump_pointers(links: DataFrame) -> DataFrame:
    """Run one pointer-jumping step. `last_known` is the ancestor `depth` levels up and the child of `target`.

    Every new target was already a target, so resolved comments that are no longer referenced can be dropped.
    """
    pending = links.filter(col("status").isNull())
    targets = prefilter(links, pending.select(col("target").alias("id")))
    ancestors = targets.select(col("id").alias("target"), struct("*").alias("theirs"))
    updated = join_lookup(
        pending, ancestors, "target", spread_by=["id"], how="left"
    ).select(
        "id",
        "theirs.target",
        coalesce("theirs.last_known", "last_known").alias("last_known"),
        coalesce(col("depth") + 1 + col("theirs.depth"), "depth").alias("depth"),
        when(col("theirs").isNull(), "broken")
        .otherwise(col("theirs.status"))
        .alias("status"),
        "settled_earlier",
    )
    return updated.unionByName(
        targets.dropna(subset="status").withColumn("settled_earlier", lit(True))
    )


def _checkpoint_and_count_pending(
    links: DataFrame, copy: IterationCheckpoint
) -> tuple[DataFrame, int]:
    """Checkpoint the links to truncate lineage, and count the unresolved comments."""
    observation = Observation()
    observed = links.observe(
        observation, count_if(col("status").isNull()).alias("waiting")
    )
    return copy.save(observed), observation.get["waiting"]
