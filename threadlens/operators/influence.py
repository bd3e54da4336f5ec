"""Author influence, computed as PageRank on the reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.functions.authors import is_author
from threadlens.operators.joins import SaltedFacts, join_lookup
from threadlens.operators.ranking import is_top_level
from threadlens.operators.threads import parent_comment_id
from threadlens.scratch import IterationCheckpoint, materialize

DAMPING = 0.85
_ITERATIONS_PER_CHECKPOINT = 4


def reply_links(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count `replies` from each `source` author to each `target` author, excluding self-replies."""
    post_prefix = lit("post:")
    comment_prefix = lit("comment:")
    parent_authors = (
        posts.select(concat(post_prefix, "id"), "author")
        .union(comments.select(concat(comment_prefix, "id"), "author"))
        .toDF("answered", "target")
        .filter(is_author(col("target")))
    )
    parent_key = when(is_top_level(), concat(post_prefix, "post_id")).otherwise(
        concat(comment_prefix, parent_comment_id())
    )
    replies = comments.select("id", parent_key, "author").toDF(
        "id", "answered", "source"
    )
    return (
        join_lookup(
            replies.filter(is_author(col("source"))),
            parent_authors,
            "answered",
            spread_by=["id"],
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("replies"))
    )


def author_influence(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the PageRank of every author in `reply_links`, each with a relative error of at most `tolerance`.

    Dangling nodes (authors who reply to nobody) distribute their rank uniformly, so the solution of
    `rank = base + damping * inflow` is proportional to PageRank for any constant base. This avoids a global
    sum in every iteration. The base is rebalanced only at checkpoints, which speeds up convergence. If no rank
    changes by more than `e * base` in an iteration, the relative error against that solution is at most `e`,
    and about twice that after normalizing the ranks to sum to one.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    edges = materialize(edges, "reply-graph")
    authors = materialize(_count_replies(edges), "reply-counts")
    out_degrees = authors.select(col("author").alias("source"), "replies_sent")
    edge_weights = join_lookup(
        edges, out_degrees, "source", spread_by=["target"]
    ).select("source", "target", (col("replies") / col("replies_sent")).alias("share"))
    salted_edges = SaltedFacts(
        materialize(edge_weights, "reply-shares"), "source", spread_by=["target"]
    )

    ranks = authors.withColumn("rank", lit(1.0))
    base = 1 - DAMPING
    checkpoint = IterationCheckpoint(edges.sparkSession, "ranks")
    while True:
        ranks, metrics = _checkpoint_with_metrics(
            _iterate_pagerank(authors, salted_edges, ranks, base), checkpoint
        )
        if not metrics["authors"] or metrics["change"] <= base * tolerance / (
            2 + tolerance
        ):
            break
        base = (metrics["rank"] - DAMPING * metrics["passed_on"]) / metrics["authors"]
    influence = col("rank") / lit(metrics["rank"]).cast("double")
    return ranks.select(*authors.columns, influence.alias("influence"))


def _count_replies(edges: DataFrame) -> DataFrame:
    replies = col("replies")
    zero = lit(0).cast("bigint")
    endpoints = explode_non_null(
        make_struct(author=col("source"), sent=replies, received=zero),
        make_struct(author=col("target"), sent=zero, received=replies),
    )
    totals = [
        F.sum("sent").alias("replies_sent"),
        F.sum("received").alias("replies_received"),
    ]
    return edges.select(endpoints).groupBy("author").agg(*totals)


def _iterate_pagerank(
    authors: DataFrame, salted_edges: SaltedFacts, ranks: DataFrame, base: float
) -> DataFrame:
    """Run the iterations between two checkpoints. Return every author's rank and its `change` in the last iteration."""

    def update_ranks(current_ranks: DataFrame) -> DataFrame:
        """Return the next ranks of authors with incoming edges. All other authors implicitly have rank `base`."""
        source_ranks = current_ranks.select(col("author").alias("source"), "rank")
        inflow = F.sum(col("share") * coalesce("rank", lit(base)))
        return (
            salted_edges.join(source_ranks, "left")
            .groupBy(col("target").alias("author"))
            .agg((base + DAMPING * inflow).alias("rank"))
        )

    for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
        ranks = update_ranks(ranks)
    return (
        authors.join(ranks.toDF("author", "previous"), "author", "left")
        .join(update_ranks(ranks), "author", "left")
        .fillna(base, ["previous", "rank"])
        .withColumn("change", F.abs(col("rank") - col("previous")))
    )


def _checkpoint_with_metrics(
    ranks: DataFrame, checkpoint: IterationCheckpoint
) -> tuple[DataFrame, dict[str, float]]:
    observation = Observation()
    observed_ranks = ranks.observe(
        observation,
        count("*").alias("authors"),
        F.sum("rank").alias("rank"),
        F.sum(when(col("replies_sent") > 0, col("rank"))).alias("passed_on"),
        F.max("change").alias("change"),
    )
    return checkpoint.save(observed_ranks), observation.get
