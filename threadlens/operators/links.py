"""Track how shared links spread across subreddits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, struct, when

from threadlens.functions.times import epoch_to_timestamp
from threadlens.operators.taxonomy import subreddit_join_key


def link_spread(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Summarize link posts by `url`: first post, reach, seconds to reach a second subreddit, and engagement.

    Comments are pre-aggregated per post and posts per subreddit to avoid skew: a viral link has only one
    row per subreddit by the time rows are grouped by URL.
    """
    comment_counts = comments.groupBy(col("post_id").alias("id")).agg(
        count("*").alias("comments")
    )
    subreddit_stats = (
        posts.filter(~col("is_self") & (col("url") != ""))
        .join(comment_counts, "id", "left")
        .groupBy("url", subreddit_join_key().alias("community"))
        .agg(
            count("*").alias("posts"),
            F.min(struct("created_utc", "id", "subreddit")).alias("first"),
            F.sum("score").alias("score"),
            F.sum("comments").alias("comments"),
        )
    )
    first_seen_at = when(col("community").isNotNull(), col("first.created_utc"))
    arrival_rank = row_number().over(
        Window.partitionBy("url").orderBy(first_seen_at.asc_nulls_last())
    )
    first_arrival, second_arrival = (
        F.max(when(col("turn") == rank, first_seen_at)) for rank in (1, 2)
    )
    first_post = F.min("first")
    return (
        subreddit_stats.withColumn("turn", arrival_rank)
        .groupBy("url")
        .agg(
            F.sum("posts").alias("post_count"),
            count("community").alias("subreddit_count"),
            first_post["id"].alias("first_post_id"),
            first_post["subreddit"].alias("first_subreddit"),
            epoch_to_timestamp(first_post["created_utc"]).alias("first_posted"),
            (second_arrival - first_arrival).alias("spread_seconds"),
            coalesce(F.sum("score"), lit(0)).alias("total_score"),
            coalesce(F.sum("comments"), lit(0)).alias("comment_count"),
        )
    )
