"""Rank posts and comments within groups by recency or score."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from threadlens import schemas
from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.functions.text import printable_title
from threadlens.functions.times import to_epoch_seconds

PERIODS = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(days=7),
    "month": timedelta(days=30),
    "year": timedelta(days=365),
    "all": None,
}
COMMENTS_PER_POST = 10

_LARGE_K_SHARDS = 256


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1.

    Spark limits each group to `k` rows per partition before the shuffle, so no task receives an entire large group.
    That optimization only applies up to a configured `k`; above it, the limit is first applied per hash shard.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        hash_cols = (
            ["id"] if "id" in df.columns and "id" not in group_cols else df.columns
        )
        shard = pmod(xxhash64(*hash_cols), lit(_LARGE_K_SHARDS))
        shard_window = Window.partitionBy(*group_cols, shard).orderBy(*order_by)
        df = df.withColumn(rank, row_number().over(shard_window)).filter(col(rank) <= k)
    group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank, row_number().over(group_window)).filter(col(rank) <= k)


def score_desc_order() -> list[Column]:
    """Return sort expressions for descending score, with nulls last and ties broken by ascending id."""
    return [desc_nulls_last("score"), asc("id")]


def created_within(period: str, as_of: datetime) -> Column:
    """Return whether a row was created in the period ending at `as_of` (start exclusive, end inclusive)."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    created = col("created_utc")
    end = to_epoch_seconds(as_of)
    duration = PERIODS[period]
    return (
        created <= end
        if duration is None
        else (created <= end) & (created > end - duration.total_seconds())
    )


def is_top_level() -> Column:
    """Return whether a comment replies directly to its post. Comments with null reply links count as top-level."""
    return coalesce(col("parent_id") == col("link_id"), lit(True))


def latest_posts(posts: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most recent posts per subreddit."""
    return top_k(
        posts.dropna(subset="subreddit"),
        ["subreddit"],
        [desc("created_utc"), "id"],
        limit,
    )


def top_posts_in_period(
    posts: DataFrame, periods: Sequence[str], as_of: datetime, limit: int
) -> DataFrame:
    """Return the `limit` highest-scoring posts per subreddit for each `period` ending at `as_of`."""
    period_posts = posts.dropna(subset="subreddit").select(
        "*",
        explode_non_null(
            *(
                when(created_within(period, as_of), make_struct(period=period))
                for period in periods
            )
        ),
    )
    return top_k(period_posts, ["period", "subreddit"], score_desc_order(), limit)


def top_posts(posts: DataFrame, group_cols: Sequence[str], k: int = 3) -> DataFrame:
    """Return the `k` highest-scoring posts per group, adding `safe_title` and `is_top_post` (false for null scores)."""
    return top_k(
        posts.dropna(subset=list(group_cols)), group_cols, score_desc_order(), k
    ).withColumns(
        {
            "is_top_post": (col("rank") == 1) & col("score").isNotNull(),
            "safe_title": printable_title(col("title")),
        }
    )


def top_post(posts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the highest-scoring post per group, ignoring posts with a null score."""
    return top_posts(posts.dropna(subset="score"), group_cols, k=1)


def top_level_comments(comments: DataFrame) -> DataFrame:
    """Return direct replies to posts, or all comments with a `post_id` if the reply link columns are missing."""
    post_comments = comments.dropna(subset="post_id")
    has_reply_links = set(schemas.REPLY_LINKS) <= set(comments.columns)
    return post_comments.filter(is_top_level()) if has_reply_links else post_comments


def top_comments(comments: DataFrame, k: int = COMMENTS_PER_POST) -> DataFrame:
    """Return the `k` highest-scoring top-level comments per post."""
    return top_k(top_level_comments(comments), ["post_id"], score_desc_order(), k)


def nest_top_comments(
    posts: DataFrame, comments: DataFrame, k: int = COMMENTS_PER_POST
) -> DataFrame:
    """Return every post's count of top-level comments and an array of the `k` highest-scoring ones."""
    counts = (
        top_level_comments(comments)
        .groupBy("post_id")
        .agg(count("*").alias("top_level_count"))
    )
    ranked_comment = struct("rank", struct(*schemas.COMMENT).alias("comment"))
    nested_comments = (
        top_comments(comments, k)
        .groupBy("post_id")
        .agg(sort_array(collect_list(ranked_comment))["comment"].alias("top_comments"))
    )
    return (
        posts.select(col("id").alias("post_id"))
        .join(counts.join(nested_comments, "post_id"), "post_id", "left")
        .fillna({"top_level_count": 0})
        .withColumn("top_comments", coalesce("top_comments", array()))
    )
