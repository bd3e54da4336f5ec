"""Queries that rank posts and comments by recency or score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.operators import ranking
from threadlens.queries.defaults import AS_OF
from threadlens.sources.archive import Archive


def latest_posts(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the latest posts per subreddit."""
    ranked_posts = ranking.latest_posts(Archive(spark, data_dir).posts(), limit)
    return ranked_posts.select(
        "id", "subreddit", "rank", "created_datetime", "title", "score"
    )


def top_posts_in_period(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, limit: int = 166
) -> DataFrame:
    """Return the top posts per subreddit for the last hour, day, week, month and year, and for all time."""
    ranked_posts = ranking.top_posts_in_period(
        Archive(spark, data_dir).posts(), list(ranking.PERIODS), as_of, limit
    )
    return ranked_posts.select(
        "period", "id", "subreddit", "rank", "score", "created_datetime"
    )


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three posts per category and per subreddit, with titles sanitized for display."""
    scopes = explode_non_null(
        *(
            make_struct(scope=scope, name=col(scope))
            for scope in ("category", "subreddit")
        )
    )
    ranked_posts = ranking.top_posts(
        Archive(spark, data_dir).posts().select("*", scopes), ["scope", "name"]
    )
    return ranked_posts.select(
        "scope",
        "name",
        "rank",
        "id",
        "score",
        "num_comments",
        "is_top_post",
        "safe_title",
    )


def nest_top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its ten highest-ranked top-level comments nested in rank order."""
    archive = Archive(spark, data_dir)
    return ranking.nest_top_comments(archive.posts(), archive.comments())
