"""Keyword analysis: frequent, trending and distinctive terms by community."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, trunc, unix_date

from threadlens.functions.text import ascii_safe
from threadlens.functions.times import creation_date
from threadlens.operators.moods import with_thread_sentiment
from threadlens.operators.ranking import top_k
from threadlens.operators.tokens import explode_keywords, explode_tokens

# Smoothing constant added to a term's total count so that very rare terms do not rank highest by concentration.
RARE_TERM_DAMPING = 10


def keyword_frequency(posts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the posts containing each `keyword` per group. Repeats within a post count once."""
    keywords = explode_keywords(posts.dropna(subset=list(group_cols)))
    return keywords.groupBy(*group_cols, "keyword").agg(count("*").alias("post_count"))


def top_keywords(posts: DataFrame, group_cols: Sequence[str], k: int = 10) -> DataFrame:
    """Return the `k` most frequent keywords per group, with a printable version in `safe_keyword`."""
    ranked = top_k(
        keyword_frequency(posts, group_cols),
        group_cols,
        [desc("post_count"), "keyword"],
        k,
    )
    return ranked.select(
        *group_cols,
        "rank",
        "keyword",
        ascii_safe(col("keyword")).alias("safe_keyword"),
        "post_count",
    )


def trending_keywords(
    posts: DataFrame, group_col: str = "category", k: int = 10, min_posts: int = 2
) -> DataFrame:
    """Return the top `k` keywords by week-over-week growth in post count, per group and calendar week."""
    weekly = keyword_frequency(
        posts.withColumn("week_start", trunc(creation_date(), "week")),
        [group_col, "week_start"],
    )
    previous_week_window = (
        Window.partitionBy(group_col, "keyword")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    post_count = col("post_count")
    previous_count = col("previous_count")
    trending = (
        weekly.withColumn(
            "previous_count",
            coalesce(F.sum(post_count).over(previous_week_window), lit(0)),
        )
        .filter((post_count >= min_posts) & (post_count > previous_count))
        .withColumn("growth", (post_count + 1) / (previous_count + 1))
    )
    ranked = top_k(
        trending,
        [group_col, "week_start"],
        [desc("growth"), post_count.desc(), "keyword"],
        k,
    )
    return ranked.select(
        group_col, "week_start", "rank", "keyword", post_count, previous_count, "growth"
    )


def distinctive_terms(
    texts: DataFrame, group_col: str = "subreddit", k: int = 10
) -> DataFrame:
    """Return the `k` terms from `processed_tokens` that are most concentrated in each group."""
    group_count = col("occurrences")
    total_count = col("total_occurrences")
    terms = (
        explode_tokens(texts.dropna(subset=group_col))
        .groupBy(group_col, "term")
        .agg(count("*").alias("occurrences"))
        .withColumn(
            "total_occurrences", F.sum(group_count).over(Window.partitionBy("term"))
        )
        .withColumn("concentration", group_count / (total_count + RARE_TERM_DAMPING))
    )
    ranked = top_k(
        terms, [group_col], [desc("concentration"), group_count.desc(), "term"], k
    )
    return ranked.select(
        group_col, "rank", "term", group_count, total_count, "concentration"
    )


def keyword_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the mean sentiment of the posts containing each keyword and of their comments."""
    return (
        explode_keywords(with_thread_sentiment(posts, comments, "left"))
        .groupBy("keyword")
        .agg(
            count("*").alias("post_count"),
            avg("sentiment_compound").alias("post_sentiment"),
            coalesce(F.sum("comment_count"), lit(0)).alias("comment_count"),
            (F.sum("compound_sum") / F.sum("comment_count")).alias("comment_sentiment"),
        )
    )
