"""Detect automated accounts, such as moderator bots, by their duplicate text and measure their effect on sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sha2,
    sort_array,
    unhex,
    when,
)

from threadlens.functions.authors import is_author
from threadlens.functions.text import DELETION_MARKERS
from threadlens.operators.joins import broadcast_or_salt


def fingerprint_comments(enriched: DataFrame) -> DataFrame:
    """Return scored comments, excluding deletion markers, with the text replaced by a SHA-256 digest in `wording`."""
    eligible = enriched.filter(
        col("clean_body").isNotNull() & ~col("body").isin(*DELETION_MARKERS)
    )
    fingerprint = unhex(sha2("clean_body", 256)).alias("wording")
    return eligible.select(
        "author", "subreddit", "post_id", fingerprint, "sentiment_compound"
    )


def detect_automated_accounts(
    fingerprints: DataFrame, min_posts: int = 5, min_percent: int = 50
) -> DataFrame:
    """Return authors with at least `min_percent` percent canned comments, with their total and canned counts.

    A comment is canned if its author used the same text on at least `min_posts` distinct posts.
    """
    by_post = (
        fingerprints.filter(is_author(col("author")))
        .groupBy("author", "wording", "post_id")
        .count()
    )
    by_text = by_post.groupBy("author", "wording").agg(
        F.sum("count").alias("uses"), count("post_id").alias("posts")
    )
    canned = F.sum(when(col("posts") >= min_posts, col("uses")).otherwise(0))
    by_author = by_text.groupBy("author").agg(
        F.sum("uses").alias("counted_comments"), canned.alias("canned_comments")
    )
    return by_author.filter(
        100 * col("canned_comments") >= min_percent * col("counted_comments")
    )


def exclude_accounts(comments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter out comments by the given accounts. Comments with no author are kept."""
    return (
        _flag_automated(comments, accounts, "id")
        .filter(~col("_automated"))
        .drop("_automated")
    )


def automation_effect(fingerprints: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each subreddit's total and bot comment counts, bot names, and mean sentiment with and without bots."""
    by_author = fingerprints.dropna(subset="subreddit").groupBy("subreddit", "author")
    author_totals = by_author.agg(
        count("*").alias("comments"), F.sum("sentiment_compound").alias("mood")
    )
    is_bot = col("_automated")
    comment_count = col("comments")
    sentiment_sum = col("mood")
    return (
        _flag_automated(author_totals, accounts, "subreddit")
        .groupBy("subreddit")
        .agg(
            F.sum(comment_count).alias("comment_count"),
            F.sum(when(is_bot, comment_count).otherwise(0)).alias("automated_count"),
            sort_array(collect_list(when(is_bot, col("author")))).alias(
                "automated_authors"
            ),
            (F.sum(sentiment_sum) / F.sum(comment_count)).alias("sentiment_all"),
            (
                F.sum(when(~is_bot, sentiment_sum))
                / F.sum(when(~is_bot, comment_count))
            ).alias("sentiment_human"),
        )
    )


def _flag_automated(df: DataFrame, accounts: DataFrame, spread_by: str) -> DataFrame:
    flags = accounts.select("author", lit(True).alias("_automated"))
    return broadcast_or_salt(df, flags, "author", [spread_by], "left").fillna(
        {"_automated": False}
    )
