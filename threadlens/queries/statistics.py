"""Post volume, engagement and timing statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadlens.operators import (
    activity,
    audit,
    engagement,
    history,
    overlap,
    sketches,
    spikes,
)
from threadlens.operators.features import time_features
from threadlens.operators.snapshots import stack_kinds
from threadlens.operators.taxonomy import expand_category_scopes
from threadlens.operators.tokens import with_keywords, with_post_tokens
from threadlens.sources.archive import Archive


def daily_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean score, sentiment and comment count per day and subreddit."""
    return activity.daily_series(Archive(spark, data_dir).scored_posts(), "subreddit")


def daily_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean score, sentiment and comment count per day and category."""
    return activity.daily_series(Archive(spark, data_dir).scored_posts(), "category")


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the corpus: post and comment counts, subreddits and date range."""
    archive = Archive(spark, data_dir)
    return activity.corpus_overview(archive.posts(), archive.comments())


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's post count, mean score and mean comment count, ranked by post count."""
    return engagement.category_stats(Archive(spark, data_dir).posts())


def subreddit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subreddit's post count and mean engagement, ranked by mean score overall and per category."""
    scoped_posts = expand_category_scopes(Archive(spark, data_dir).posts())
    return engagement.subreddit_stats(scoped_posts, within=["scope", "category"])


def posting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by hour of day and by weekday, overall and per category."""
    scoped_posts = expand_category_scopes(
        time_features(Archive(spark, data_dir).posts())
    )
    return activity.posting_volume(scoped_posts, ["scope", "category"])


def peak_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour and weekday per category, plus an overall row even when there are no posts."""
    posts = time_features(Archive(spark, data_dir).posts())
    overall = activity.peak_times(posts).select(
        lit("all").alias("scope"), lit("").alias("category"), "*"
    )
    by_category = activity.peak_times(posts.dropna(subset="category"), ["category"])
    return overall.unionByName(by_category.withColumn("scope", lit("category")))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of post score, comment count, upvote ratio, text lengths and sentiment."""
    return engagement.correlation_matrix(Archive(spark, data_dir).measured_posts())


def engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collected comments per post and comments per upvote for each subreddit."""
    archive = Archive(spark, data_dir)
    return engagement.engagement_ratios(archive.posts(), archive.comments())


def engagement_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's votes and comments by sentiment, length, weekend flag and post type."""
    return engagement.engagement_drivers(Archive(spark, data_dir).measured_posts())


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment and comment count, the peak four hours, the negative share and two dispersion metrics."""
    return engagement.headline_stats(Archive(spark, data_dir).measured_posts())


def listing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure post overlap between listings to show how much of the collection budget goes to duplicates."""
    return overlap.listing_overlap(Archive(spark, data_dir).table("raw_posts"))


def audit_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all raw rows by outcome: duplicate, invalid timestamp, superseded or retained."""
    archive = Archive(spark, data_dir)
    return audit.audit_raw_tables(
        archive.table("raw_posts"), archive.table("raw_comments")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per subreddit, since a few outliers skew the mean."""
    archive = Archive(spark, data_dir)
    return sketches.score_quantiles(
        stack_kinds(archive.posts(), archive.comments()), ["kind", "subreddit"]
    )


def detect_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each subreddit's daily post volume, with their keywords and change in sentiment."""
    archive = Archive(spark, data_dir)
    return spikes.activity_spikes(
        with_keywords(with_post_tokens(archive.scored_posts(), archive.vocabulary))
    )


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's version history with validity intervals, score and comment growth rates, and text changes."""
    return history.post_history(Archive(spark, data_dir).table("raw_posts"))
