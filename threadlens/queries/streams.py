"""Streaming jobs run against a replay of the archive.

Archive rows are written to a landing folder in batches, in load order. The job restarts for each batch,
so it resumes from its checkpoint every time. Each query returns the job's final stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.queries.defaults import NUM_BATCHES, resolve_output_folder
from threadlens.sources.archive import Archive
from threadlens.streaming.backfill import backfill
from threadlens.streaming.comments import CommentSentiment, EarlyComments, ThreadBursts
from threadlens.streaming.ingest import ThreadIngest
from threadlens.streaming.posts import EnrichedPosts, LiveDailyActivity, LiveTopPosts


def stream_ingest_threads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw responses into posts, comments and quarantined records, and return each response's outcome."""
    archive = Archive(spark, data_dir)
    job = ThreadIngest(spark, resolve_output_folder(spark, output), archive.taxonomy)
    return backfill(job, archive, NUM_BATCHES)


def stream_enrich_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per post with its sentiment, keywords and category as snapshots arrive."""
    archive = Archive(spark, data_dir)
    job = EnrichedPosts(spark, resolve_output_folder(spark, output), archive.resources)
    feature_columns = (
        "category",
        "total_length",
        "hour_of_day",
        "sentiment_compound",
        "sentiment_category",
    )
    posts = backfill(job, archive, NUM_BATCHES)
    return posts.select(
        "id", "row_no", "created_datetime", *feature_columns, "top_keywords"
    )


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily series per category, handling late-arriving posts and repeated snapshots."""
    archive = Archive(spark, data_dir)
    job = LiveDailyActivity(
        spark, resolve_output_folder(spark, output), archive.lexicon
    )
    return backfill(job, archive, NUM_BATCHES)


def stream_top_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three posts per subreddit as new snapshots raise or lower their scores."""
    job = LiveTopPosts(spark, resolve_output_folder(spark, output))
    return backfill(job, Archive(spark, data_dir), NUM_BATCHES)


def stream_comment_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate comment sentiment per subreddit over 24-hour windows that slide every six hours."""
    archive = Archive(spark, data_dir)
    job = CommentSentiment(spark, resolve_output_folder(spark, output), archive.lexicon)
    return backfill(job, archive, NUM_BATCHES)


def stream_thread_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each post's comments into bursts: sessions separated by a 30-minute inactivity gap."""
    job = ThreadBursts(spark, resolve_output_folder(spark, output))
    return backfill(job, Archive(spark, data_dir), NUM_BATCHES)


def stream_early_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the post and comment streams to measure each post's engagement in its first hour."""
    job = EarlyComments(spark, resolve_output_folder(spark, output))
    return backfill(job, Archive(spark, data_dir), NUM_BATCHES)
