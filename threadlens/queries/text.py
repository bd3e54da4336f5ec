"""Text cleaning and row-level feature extraction for posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens import schemas
from threadlens.functions import text
from threadlens.functions.times import to_local_date
from threadlens.operators import features
from threadlens.operators.snapshots import drop_redeliveries, stack_kinds
from threadlens.operators.tokens import with_keywords
from threadlens.sources.archive import Archive


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each snapshot's title and body, and remove links, punctuation and digits."""
    snapshots = drop_redeliveries(Archive(spark, data_dir).table("raw_posts"))
    return features.with_clean_text(snapshots).select(
        "row_no", "clean_title", "clean_selftext", "full_clean_text"
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post, dropping stop words and short tokens and lemmatizing nouns."""
    return Archive(spark, data_dir).tokenized_posts().select("id", "processed_tokens")


def post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's five most frequent tokens."""
    return with_keywords(Archive(spark, data_dir).tokenized_posts()).select(
        "id", "top_keywords"
    )


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's word counts, calendar fields, sentiment, cleaned text, keywords and current category."""
    archive = Archive(spark, data_dir)
    text_columns = ("clean_title", "clean_selftext", "combined_text")
    return features.enrich_posts(archive.posts(), archive.resources).select(
        "id",
        *schemas.LENGTHS,
        *schemas.CALENDAR,
        *schemas.SENTIMENT,
        *text_columns,
        "top_keywords",
        "category",
    )


def enrich_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's cleaned text, length and sentiment, or nulls where no usable text remains."""
    comments = Archive(spark, data_dir).scored_comments()
    return comments.select(
        "id", "post_id", "clean_body", "comment_length", *schemas.SENTIMENT
    )


def local_time_features(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return each post's date and calendar fields in the given time zone."""
    posts = features.time_features(Archive(spark, data_dir).posts(), zone)
    return posts.select(
        "id",
        to_local_date(col("created_datetime"), zone).alias("local_date"),
        *schemas.CALENDAR,
    )


def null_deleted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post and comment bodies, nulling and flagging those that contain only a deletion marker."""
    archive = Archive(spark, data_dir)
    bodies = stack_kinds(
        archive.posts().withColumnRenamed("selftext", "text"),
        archive.comments().withColumnRenamed("body", "text"),
    )
    return features.null_deleted_text(bodies, "text").select(
        "kind", "id", "text", "is_deleted"
    )


def strip_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip link targets, quote markers and HTML entities from comments and return the plain and cleaned text."""
    plain_df = (
        Archive(spark, data_dir)
        .comments()
        .select("id", text.strip_markdown(col("body")).alias("plain_body"))
    )
    return plain_df.withColumn("clean_body", text.clean_text(col("plain_body")))


def text_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's sentence length and reading ease."""
    posts = features.text_complexity(Archive(spark, data_dir).posts())
    return posts.select(
        "id", "words", "sentences", "syllables", "words_per_sentence", "reading_ease"
    )


def post_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's age at collection time, in seconds and normalized within its subreddit."""
    posts = features.post_age(Archive(spark, data_dir).posts())
    return posts.select("id", "subreddit", "age_seconds", "age_normalized")
