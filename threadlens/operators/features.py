"""Row-level feature engineering for posts and comments."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    hour,
    lit,
    month,
    size,
    struct,
    try_divide,
    weekday,
    when,
    year,
)

from threadlens import schemas
from threadlens.functions import text, times
from threadlens.functions.values import finite_or_null
from threadlens.operators.joins import join_lookup
from threadlens.operators.scoring import SentimentModel, score_sentiment
from threadlens.operators.taxonomy import Taxonomy, assign_category
from threadlens.operators.tokens import (
    Vocabulary,
    with_keywords,
    with_post_tokens,
    with_tokens,
)

# Flesch reading-ease coefficients: the base score and the weights for sentence length and word length.
FLESCH_BASE = 206.835
FLESCH_PER_WORD = 1.015
FLESCH_PER_SYLLABLE = 84.6


@dataclass(frozen=True)
class EnrichmentResources:
    """The reference data and sentiment model needed to enrich posts."""

    taxonomy: Taxonomy
    sentiment: SentimentModel
    vocabulary: Vocabulary


def with_clean_text(df: DataFrame) -> DataFrame:
    """Add cleaned versions of `title`, `selftext` and `body` where present, plus `full_clean_text` for posts."""
    text_cols = [name for name in ("title", "selftext", "body") if name in df.columns]
    cleaned = df.withColumns(
        {f"clean_{name}": text.clean_text(col(name)) for name in text_cols}
    )
    if "selftext" not in text_cols:
        return cleaned
    title = col("clean_title") if "title" in text_cols else lit("")
    return cleaned.withColumn(
        "full_clean_text", text.combine_text(title, col("clean_selftext"))
    )


def preprocess(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add cleaned text and `processed_tokens` to posts or comments."""
    cleaned = with_clean_text(df)
    if "selftext" in df.columns:
        return with_post_tokens(cleaned, vocabulary)
    if "body" in df.columns:
        return with_tokens(cleaned, col("clean_body"), vocabulary)
    return cleaned


def word_counts(posts: DataFrame) -> DataFrame:
    """Add word counts for the raw title, raw body and full cleaned text. The first two need not sum to the third."""
    return posts.withColumns(
        {
            "title_length": text.word_count(col("title")),
            "selftext_length": text.word_count(col("selftext")),
            "total_length": size(text.split_words(col("full_clean_text"))),
        }
    )


def time_features(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the weekday, hour, month, year and weekend flag of `created_datetime` in time zone `zone`."""
    local_timestamp = col("_clock")
    date = local_timestamp.cast("date")
    return (
        df.withColumn("_clock", times.to_local_timestamp(col("created_datetime"), zone))
        .withColumns(
            {
                "day_of_week": times.weekday_name(weekday(date) + 1),
                "hour_of_day": hour(local_timestamp),
                "month": times.month_name(month(date)),
                "year": year(date),
                "is_weekend": weekday(date) >= times.WEEKDAYS.index("Saturday"),
            }
        )
        .drop("_clock")
    )


def score_posts(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Add cleaned text and its sentiment. Every post is scored, including blank ones."""
    return score_sentiment(with_clean_text(posts), "full_clean_text", model)


def enrich_posts(
    posts: DataFrame, resources: EnrichmentResources, zone: str = "UTC"
) -> DataFrame:
    """Add word counts, calendar fields, sentiment, cleaned text, keywords and the current category."""
    return (
        score_posts(posts, resources.sentiment)
        .transform(word_counts)
        .transform(time_features, zone)
        .transform(with_post_tokens, resources.vocabulary)
        .transform(with_keywords)
        .transform(assign_category, resources.taxonomy)
        .drop("processed_tokens", "combined_text")
        .withColumnRenamed("full_clean_text", "combined_text")
    )


def backfill_features(
    posts: DataFrame,
    model: SentimentModel,
    is_stored: Callable[[Iterable[str]], Column],
) -> DataFrame:
    """Backfill each feature group for preprocessed posts that, according to `is_stored`, lack its columns.

    All other posts keep their stored values, including nulls.
    """
    for columns, add_features in (
        (schemas.LENGTHS, word_counts),
        (schemas.CALENDAR, time_features),
        (schemas.KEYWORDS, with_keywords),
        (schemas.SENTIMENT, lambda df: score_sentiment(df, "_unscored_text", model)),
    ):
        stored, has_features = col("_stored"), is_stored(columns)
        temp_cols = {
            "_stored": struct(*columns),
            "_unscored_text": when(~has_features, col("full_clean_text")),
        }
        merged_cols = {
            name: when(has_features, stored[name]).otherwise(col(name))
            for name in columns
        }
        posts = (
            add_features(posts.withColumns(temp_cols))
            .withColumns(merged_cols)
            .drop(*temp_cols)
        )
    return posts


def enrich_comments(comments: DataFrame, model: SentimentModel) -> DataFrame:
    """Add `clean_body`, `comment_length` and sentiment. All are null if the cleaned body is empty."""
    scored = score_sentiment(with_clean_text(comments), "clean_body", model)
    has_text = col("clean_body") != ""
    return scored.withColumn(
        "comment_length", text.word_count(col("body"))
    ).withColumns(
        {
            name: when(has_text, col(name))
            for name in ("clean_body", "comment_length", *schemas.SENTIMENT)
        }
    )


def null_deleted_text(df: DataFrame, text_col: str) -> DataFrame:
    """Replace deletion markers in `text_col` with null and flag those rows in `is_deleted`."""
    is_deleted = text.is_deletion_mark(col(text_col))
    return df.withColumns(
        {text_col: when(~is_deleted, col(text_col)), "is_deleted": is_deleted}
    )


def text_complexity(posts: DataFrame) -> DataFrame:
    """Add word, sentence and syllable counts and the Flesch reading-ease score of the raw text."""
    full_text = concat_ws("\n", "title", "selftext")
    sentence_length = try_divide("words", "sentences")
    word_length = try_divide("syllables", "words")
    return posts.withColumns(
        {
            "words": text.word_count(full_text),
            "sentences": text.sentence_count(full_text),
            "syllables": text.syllable_count(full_text),
        }
    ).withColumns(
        {
            "words_per_sentence": sentence_length,
            "reading_ease": FLESCH_BASE
            - FLESCH_PER_WORD * sentence_length
            - FLESCH_PER_SYLLABLE * word_length,
        }
    )


def post_age(posts: DataFrame) -> DataFrame:
    """Add `age_seconds` at collection time and `age_normalized`, min-max scaled to [0, 1] per subreddit."""
    age = col("age_seconds")
    min_age = col("_least")
    max_age = col("_greatest")
    posts_with_age = posts.withColumn(
        "age_seconds", finite_or_null(col("collection_time")) - col("created_utc")
    )
    age_bounds = posts_with_age.groupBy("subreddit").agg(
        F.min(age).alias("_least"), F.max(age).alias("_greatest")
    )
    return (
        join_lookup(
            posts_with_age, age_bounds, "subreddit", spread_by=["id"], how="left"
        )
        .withColumn("age_normalized", try_divide(age - min_age, max_age - min_age))
        .drop("_least", "_greatest")
    )
