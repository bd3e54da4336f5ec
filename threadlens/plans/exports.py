"""Combine snapshots into tables and export the derived datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, when

from threadlens import schemas
from threadlens.functions.text import category_slug
from threadlens.functions.times import is_valid_epoch
from threadlens.operators.activity import daily_series
from threadlens.operators.features import preprocess
from threadlens.operators.scoring import SentimentModel, backfill_sentiment
from threadlens.operators.snapshots import get_first_snapshots, parse_created_datetime
from threadlens.operators.taxonomy import Taxonomy, restrict_to_taxonomy
from threadlens.operators.tokens import Vocabulary
from threadlens.scratch import materialize
from threadlens.sources.sinks import read_table, run_concurrently, write_table

log = logging.getLogger(__name__)

_IDENTITY_COLUMNS = ("id", "subreddit", "created_datetime")
_TEXT_COLUMNS = (
    "title",
    "selftext",
    "clean_title",
    "clean_selftext",
    "full_clean_text",
    "combined_text",
)


def clean_posts(posts: DataFrame) -> DataFrame:
    """Select each post's cleaned text, identifying columns and category."""
    return _select_existing_columns(
        posts, *_IDENTITY_COLUMNS, "full_clean_text", "category"
    )


def clean_comments(comments: DataFrame) -> DataFrame:
    """Select each comment's cleaned text and identifying columns, plus reply links if present."""
    return _select_existing_columns(
        comments, *_IDENTITY_COLUMNS, "clean_body", *schemas.REPLY_LINKS
    )


def sentiment_dataset(posts: DataFrame) -> DataFrame:
    """Select the engagement, text and sentiment columns that are present in `posts`."""
    context_cols = (
        "id",
        "subreddit",
        "category",
        "score",
        "num_comments",
        "created_datetime",
    )
    return _select_existing_columns(
        posts, *context_cols, *_TEXT_COLUMNS, *schemas.SENTIMENT
    )


def post_datasets(posts: DataFrame) -> dict[str, DataFrame]:
    return {"combined_posts": posts, "clean_posts": clean_posts(posts)}


def comment_datasets(comments: DataFrame) -> dict[str, DataFrame]:
    return {"combined_comments": comments, "clean_comments": clean_comments(comments)}


def analysis_datasets(posts: DataFrame) -> dict[str, DataFrame]:
    """Return the sentiment dataset and each daily series whose date and grouping columns are present."""
    datasets = {"sentiment_data": sentiment_dataset(posts)}
    if "created_datetime" not in posts.columns:
        log.warning("posts have no created_datetime; skipping the daily series")
        return datasets
    parsed_df = parse_created_datetime(posts)
    if invalid_date_count := parsed_df.filter(col("created_datetime").isNull()).count():
        log.warning(
            "%d posts have no readable date and are left out of the daily series",
            invalid_date_count,
        )
    group_cols = [
        column for column in ("subreddit", "category") if column in posts.columns
    ]
    return datasets | {
        f"daily_by_{column}": daily_series(parsed_df, column) for column in group_cols
    }


def write_datasets(
    datasets: Mapping[str, DataFrame], output: str, file_format: str = "csv"
) -> None:
    """Overwrite `<output>/<name>` for each named dataset."""
    writes = [
        partial(write_table, df, f"{output}/{name}", file_format)
        for name, df in datasets.items()
    ]
    run_concurrently(next(iter(datasets.values())).sparkSession, *writes)


def combine_posts(
    raw_posts: DataFrame, vocabulary: Vocabulary, output: str, file_format: str = "csv"
) -> DataFrame:
    """Deduplicate, clean and tokenize posts from all listings, then export the full and clean datasets.

    `dropped_posts` reports the number of rows with an invalid timestamp per listing.
    """
    posts = materialize(
        preprocess(get_first_snapshots(raw_posts), vocabulary), "combined-posts"
    )
    write_datasets(
        post_datasets(posts) | {"dropped_posts": _count_dropped_rows(raw_posts)},
        output,
        file_format,
    )
    return posts


def combine_comments(
    raw_comments: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    file_format: str = "csv",
) -> DataFrame:
    """Deduplicate, clean, tokenize and export comments. See `combine_posts`."""
    comments = materialize(
        preprocess(get_first_snapshots(raw_comments), vocabulary), "combined-comments"
    )
    write_datasets(
        comment_datasets(comments)
        | {"dropped_comments": _count_dropped_rows(raw_comments)},
        output,
        file_format,
    )
    return comments


def build_analysis_datasets(
    posts: DataFrame, model: SentimentModel, output: str, file_format: str = "csv"
) -> DataFrame:
    """Backfill sentiment, write the sentiment dataset and daily series, and return the sentiment dataset."""
    scored_df = materialize(
        sentiment_dataset(backfill_sentiment(posts, model)), "sentiment-data"
    )
    write_datasets(analysis_datasets(scored_df), output, file_format)
    return scored_df


def filter_configured_posts(posts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Filter posts to the configured categories and add `category_slug`."""
    configured_df = restrict_to_taxonomy(posts, taxonomy, on="category")
    return configured_df.withColumn("category_slug", category_slug(col("category")))


def write_by_category(
    configured: DataFrame, output: str, file_format: str = "csv"
) -> DataFrame:
    """Write full and clean datasets partitioned by category, and read the clean dataset back.

    `configured` is the output of `filter_configured_posts`. Each task writes its own rows for every category,
    which avoids a shuffle and keeps large categories from causing skew.
    """
    clean_df = configured.select("category_slug", *_IDENTITY_COLUMNS, "full_clean_text")
    write_partitioned = partial(
        write_table, file_format=file_format, partition_by=["category_slug"]
    )
    run_concurrently(
        configured.sparkSession,
        partial(write_partitioned, configured, f"{output}/categories/full"),
        partial(write_partitioned, clean_df, f"{output}/categories/clean"),
    )
    return read_table(
        configured.sparkSession,
        f"{output}/categories/clean",
        clean_df.schema,
        file_format,
    )


def _select_existing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*(name for name in names if name in df.columns))


def _count_dropped_rows(raw_df: DataFrame) -> DataFrame:
    invalid_row_no = when(~is_valid_epoch(col("created_utc")), col("row_no"))
    return raw_df.groupBy("listing").agg(
        count_distinct(invalid_row_no).alias("bad_times")
    )
