"""Deduplicate overlapping post and comment snapshots into one valid row per id."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, regexp_replace, struct, when
from pyspark.sql.types import StringType, TimestampType

from threadlens import schemas
from threadlens.functions.times import (
    epoch_to_timestamp,
    is_valid_epoch,
    iso_to_timestamp,
)
from threadlens.functions.values import parse_double
from threadlens.operators.ranking import top_k

COMMENT_SUFFIX = "_comments"


def union_listings(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_kinds(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Union posts and comments on their common columns, adding `kind` ('post' or 'comment')."""
    common_columns = [name for name in posts.columns if name in comments.columns]
    return posts.select(lit("post").alias("kind"), *common_columns).unionByName(
        comments.select(lit("comment").alias("kind"), *common_columns)
    )


def split_by_kind(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unioned listings into posts and comments. Comment listing names end in '_comments'."""
    post_columns = set(schemas.TABLES["raw_posts"])
    comment_columns = set(schemas.TABLES["raw_comments"])
    is_comment = col("listing").endswith(COMMENT_SUFFIX)
    posts = records.filter(~is_comment).drop(*comment_columns - post_columns)
    comments = records.filter(is_comment).drop(*post_columns - comment_columns)
    return posts, comments.withColumn(
        "listing", regexp_replace("listing", f"{COMMENT_SUFFIX}$", "")
    )


def parse_created_epoch(df: DataFrame) -> DataFrame:
    """Parse `created_utc` into the timestamp `created_datetime`, dropping rows with an invalid epoch.

    The epoch may be a string. A DataFrame without the column is returned unchanged.
    """
    if "created_utc" not in df.columns:
        return df
    created_utc = col("created_utc")
    if isinstance(df.schema["created_utc"].dataType, StringType):
        df = df.withColumn("created_utc", parse_double(created_utc))
    return df.filter(is_valid_epoch(created_utc)).withColumn(
        "created_datetime", epoch_to_timestamp(created_utc)
    )


def parse_created_datetime(df: DataFrame) -> DataFrame:
    """Convert a string, date or timezone-naive `created_datetime` to a timestamp, or null if parsing fails."""
    if isinstance(df.schema["created_datetime"].dataType, TimestampType):
        return df
    return df.withColumn(
        "created_datetime", iso_to_timestamp(col("created_datetime").cast("string"))
    )


def get_invalid_time_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `parse_created_epoch` drops."""
    return raw.filter(~is_valid_epoch(col("created_utc")))


def keep_first(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task deduplicates locally before the shuffle."""
    return top_k(df, key_columns, order_by, 1, rank="_place").drop("_place")


def dedupe_by_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first row per `id`, without merging columns across rows. Null ids are treated as one key."""
    return keep_first(df, ["id"], order_by)


def drop_redeliveries(raw: DataFrame, number: str = "row_no") -> DataFrame:
    """Deduplicate on the `number` column, assuming rows that share a value are identical."""
    return keep_first(raw, [number], [number])


def get_first_snapshots(raw: DataFrame) -> DataFrame:
    """Return the earliest-loaded snapshot with a valid timestamp for each id.

    Validation runs before deduplication, so a later valid snapshot is kept if the first is invalid.
    """
    return dedupe_by_id(parse_created_epoch(raw), ["row_no"])


def fetch_order() -> Column:
    """Return a sort key that orders snapshots by fetch time, then load order. Missing times sort as oldest."""
    fetched_at = col("collection_time")
    return struct(when(~isnan(fetched_at), fetched_at).alias("fetched"), "row_no")
