"""Posting volume by date, hour and weekday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    grouping,
    lit,
    rint,
    row_number,
    sort_array,
    try_divide,
    when,
)

from threadlens.functions.aggregates import (
    count_by_hour,
    most_active_day,
    peak_hour,
    count_by_weekday,
)
from threadlens.functions.times import WEEKDAYS, to_local_date, creation_date

# Measures averaged in a daily series, mapped to the scale factor that makes their values integers.
DAILY_MEASURES = {"score": 1, "sentiment_compound": 10_000, "num_comments": 1}


def daily_series(posts: DataFrame, by: str) -> DataFrame:
    """Compute `post_count` and the mean of each available daily measure per UTC date and non-null `by`."""
    means = [avg(name).alias(name) for name in DAILY_MEASURES if name in posts.columns]
    return (
        posts.dropna(subset=["created_datetime", by])
        .groupBy(creation_date().alias("date"), by)
        .agg(count("id").alias("post_count"), *means)
    )


def daily_sums(posts: DataFrame, by: str, weight: Column | int = 1) -> DataFrame:
    """Compute the additive sums and counts for `daily_series`. A weight of -1 retracts a post's contribution.

    All values are integers, so incremental updates never accumulate floating-point error. This requires
    rounding compound scores to four decimals, which is the full precision of the rule-based scorer.
    """
    weight = lit(weight).cast("bigint")
    sums = [F.sum(weight).alias("post_count")]
    for name, factor in DAILY_MEASURES.items():
        sums.append(F.sum(rint(col(name) * factor) * weight).alias(f"{name}_sum"))
        sums.append(F.sum(when(col(name).isNotNull(), weight)).alias(f"{name}_count"))
    return (
        posts.dropna(subset=["created_datetime", by])
        .groupBy(creation_date().alias("date"), by)
        .agg(*sums)
    )


def daily_means() -> list[Column]:
    """Return expressions that derive the `daily_series` measures from the `daily_sums` columns."""
    means = (
        try_divide(f"{name}_sum", col(f"{name}_count") * factor).alias(name)
        for name, factor in DAILY_MEASURES.items()
    )
    return [col("post_count"), *means]


def corpus_overview(posts: DataFrame, comments: DataFrame | None) -> DataFrame:
    """Return one row with the post and comment counts, the sorted subreddit names and the posts' date range."""
    created_at = col("created_datetime")
    comment_count = lit(0) if comments is None else comments.agg(count("*")).scalar()
    return (
        posts.groupBy("subreddit")
        .agg(
            count("*").alias("posts"),
            F.min(created_at).alias("first"),
            F.max(created_at).alias("last"),
        )
        .agg(
            coalesce(F.sum("posts"), lit(0)).alias("post_count"),
            sort_array(collect_list("subreddit")).alias("subreddits"),
            to_local_date(F.min("first")).alias("first_date"),
            to_local_date(F.max("last")).alias("last_date"),
        )
        .withColumn("comment_count", comment_count.cast("bigint"))
        .select("post_count", "comment_count", "subreddits", "first_date", "last_date")
    )


def hourly_volume(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `post_count` per group and `hour_of_day`, omitting hours with no posts."""
    return (
        posts.dropna(subset="hour_of_day")
        .groupBy(*by, "hour_of_day")
        .agg(count("*").alias("post_count"))
    )


def posting_volume(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count posts per group, `unit` and `slot` (hours 0 to 23, weekdays 1 to 7) and rank the slots by count."""
    hour = col("hour_of_day")
    day = col("day_of_week")
    weekday_number = array_position(lit(list(WEEKDAYS)), day).cast("int")
    rank_window = Window.partitionBy(*by, "unit").orderBy(desc("post_count"), "slot")
    return (
        posts.groupingSets([[*by, hour], [*by, day]], *by, hour, day)
        .agg(
            when(grouping(hour) == 0, "hour").otherwise("weekday").alias("unit"),
            count("*").alias("post_count"),
        )
        .select(
            *by, "unit", coalesce(hour, weekday_number).alias("slot"), day, "post_count"
        )
        .dropna(subset="slot")
        .withColumn("rank", row_number().over(rank_window))
    )


def peak_times(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's peak hour and weekday with their post counts. Ties resolve to the earliest."""
    hourly_counts = col("hours")
    weekday_counts = col("weekdays")
    return (
        posts.groupBy(*by)
        .agg(count_by_hour().alias("hours"), count_by_weekday().alias("weekdays"))
        .select(
            *by,
            peak_hour(hourly_counts).alias("peak_hour"),
            array_max(hourly_counts).alias("peak_hour_posts"),
            most_active_day(weekday_counts).alias("most_active_day"),
            array_max(weekday_counts).alias("most_active_day_posts"),
        )
    )
