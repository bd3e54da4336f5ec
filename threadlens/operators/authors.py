"""Author pseudonymization, activity profiles and cohort retention."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    trunc,
    when,
)

from threadlens.functions.authors import is_author, derive_hmac_keys, pseudonymize_name
from threadlens.functions.times import creation_date


def pseudonymize_authors(df: DataFrame, salt: str) -> DataFrame:
    """Replace `author` with `has_author` and `author_key`, which depends only on the name and the salt.

    The HMAC keys come from a one-row DataFrame rather than literals to keep them out of query plans and event logs.
    """
    keys_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist([derive_hmac_keys(salt)])
    )
    name = col("author")
    author_key = pseudonymize_name(
        name, keys_df.select("inner").scalar(), keys_df.select("outer").scalar()
    )
    return df.withColumns(
        {"has_author": is_author(name), "author_key": when(is_author(name), author_key)}
    ).drop(name)


def author_engagement(contributions: DataFrame) -> DataFrame:
    """Aggregate activity, score and sentiment per author from the union of scored posts and comments."""
    return (
        contributions.filter(is_author(col("author")))
        .withColumn("date", creation_date())
        .groupBy("author")
        .agg(
            count_if(col("kind") == "post").alias("post_count"),
            count_if(col("kind") == "comment").alias("comment_count"),
            count_distinct("subreddit").alias("subreddit_count"),
            coalesce(F.sum("score"), lit(0)).alias("total_score"),
            count_distinct("date").alias("active_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg(coalesce("sentiment_compound", lit(0.0))).alias("avg_sentiment"),
        )
    )


def author_retention(contributions: DataFrame) -> DataFrame:
    """Compute weekly retention per subreddit, with authors grouped into cohorts by their first active week there.

    Weeks start on Monday, in UTC. Rows are pre-aggregated by subreddit, author and week before any window runs.
    """
    week = trunc(creation_date(), "week").alias("week")
    active_authors = col("active_authors")
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        contributions.filter(is_author(col("author")) & col("subreddit").isNotNull())
        .groupBy("subreddit", "author", week)
        .count()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("subreddit", "author"))
        )
        .groupBy("subreddit", "cohort_week", weeks_later)
        .agg(count("*").alias("active_authors"), F.sum("count").alias("contributions"))
        .withColumn(
            "cohort_size",
            F.max(active_authors).over(Window.partitionBy("subreddit", "cohort_week")),
        )
        .select(
            "subreddit",
            "cohort_week",
            "weeks_later",
            "cohort_size",
            active_authors,
            "contributions",
        )
        .withColumn("retention", active_authors / col("cohort_size"))
    )
