"""Sentiment aggregations by group, by thread and over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from threadlens.functions.sentiment import LABELS
from threadlens.functions.times import creation_date

SENTIMENT_SUM_COLUMNS = ("comment_count", "compound_sum", *LABELS)


def sentiment_distribution(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each label's `items`, `rank` and `percent` per group. The denominator includes unlabelled rows."""
    group_window = Window.partitionBy(*group_cols)
    return (
        df.groupBy(*group_cols, "sentiment_category")
        .agg(count("*").alias("items"))
        .withColumn("percent", 100 * col("items") / F.sum("items").over(group_window))
        .dropna(subset=[*group_cols, "sentiment_category"])
        .withColumn(
            "rank",
            row_number().over(
                group_window.orderBy(desc("items"), "sentiment_category")
            ),
        )
    )


def sentiment_crosstab(
    df: DataFrame, group_cols: Sequence[str], normalize: bool = True
) -> DataFrame:
    """Pivot labels into columns of counts per group, divided by the `labelled` row count if `normalize` is set."""
    label = col("sentiment_category")
    counts = (
        df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(
            count(label).alias("labelled"),
            *(count_if(label == name).alias(name) for name in LABELS),
        )
        .filter(col("labelled") > 0)
    )
    if not normalize:
        return counts
    return counts.withColumns({name: col(name) / col("labelled") for name in LABELS})


def aggregate_sentiment_sums(
    comments: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Compute the additive `SENTIMENT_SUM_COLUMNS` per group. Unscored comments count as neutral with score 0."""
    label = coalesce("sentiment_category", lit("neutral"))
    return comments.groupBy(*group_cols).agg(
        count("*").alias("comment_count"),
        F.sum(coalesce("sentiment_compound", lit(0.0))).alias("compound_sum"),
        *(count_if(label == name).alias(name) for name in LABELS),
    )


def compute_sentiment_metrics(sums: DataFrame) -> DataFrame:
    """Convert `SENTIMENT_SUM_COLUMNS` to a mean score and label percentages, all 0 where there are no comments."""

    def per_comment(total: Column) -> Column:
        return coalesce(try_divide(total, "comment_count"), lit(0.0))

    return sums.select(
        *(name for name in sums.columns if name not in SENTIMENT_SUM_COLUMNS),
        coalesce("comment_count", lit(0)).alias("comment_count"),
        per_comment(col("compound_sum")).alias("avg_sentiment"),
        per_comment(100 * col("positive")).alias("pos_percentage"),
        per_comment(100 * col("negative")).alias("neg_percentage"),
        per_comment(100 * col("neutral")).alias("neu_percentage"),
    )


def with_thread_sentiment(posts: DataFrame, comments: DataFrame, how: str) -> DataFrame:
    """Join each post to its comments' `SENTIMENT_SUM_COLUMNS`. Pre-aggregating avoids skew from large threads."""
    return posts.join(
        aggregate_sentiment_sums(comments, [col("post_id").alias("id")]), "id", how
    )


def comment_sentiment_summary(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute sentiment metrics for each post's comments."""
    return compute_sentiment_metrics(
        with_thread_sentiment(posts.select("id"), comments, "left").withColumnRenamed(
            "id", "post_id"
        )
    )


def post_vs_comment_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute comment sentiment and the post-comment label agreement rate, by post category and label."""
    label = col("post_label")
    agreement_count = coalesce(*(when(label == name, col(name)) for name in LABELS))
    labelled = posts.dropna(subset="category").withColumnRenamed(
        "sentiment_category", "post_label"
    )
    return (
        with_thread_sentiment(labelled, comments, "inner")
        .groupBy("category", label)
        .agg(
            count("*").alias("post_count"),
            F.sum("comment_count").alias("comment_count"),
            (F.sum("compound_sum") / F.sum("comment_count")).alias(
                "avg_comment_sentiment"
            ),
            avg(col("compound_sum") / col("comment_count")).alias(
                "avg_thread_sentiment"
            ),
            (F.sum(agreement_count) / F.sum("comment_count")).alias("agreement"),
        )
    )


def rolling_sentiment_trend(posts: DataFrame, group_col: str = "category") -> DataFrame:
    """Compute metrics for the trailing seven calendar days and the previous seven, per group and day with posts."""
    date_window = Window.partitionBy(group_col).orderBy(unix_date("date"))

    def sum_trailing_7d(name: str) -> Column:
        return F.sum(name).over(date_window.rangeBetween(-6, 0))

    def sum_previous_7d(name: str) -> Column:
        return F.sum(name).over(date_window.rangeBetween(-13, -7))

    return (
        posts.dropna(subset=group_col)
        .groupBy(group_col, creation_date().alias("date"))
        .agg(
            count("*").alias("posts"),
            F.sum("sentiment_compound").alias("compound"),
            count_if(col("sentiment_category") == "negative").alias("negative"),
        )
        .select(
            group_col,
            "date",
            sum_trailing_7d("posts").alias("posts_7d"),
            (sum_trailing_7d("compound") / sum_trailing_7d("posts")).alias(
                "sentiment_7d"
            ),
            (sum_trailing_7d("negative") / sum_trailing_7d("posts")).alias(
                "negative_share_7d"
            ),
            coalesce(sum_previous_7d("posts"), lit(0)).alias("previous_posts_7d"),
            (sum_previous_7d("compound") / sum_previous_7d("posts")).alias(
                "previous_sentiment_7d"
            ),
        )
    )
