"""Post engagement metrics (votes and comments) and the features that correlate with them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    grouping,
    lit,
    posexplode,
    regr_count,
    row_number,
    signum,
    transform,
    try_divide,
    var_samp,
    when,
)

from threadlens.functions.aggregates import count_by_hour, peak_hour, pearson
from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.functions.values import finite_or_null

CORRELATED_FEATURES = (
    "score",
    "num_comments",
    "upvote_ratio",
    "title_length",
    "selftext_length",
    "total_length",
    "sentiment_compound",
)
MEDIUM_POST_WORDS, LONG_POST_WORDS = 20, 100
BAND_HOURS = 4


def engagement_measures() -> list[Column]:
    """Return the aggregate expressions `post_count`, `avg_score` and `avg_comments`."""
    return [
        count("*").alias("post_count"),
        avg("score").alias("avg_score"),
        avg("num_comments").alias("avg_comments"),
    ]


def group_stats(posts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute engagement metrics per group, dropping rows with a null grouping key."""
    return posts.dropna(subset=list(by)).groupBy(*by).agg(*engagement_measures())


def category_stats(posts: DataFrame) -> DataFrame:
    """Compute engagement metrics per category, with a `rank` by post count."""
    rank_window = Window.orderBy(desc("post_count"), "category")
    return group_stats(posts, ["category"]).withColumn(
        "rank", row_number().over(rank_window)
    )


def subreddit_stats(posts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute engagement metrics per subreddit, with a `score_rank` partitioned by the `within` columns."""
    rank_window = Window.partitionBy(*within).orderBy(
        desc_nulls_last("avg_score"), "subreddit"
    )
    return group_stats(posts, [*within, "subreddit"]).withColumn(
        "score_rank", row_number().over(rank_window)
    )


def engagement_ratios(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute collected comments per post and site-reported comments per upvote for each subreddit."""
    comment_counts = comments.groupBy(col("post_id").alias("id")).agg(
        count("*").alias("collected")
    )
    collected_count = coalesce("collected", lit(0))
    return (
        posts.dropna(subset="subreddit")
        .join(comment_counts, "id", "left")
        .groupBy("subreddit")
        .agg(
            count("*").alias("post_count"),
            F.sum(collected_count).alias("comment_count"),
            avg(collected_count).alias("comment_to_post_ratio"),
            try_divide(F.sum("num_comments"), F.sum("score")).alias(
                "comments_per_upvote"
            ),
        )
    )


def correlation_matrix(
    posts: DataFrame, features: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Compute Pearson's `r` and sample size `n` for every ordered pair `x`, `y` of the features present in `posts`.

    Each pair uses only the posts where both features are finite.
    """
    names = [name for name in features if name in posts.columns]
    values = posts.select(
        *(finite_or_null(col(name).cast("double")).alias(name) for name in names)
    )
    # An all-null row does not affect the statistics, but guarantees one output row per pair on empty input.
    padded = values.unionByName(
        posts.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    pairs = list(combinations_with_replacement(names, 2))
    observations = array(*(make_struct(x=col(x), y=col(y)) for x, y in pairs))
    x = col("observation.x")
    y = col("observation.y")
    first, second = (lit(list(side))[col("pair")] for side in zip(*pairs))
    return (
        padded.select(posexplode(observations).alias("pair", "observation"))
        .groupBy("pair")
        .agg(regr_count(x, y).alias("n"), pearson(x, y).alias("r"))
        .select(
            explode_non_null(
                make_struct(x=first, y=second),
                when(first != second, make_struct(x=second, y=first)),
            ),
            "n",
            when(first == second, signum("r")).otherwise(col("r")).alias("r"),
        )
    )


def engagement_drivers(posts: DataFrame) -> DataFrame:
    """Compute engagement metrics per category for each `level` of sentiment, length, day and post type.

    The exact median is computed from a score histogram, so a task handles at most one row per
    distinct score in a group.
    """
    length = col("total_length")
    is_self = col("is_self")
    levels = {
        "sentiment": col("sentiment_category"),
        "length": when(length < MEDIUM_POST_WORDS, "short")
        .when(length < LONG_POST_WORDS, "medium")
        .otherwise("long"),
        "day": when(col("is_weekend"), "weekend").otherwise("weekday"),
        "type": when(is_self, "text").when(~is_self, "link"),
    }
    keys = ["category", "factor", "level"]
    histogram = (
        posts.dropna(subset="category")
        .select(
            "*",
            explode_non_null(
                *(
                    make_struct(factor=factor, level=level)
                    for factor, level in levels.items()
                )
            ),
        )
        .dropna(subset="level")
        .groupBy(*keys, "score")
        .agg(
            count("*").alias("posts"),
            count("score").alias("scored"),
            F.sum("num_comments").alias("comments"),
            count("num_comments").alias("commented"),
        )
    )
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("scored").over(window.orderBy("score"))
    midpoint = F.sum("scored").over(window) / 2
    score = col("score").cast("double")
    return (
        histogram.withColumn(
            "is_middle",
            midpoint.between(cumulative_count - col("scored"), cumulative_count),
        )
        .groupBy(*keys)
        .agg(
            F.sum("posts").alias("post_count"),
            try_divide(F.sum(score * col("scored")), F.sum("scored")).alias(
                "avg_score"
            ),
            avg(when(col("is_middle"), score)).alias("median_score"),
            try_divide(F.sum("comments"), F.sum("commented")).alias("avg_comments"),
        )
    )


def headline_stats(posts: DataFrame) -> DataFrame:
    """Return one row of summary statistics for enriched posts. All values are null on empty input.

    A rollup computes the per-subreddit means and overall metrics in one pass, so text is scored only once.
    """
    length = col("total_length").cast("double")
    num_comments = col("num_comments").cast("double")
    metrics = {
        "avg_sentiment": avg("sentiment_compound"),
        "avg_comments": avg("num_comments"),
        "hours": count_by_hour(),
        "negative_share": avg((col("sentiment_category") == "negative").cast("int")),
        "length_engagement_r": pearson(length, num_comments),
    }
    is_overall = col("is_overall")
    hourly_counts = col("hours")
    bands = transform(
        hourly_counts,
        lambda _, start: sum(
            hourly_counts[(start + i) % 24] for i in range(BAND_HOURS)
        ),
    )
    return (
        posts.rollup("subreddit")
        .agg(
            (grouping("subreddit") == 1).alias("is_overall"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .agg(
            var_samp(when(col("subreddit").isNotNull(), col("avg_sentiment"))).alias(
                "variance"
            ),
            *(F.max(when(is_overall, col(name))).alias(name) for name in metrics),
        )
        .select(
            "avg_sentiment",
            "avg_comments",
            peak_hour(bands).alias("busiest_band_start"),
            array_max(bands).alias("busiest_band_posts"),
            "negative_share",
            "length_engagement_r",
            col("variance").alias("subreddit_sentiment_variance"),
        )
    )
