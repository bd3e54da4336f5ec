"""Detect spikes in a subreddit's daily post volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from threadlens.functions.times import creation_date
from threadlens.operators.keywords import top_keywords
from threadlens.scratch import materialize


def activity_spikes(
    posts: DataFrame, baseline_days: int = 28, min_z: float = 3.0, num_keywords: int = 5
) -> DataFrame:
    """Return each subreddit's spike days with their sentiment, baseline sentiment and top `keywords`.

    Posts must have sentiment scores and keywords. `z` is the z-score of a day's post count against the
    preceding `baseline_days`, with the standard deviation floored at 1. Days without posts count as zero,
    and spikes are only reported once a subreddit has a full baseline window of history.
    """
    group_keys = ["subreddit", "date"]
    post_count = col("post_count")
    dated_posts = posts.dropna(subset="subreddit").withColumn("date", creation_date())
    dated_posts = materialize(
        dated_posts.select(*group_keys, "sentiment_compound", "top_keywords"),
        "dated-posts",
    )
    window = Window.partitionBy("subreddit").orderBy(unix_date("date"))

    def sum_over_baseline(value: Column) -> Column:
        return coalesce(
            F.sum(value.cast("double")).over(window.rangeBetween(-baseline_days, -1)),
            lit(0.0),
        )

    baseline_total = sum_over_baseline(post_count)
    variance = (
        baseline_days * sum_over_baseline(post_count**2) - baseline_total**2
    ) / baseline_days**2
    metrics = {
        "baseline_mean": baseline_total / baseline_days,
        "z": (post_count - baseline_total / baseline_days)
        / sqrt(greatest(variance, lit(1.0))),
        "sentiment": col("mood") / post_count,
        "baseline_sentiment": try_divide(
            sum_over_baseline(col("mood")), baseline_total
        ),
    }
    spikes = (
        dated_posts.groupBy(*group_keys)
        .agg(count("*").alias("post_count"), F.sum("sentiment_compound").alias("mood"))
        .withColumns(metrics | {"age": datediff("date", F.min("date").over(window))})
        .filter((col("age") >= baseline_days) & (F.round("z", 6) >= min_z))
    )
    ranked_keywords = sort_array(collect_list(struct("rank", "keyword")))[
        "keyword"
    ].alias("keywords")
    daily_keywords = (
        top_keywords(dated_posts, group_keys, num_keywords)
        .groupBy(*group_keys)
        .agg(ranked_keywords)
    )
    enriched = spikes.join(daily_keywords, group_keys, "left")
    return enriched.select(
        *group_keys,
        post_count,
        *metrics,
        coalesce("keywords", array()).alias("keywords"),
    )
