"""Approximate aggregations using mergeable sketches whose size does not grow with the group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring_index,
    xxhash64,
)

from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.functions.authors import is_author
from threadlens.functions.times import creation_date
from threadlens.operators.tokens import explode_tokens

PERCENTILES = (25, 50, 75, 90, 99)


def active_authors(activity: DataFrame, precision_bits: int = 12) -> DataFrame:
    """Estimate each subreddit's distinct `authors` per day, per month and overall using HyperLogLog.

    Daily sketches are built once and then merged. The default precision has a standard error of 1.6%.
    Duplicate rows do not affect the result, so the input need not be deduplicated.
    """
    day = col("date").cast("string")
    # Hash first so that empty author names are counted; the sketch skips empty strings.
    daily_sketch = hll_sketch_agg(xxhash64("author"), precision_bits)
    periods = explode_non_null(
        make_struct(grain="day", period=day),
        make_struct(grain="month", period=substring_index(day, "-", 2)),
        make_struct(grain="all", period=""),
    )
    return (
        activity.filter(is_author(col("author")) & col("subreddit").isNotNull())
        .groupBy("subreddit", creation_date().alias("date"))
        .agg(daily_sketch.alias("sketch"))
        .select("subreddit", "sketch", periods)
        .groupBy("subreddit", "grain", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"))
    )


def score_quantiles(
    df: DataFrame, group_cols: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate score percentiles per group with rank error at most `n / accuracy`. The count and maximum are exact."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        df.dropna(subset=[*group_cols, "score"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            percentile_approx("score", fractions, accuracy).alias("quantiles"),
            F.max("score").alias("max_score"),
        )
        .select(
            *group_cols,
            "n",
            *(
                col("quantiles")[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
            "max_score",
        )
    )


def frequent_terms(
    texts: DataFrame, group_col: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: every term with at least `min_share` of its group's tokens, and none below half that.

    The sketch is sized to keep the count error under `min_share / 8` of the tokens, and the filter
    threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(24 / min_share)
    return (
        explode_tokens(texts.dropna(subset=group_col))
        .groupBy(group_col)
        .agg(
            call_function(
                "approx_top_k", col("term"), lit(num_candidates), lit(max_items_tracked)
            ).alias("leaders"),
            count("*").alias("total_tokens"),
        )
        .select(
            group_col, inline("leaders").alias("term", "occurrences"), "total_tokens"
        )
        .filter(col("occurrences") >= threshold * col("total_tokens"))
    )
