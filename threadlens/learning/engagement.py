"""Predict a post's comment volume from features available at posting time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    greatest,
    ifnull,
    lit,
    log1p,
    radians,
    sin,
    when,
)

from threadlens.learning.text_classifier import created_before
from threadlens.operators.joins import join_lookup
from threadlens.scratch import materialize

# Smoothing pseudo-count: shrinks a subreddit's mean toward the global mean by adding this many average posts.
PRIOR_POSTS = 5


def predict_engagement(
    posts: DataFrame, cutoff: datetime, reg_param: float = 0.01
) -> DataFrame:
    """Train on enriched posts before `cutoff` and return `actual` and `predicted` ln(1 + comments) for the rest.

    The model is a ridge regression, solved in one pass. The subreddit is target-encoded rather than
    one-hot encoded, so the model stays small regardless of the number of subreddits.
    """
    features = _build_features()
    actual = col("actual")
    num_comments = col("num_comments")
    dataset = materialize(
        posts.select(
            "id",
            "subreddit",
            created_before(cutoff).alias("is_earlier"),
            when(num_comments >= 0, log1p(num_comments)).alias("actual"),
            *(
                ifnull(value.cast("double"), lit(0.0)).alias(name)
                for name, value in features.items()
            ),
        ).filter(actual.isNotNull() | ~col("is_earlier")),
        "engagement-features",
    )
    is_train = col("is_earlier")
    global_mean = dataset.filter(is_train).agg(avg(actual)).first()[0]
    if global_mean is None:
        return dataset.select("id", actual, lit(0.0).alias("predicted"))

    assembler = VectorAssembler(
        inputCols=[*features, "community_lift"], outputCol="features"
    )
    vectors = assembler.transform(_with_subreddit_target_encoding(dataset, global_mean))
    model = LinearRegression(
        labelCol="actual", regParam=reg_param, solver="normal"
    ).fit(vectors.filter(is_train))
    predicted = greatest("prediction", lit(0.0)).alias("predicted")
    return model.transform(vectors.filter(~is_train)).select("id", actual, predicted)


def _build_features() -> dict[str, Column]:
    hour_angle = radians(col("hour_of_day") * 15)
    compound = col("sentiment_compound")
    return {
        "is_text": col("is_self"),
        "is_question": col("title").contains("?"),
        "on_weekend": col("is_weekend"),
        "hour_sine": sin(hour_angle),
        "hour_cosine": cos(hour_angle),
        "half_day_sine": sin(2 * hour_angle),
        "half_day_cosine": cos(2 * hour_angle),
        "title_size": log1p("title_length"),
        "text_size": log1p("total_length"),
        "tone": compound,
        "intensity": F.abs(compound),
    }


def _with_subreddit_target_encoding(
    dataset: DataFrame, global_mean: float
) -> DataFrame:
    """Add `community_lift`: the subreddit's smoothed, leave-one-out training mean minus the global mean."""
    residual = when(col("is_earlier"), col("actual") - global_mean).otherwise(0.0)
    train_flag = col("is_earlier").cast("int")
    totals = dataset.groupBy("subreddit").agg(
        F.sum(residual).alias("excess"), F.sum(train_flag).alias("posts")
    )
    lift = (col("excess") - residual) / (col("posts") - train_flag + PRIOR_POSTS)
    joined = join_lookup(dataset, totals, "subreddit", spread_by=["id"], how="left")
    return joined.withColumn("community_lift", coalesce(lift, lit(0.0)))
