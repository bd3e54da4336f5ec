"""Category prediction for posts in subreddits that are missing from the taxonomy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from threadlens.learning.naive_bayes import apply_naive_bayes, fit_naive_bayes
from threadlens.learning.text_classifier import created_before
from threadlens.operators.taxonomy import Taxonomy, subreddit_join_key
from threadlens.scratch import materialize


def classify_unknown_posts(
    posts: DataFrame, taxonomy: Taxonomy, cutoff: datetime, smoothing: float = 0.5
) -> DataFrame:
    """Train on the tokens of categorized posts before `cutoff`, and predict a category for all other posts.

    Later posts covered by the taxonomy keep their `known_category` alongside `predicted_category` for
    validation. The prediction is null only if there are no training examples.
    """
    label = col("listed.category")
    texts = materialize(
        posts.join(
            taxonomy.communities(), subreddit_join_key() == col("community"), "left"
        ).select(
            "id",
            lit("categories").alias("model"),
            label.alias("label"),
            col("processed_tokens").alias("words"),
            (label.isNotNull() & created_before(cutoff)).alias("is_example"),
        ),
        "category-texts",
    )
    train_texts = texts.filter("is_example")
    inference_texts = texts.filter(~col("is_example"))
    if categories := sorted(
        name for (name,) in train_texts.select("label").distinct().collect()
    ):
        weights = fit_naive_bayes(train_texts, categories, smoothing)
        predictions = apply_naive_bayes(
            inference_texts, weights, categories, on_tie=categories[0]
        )
    else:
        predictions = inference_texts.withColumn("predicted", lit(None).cast("string"))
    return predictions.select("id", "label", "predicted").toDF(
        "id", "known_category", "predicted_category"
    )
