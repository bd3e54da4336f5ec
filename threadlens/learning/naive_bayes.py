"""Naive Bayes implemented as an aggregation and a join, scaling to any number of models and any vocabulary size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    count_if,
    explode,
    log,
    struct,
    when,
    zip_with,
)

from threadlens.functions.arrays import make_struct
from threadlens.learning.text_classifier import BIAS_TOKEN
from threadlens.operators.joins import join_lookup


def fit_naive_bayes(
    examples: DataFrame, labels: Sequence[str], smoothing: float = 1.0
) -> DataFrame:
    """Fit on (`model`, `label`, `words`) examples and return per-label log `weights` for each `model` and `word`.

    Log priors are stored as the weights of `BIAS_TOKEN`, which is added to every text. Weights are decimals,
    so their sum is deterministic regardless of aggregation order.
    """
    is_prior = col("word") == BIAS_TOKEN
    word_counts = col("uses")
    label_indices = range(len(labels))
    counts_by_label = array(*(count_if(col("label") == label) for label in labels))
    counts = (
        _explode_words(examples)
        .groupBy("model", "word")
        .agg(counts_by_label.alias("uses"))
    )
    totals = counts.groupBy("model").agg(
        F.sum(when(is_prior, sum(word_counts[i] for i in label_indices))).alias(
            "examples"
        ),
        array(
            *(F.sum(when(~is_prior, word_counts[i] + smoothing)) for i in label_indices)
        ).alias("all_words"),
    )

    def log_prob(count: Column, total_words: Column) -> Column:
        total = when(is_prior, col("examples") + smoothing * len(labels)).otherwise(
            total_words
        )
        return log((count + smoothing) / total).cast("decimal(8,5)")

    joined = join_lookup(counts, totals, "model", spread_by=["word"])
    return joined.select(
        "model",
        "word",
        "examples",
        zip_with(word_counts, "all_words", log_prob).alias("weights"),
    )


def apply_naive_bayes(
    texts: DataFrame, weights: DataFrame, labels: Sequence[str], on_tie: str
) -> DataFrame:
    """Replace `words` with the label `predicted` by each row's `model`, or `on_tie` if the model has no weights."""
    join_key = struct("model", "word").alias("feature")
    lookup = weights.select(join_key, "weights")
    joined = join_lookup(
        _explode_words(texts).select("*", join_key),
        lookup,
        "feature",
        spread_by=["id"],
        how="left",
    )
    label_scores = (
        make_struct(
            odds=F.sum(col("weights")[i]), preferred=label == on_tie, label=label
        )
        for i, label in enumerate(labels)
    )
    best_label = array_max(array(*label_scores))["label"]
    return joined.groupBy(*texts.drop("words").columns).agg(
        best_label.alias("predicted")
    )


def _explode_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("word", explode(array_append("words", BIAS_TOKEN))).drop(
        "words"
    )
