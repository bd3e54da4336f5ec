"""Evaluate sentiment scorers against hand labels and sample posts for manual labelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    least,
    lit,
    max_by,
    row_number,
    size,
    struct,
    try_divide,
    xxhash64,
)

from threadlens.functions.sentiment import LABELS
from threadlens.operators.features import score_posts
from threadlens.operators.ranking import top_k
from threadlens.operators.scoring import Lexicon
from threadlens.scratch import materialize

LEXICON_SCORER = "lexicon"


def get_ground_truth(hand_labels: DataFrame) -> DataFrame:
    """Return the latest hand label per post `id` as `actual`, ignoring labels outside the three classes."""
    return (
        hand_labels.filter(col("label").isin(*LABELS))
        .groupBy(col("post_id").alias("id"))
        .agg(max_by("label", "label_id").alias("actual"))
    )


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest `predicted` value per post `id` and `model`, even if it is not a valid label."""
    return predictions.groupBy(col("post_id").alias("id"), "model").agg(
        max_by("predicted", "prediction_id").alias("predicted")
    )


def build_evaluation_cases(
    posts: DataFrame, hand_labels: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one row for each model's latest prediction on each post with a ground-truth label."""
    return posts.join(get_ground_truth(hand_labels), "id").join(
        get_latest_predictions(predictions), "id"
    )


def compute_classification_metrics(
    cases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, per-class F1 and `macro_f1` for each group from the `actual` and `predicted` labels.

    An invalid prediction counts as incorrect and belongs to no class. A class absent from both the
    ground truth and the predictions has a null F1 and is excluded from the macro average.
    """
    actual = col("actual")
    predicted = col("predicted")

    def f1_score(label: str) -> Column:
        true_positives = count_if((actual == label) & (predicted == label))
        return try_divide(
            2 * true_positives, count_if(actual == label) + count_if(predicted == label)
        )

    f1_scores = array_compact(array(*(f"f1_{label}" for label in LABELS)))
    return (
        cases.dropna(subset=[*by, "actual"])
        .groupBy(*by)
        .agg(
            count("*").alias("cases"),
            count_if(actual == predicted).alias("correct"),
            *(f1_score(label).alias(f"f1_{label}") for label in LABELS),
        )
        .withColumns(
            {
                "accuracy": try_divide("correct", "cases"),
                "macro_f1": try_divide(
                    aggregate(f1_scores, lit(0.0), lambda acc, x: acc + x),
                    size(f1_scores),
                ),
            }
        )
    )


def compare_scorers(
    posts: DataFrame, hand_labels: DataFrame, predictions: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Rank the stored models and the lexicon scorer (reported as 'lexicon') by accuracy within each category.

    Only posts with a prediction from every scorer are included, so all are evaluated on the same cases.
    """
    external = predictions.filter(col("model") != LEXICON_SCORER)
    per_post = (
        get_latest_predictions(external)
        .groupBy("id")
        .agg(collect_list(struct("model", "predicted")).alias("given"))
    )
    model_predictions = coalesce("given", array())
    lexicon_prediction = struct(
        lit(LEXICON_SCORER).alias("model"), col("sentiment_category").alias("predicted")
    )
    cases = (
        get_ground_truth(hand_labels)
        .join(per_post, "id", "left")
        .filter(
            size(model_predictions) == external.agg(count_distinct("model")).scalar()
        )
        .join(posts, "id")
        .transform(score_posts, lexicon)
        .select(
            "category",
            "actual",
            inline(array_append(model_predictions, lexicon_prediction)),
        )
    )
    rank_window = Window.partitionBy("category").orderBy(desc("accuracy"), "model")
    return compute_classification_metrics(cases, ["category", "model"]).withColumn(
        "rank", row_number().over(rank_window)
    )


def draw_validation_sample(
    posts: DataFrame, hand_labels: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Sample unlabelled scored posts, stratified by subreddit and sentiment category, and add sampling weights.

    Posts are ordered by a hash of the seed and their id, so the sample is independent of row order and retries.
    """
    strata = ["subreddit", "sentiment_category"]
    labelled_ids = hand_labels.select(col("post_id").alias("id")).distinct()
    unlabelled = posts.dropna(subset="subreddit").join(labelled_ids, "id", "left_anti")
    candidates = materialize(unlabelled.select("id", *strata), "sample-candidates")
    stratum_sizes = candidates.groupBy(*strata).agg(count("*").alias("stratum_size"))
    return (
        top_k(
            candidates,
            strata,
            [xxhash64(lit(seed), "id"), "id"],
            per_stratum,
            rank="draw_no",
        )
        .join(stratum_sizes, strata)
        .select(*strata, "draw_no", "id", "stratum_size")
        .withColumn(
            "weight", col("stratum_size") / least("stratum_size", lit(per_stratum))
        )
    )
