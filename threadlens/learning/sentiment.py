"""Sentiment models trained on hand-labelled posts, which capture slang that lexicons miss."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    when,
)

from threadlens.functions.sentiment import LABELS
from threadlens.functions.text import split_words
from threadlens.learning.naive_bayes import apply_naive_bayes, fit_naive_bayes
from threadlens.learning.text_classifier import (
    BIAS_TOKEN,
    HASHED_FEATURES,
    classify,
    created_before,
    fit_classifier,
)
from threadlens.operators.evaluation import (
    compute_classification_metrics,
    get_ground_truth,
)
from threadlens.operators.features import with_clean_text
from threadlens.operators.joins import join_lookup
from threadlens.scratch import materialize
from threadlens.sources.sinks import check_safe_to_overwrite, read_table, write_table

GENERAL_MODEL = "general"


def train_sentiment_classifier(
    posts: DataFrame,
    hand_labels: DataFrame,
    cutoff: datetime,
    output_dir: str,
    reg_param: float = 0.003,
    num_features: int = HASHED_FEATURES,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit a logistic regression on labelled posts created before `cutoff`, and classify all later posts.

    Words are hashed into `num_features` features. Training stops on convergence to `tolerance`;
    `max_iterations` is only a safeguard against non-convergence.

    The model is saved to `<output_dir>/model` and reloaded for inference. Accuracy and F1 on the later posts
    are written to `<output_dir>/quality`. With no training examples, every post is predicted neutral.
    """
    texts = _labelled_texts(posts, hand_labels, cutoff)
    estimator = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations,
    )
    model = fit_classifier(_select_training_examples(texts), estimator, num_features)
    test_texts = texts.filter(~col("is_earlier"))
    if model is None:
        predictions = test_texts.withColumns(
            {"predicted": lit("neutral"), "confidence": lit(1 / len(LABELS))}
        )
    else:
        check_safe_to_overwrite(
            posts.sparkSession, f"{output_dir}/model", "metadata", "stages"
        )
        model.write().overwrite().save(f"{output_dir}/model")
        predictions = classify(test_texts, PipelineModel.load(f"{output_dir}/model"))
    return _write_predictions(
        predictions.select("id", "actual", "predicted", "confidence"), [], output_dir
    )


def train_category_sentiment_models(
    posts: DataFrame,
    hand_labels: DataFrame,
    cutoff: datetime,
    output_dir: str,
    min_examples: int = 50,
) -> DataFrame:
    """Fit one model per category on labelled posts before `cutoff`, and apply it to that category's later posts.

    Categories with fewer than `min_examples` fall back to a general model trained on all examples. The models are
    naive Bayes, so one aggregation fits them all, regardless of category count or skew. Models are saved under
    `<output_dir>/models`, and per-category accuracy and F1 are written to `<output_dir>/quality`.
    """
    texts = _labelled_texts(posts, hand_labels, cutoff)
    category_model = concat(lit("category-"), "category")
    model_names = explode(array_compact(array(lit(GENERAL_MODEL), category_model)))
    weights = fit_naive_bayes(
        _select_training_examples(texts).withColumn("model", model_names), LABELS
    )
    weights = weights.filter(
        (col("model") == GENERAL_MODEL) | (col("examples") >= min_examples)
    )
    write_table(weights, f"{output_dir}/models", "parquet", partition_by=["model"])
    saved_weights = read_table(
        posts.sparkSession, f"{output_dir}/models", weights.schema, "parquet"
    )

    fitted_models = saved_weights.filter(col("word") == BIAS_TOKEN).select(
        "model", lit(True).alias("own_model")
    )
    test_texts = (
        texts.filter(~col("is_earlier"))
        .withColumn("model", category_model)
        .transform(join_lookup, fitted_models, "model", spread_by=["id"], how="left")
        .fillna({"own_model": False})
        .withColumn(
            "model", when(col("own_model"), col("model")).otherwise(GENERAL_MODEL)
        )
        .select("id", "category", "own_model", "actual", "model", "words")
    )
    predictions = apply_naive_bayes(test_texts, saved_weights, LABELS, on_tie="neutral")
    return _write_predictions(predictions.drop("model"), ["category"], output_dir)


def _labelled_texts(
    posts: DataFrame, hand_labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the distinct words of each post, excluding posts before `cutoff` that have no ground-truth label."""
    is_train = created_before(cutoff)
    eligible = posts.join(get_ground_truth(hand_labels), "id", "left").filter(
        col("actual").isNotNull() | ~is_train
    )
    words = array_distinct(split_words(col("full_clean_text"))).alias("words")
    texts = with_clean_text(eligible).select(
        "id", "category", "actual", is_train.alias("is_earlier"), words
    )
    return materialize(texts, "labelled-texts")


def _select_training_examples(texts: DataFrame) -> DataFrame:
    return texts.filter("is_earlier").withColumnRenamed("actual", "label")


def _write_predictions(
    predictions: DataFrame, group_cols: list[str], output_dir: str
) -> DataFrame:
    write_table(predictions, f"{output_dir}/predictions", "parquet")
    saved_predictions = read_table(
        predictions.sparkSession,
        f"{output_dir}/predictions",
        predictions.schema,
        "parquet",
    )
    write_table(
        compute_classification_metrics(saved_predictions, group_cols),
        f"{output_dir}/quality",
    )
    return saved_predictions
