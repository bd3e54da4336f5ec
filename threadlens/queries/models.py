"""Sentiment model evaluation and model training on the archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadlens.learning import categories, engagement, sentiment, topics
from threadlens.operators import evaluation
from threadlens.queries.defaults import TRAINING_CUTOFF, resolve_output_folder
from threadlens.sources.archive import Archive


def label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's accuracy against hand labels, per subreddit."""
    return _evaluate_models(Archive(spark, data_dir)).select(
        "model", "subreddit", "cases", "correct", "accuracy"
    )


def label_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's per-class and macro F1 against hand labels, per subreddit."""
    f1_columns = ("f1_positive", "f1_negative", "f1_neutral", "macro_f1")
    return _evaluate_models(Archive(spark, data_dir)).select(
        "model", "subreddit", "cases", *f1_columns
    )


def compare_sentiment_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lexicon against the external models in each category, using the same hand-labelled posts."""
    archive = Archive(spark, data_dir)
    ranked_scorers = evaluation.compare_scorers(
        archive.posts(),
        archive.table("hand_labels"),
        archive.table("model_predictions"),
        archive.lexicon,
    )
    return ranked_scorers.select(
        "category", "model", "cases", "accuracy", "macro_f1", "rank"
    )


def draw_validation_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 1
) -> DataFrame:
    """Sample unlabelled posts for manual annotation, stratified by subreddit and predicted sentiment."""
    archive = Archive(spark, data_dir)
    return evaluation.draw_validation_sample(
        archive.scored_posts(), archive.table("hand_labels"), per_stratum, seed
    )


def train_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a sentiment classifier on hand-labelled posts before `cutoff` and predict labels for newer posts."""
    archive = Archive(spark, data_dir)
    return sentiment.train_sentiment_classifier(
        archive.posts(),
        archive.table("hand_labels"),
        cutoff,
        resolve_output_folder(spark, output),
    )


def train_category_sentiment_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train one sentiment model per category to label newer posts, since word usage varies between communities."""
    archive = Archive(spark, data_dir)
    return sentiment.train_category_sentiment_models(
        archive.posts(),
        archive.table("hand_labels"),
        cutoff,
        resolve_output_folder(spark, output),
    )


def classify_unknown_posts(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category from the text of each post whose subreddit is not in the taxonomy."""
    archive = Archive(spark, data_dir)
    return categories.classify_unknown_posts(
        archive.tokenized_posts(), archive.taxonomy, cutoff
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a twelve-topic model and return each post's dominant topic with that topic's top terms."""
    posts = Archive(spark, data_dir).tokenized_posts()
    return topics.discover_topics(posts.select("id", "category", "processed_tokens"))


def predict_engagement(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual comment engagement for newer posts, using features known at posting time."""
    return engagement.predict_engagement(
        Archive(spark, data_dir).measured_posts(), cutoff
    )


def _evaluate_models(archive: Archive) -> DataFrame:
    cases = evaluation.build_evaluation_cases(
        archive.posts(),
        archive.table("hand_labels"),
        archive.table("model_predictions"),
    )
    return evaluation.compute_classification_metrics(cases, ["model", "subreddit"])
