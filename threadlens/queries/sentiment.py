"""Sentiment scoring, and sentiment aggregates by group, thread and time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from threadlens import schemas
from threadlens.functions.sentiment import ALL_RULES, EMPHASIS_RULES
from threadlens.operators import features, moods, scoring
from threadlens.operators.phrases import PhraseLexicon
from threadlens.operators.snapshots import stack_kinds
from threadlens.operators.taxonomy import expand_category_scopes
from threadlens.sources.archive import Archive


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each post using the lexicon with degree modifier, negation and contrast rules."""
    return Archive(spark, data_dir).scored_posts().select("id", *schemas.SENTIMENT)


def score_sentiment_emphasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment's raw text, accounting for capitalization, punctuation and emoticons."""
    archive = Archive(spark, data_dir)
    lexicon = scoring.Lexicon(archive.table("lexicon"), EMPHASIS_RULES)
    return scoring.score_sentiment(archive.comments(), "body", lexicon).select(
        "id", *schemas.SENTIMENT
    )


def score_sentiment_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned text of each post and comment with all published rules, including idioms.

    Emphasis rules are disabled because cleaning removes emphasis. Proportions are rounded to three
    decimals to be comparable with scores stored by NLTK-based tools.
    """
    archive = Archive(spark, data_dir)
    lexicon = scoring.Lexicon(
        archive.table("lexicon"), replace(ALL_RULES, emphasis=False)
    )
    return _score_posts_and_comments(archive, lexicon)


def score_sentiment_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts and comments, treating each of the archive's idioms and degree phrases as a single token."""
    archive = Archive(spark, data_dir)
    return _score_posts_and_comments(
        archive,
        PhraseLexicon(archive.table("lexicon"), archive.table("sentiment_phrases")),
    )


def score_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment using the archive's word weights instead of the lexicon."""
    archive = Archive(spark, data_dir)
    model = scoring.WordWeights(archive.table("model_weights"))
    scored_df = scoring.score_with_model(
        features.with_clean_text(archive.comments()), "clean_body", model
    )
    return scored_df.select("id", *schemas.SENTIMENT)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment label distribution of posts and comments, overall and per category."""
    scored_df = Archive(spark, data_dir).scored_writings()
    return moods.sentiment_distribution(
        expand_category_scopes(scored_df), ["kind", "scope", "category"]
    )


def sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentiment label's share of labelled posts and comments per category."""
    return moods.sentiment_crosstab(
        Archive(spark, data_dir).scored_writings(), ["kind", "category"]
    )


def comment_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean comment sentiment and the percentage of comments per label for each post."""
    archive = Archive(spark, data_dir)
    return moods.comment_sentiment_summary(archive.posts(), archive.scored_comments())


def post_vs_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment by the parent post's category and sentiment label."""
    archive = Archive(spark, data_dir)
    return moods.post_vs_comment_sentiment(
        archive.scored_posts(), archive.scored_comments()
    )


def rolling_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling seven-day sentiment with the previous seven days, per category and day."""
    return moods.rolling_sentiment_trend(Archive(spark, data_dir).scored_posts())


def _score_posts_and_comments(
    archive: Archive, model: scoring.SentimentModel
) -> DataFrame:
    posts = features.score_posts(archive.posts(), model)
    comments = features.enrich_comments(archive.comments(), model)
    return stack_kinds(posts, comments).select("kind", "id", *schemas.SENTIMENT)
