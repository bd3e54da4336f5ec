"""Keyword queries by category and subreddit, and coverage checks for the lemma and lexicon tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import keywords, language, sketches
from threadlens.operators.features import with_clean_text
from threadlens.operators.scoring import score_sentiment
from threadlens.operators.snapshots import stack_kinds
from threadlens.operators.tokens import with_keywords
from threadlens.sources.archive import Archive


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per category and keyword."""
    return keywords.keyword_frequency(
        with_keywords(Archive(spark, data_dir).tokenized_posts()), ["category"]
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent post keywords per subreddit."""
    return keywords.top_keywords(
        with_keywords(Archive(spark, data_dir).tokenized_posts()), ["subreddit"]
    )


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords with the largest week-over-week growth in each category."""
    return keywords.trending_keywords(
        with_keywords(Archive(spark, data_dir).tokenized_posts())
    )


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post and comment terms most specific to each subreddit."""
    archive = Archive(spark, data_dir)
    return keywords.distinctive_terms(
        stack_kinds(archive.tokenized_posts(), archive.tokenized_comments())
    )


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per keyword over the posts with that keyword and over their comments."""
    archive = Archive(spark, data_dir)
    posts = score_sentiment(
        with_keywords(archive.tokenized_posts()), "full_clean_text", archive.lexicon
    )
    return keywords.keyword_sentiment(posts, archive.scored_comments())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that make up at least 0.2% of a category's comment tokens, with approximate counts."""
    return sketches.frequent_terms(
        Archive(spark, data_dir).tokenized_comments(), "category"
    )


def unlisted_plurals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely plurals in post text that are missing from the lemma table and therefore split keyword counts."""
    archive = Archive(spark, data_dir)
    return language.unlisted_plurals(
        with_clean_text(archive.posts()), "full_clean_text", archive.table("lemmas")
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that carry sentiment according to the hand labels but are missing from the lexicon."""
    archive = Archive(spark, data_dir)
    return language.find_lexicon_gaps(
        archive.posts(), *map(archive.table, ("hand_labels", "lexicon", "stopwords"))
    )
