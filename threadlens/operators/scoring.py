"""Sentiment scoring for a text column, using a lexicon or a custom model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from string import punctuation
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    btrim,
    col,
    exp,
    greatest,
    length,
    lit,
    lower,
    pandas_udf,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from threadlens import schemas
from threadlens.functions.arrays import let, make_struct
from threadlens.functions.sentiment import (
    BASIC_RULES,
    RawText,
    SentimentRules,
    neutral_scores,
    compute_rule_scores,
    sentiment_label,
)
from threadlens.functions.text import normalize_whitespace, split_words
from threadlens.operators.word_table import INLINE_LIMIT, Lookup, WordTable

log = logging.getLogger(__name__)

SHARES = ("pos", "neg", "neu")
SCORES = ("compound", *SHARES)


class SentimentModel(Protocol):
    """Interface for models that map text to the four sentiment scores."""

    def score(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        """Add the column `into`: a struct of compound, pos, neg and neu scores for `text_col`."""


class Lexicon:
    """Rule-based sentiment model backed by a table of `token`, `kind` and `valence`.

    The kind of a token is 'sentiment', 'degree' or 'negator'. Expects cleaned text unless the rules
    include emphasis.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rules: SentimentRules = BASIC_RULES,
        inline_limit: int = INLINE_LIMIT,
    ):
        entry = make_struct(kind=col("kind"), valence=col("valence").cast("double"))
        self._table = WordTable(
            lexicon.select("token", entry).toDF("word", "entry"), inline_limit
        )
        self._rules = rules

    def score(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        def compute_scores(words: Column, lookup: Lookup) -> Column:
            return compute_rule_scores(
                words, lookup, self._rules, RawText(col(text_col), col("_written"))
            )

        if not self._rules.emphasis:
            return self._table.apply(
                df,
                _without_single_characters(split(text_col, " ")),
                compute_scores,
                into,
            )
        lowered = split_words(lower(array_join("_written", " ")))
        return self._table.apply(
            self._with_written_words(df, text_col), lowered, compute_scores, into
        ).drop("_written")

    def _with_written_words(self, df: DataFrame, text_col: str) -> DataFrame:
        """Tokenize raw text, stripping surrounding punctuation unless the token is in the lexicon (e.g. emoticons)."""

        def strip_token(token: Column, entry: Column) -> Column:
            return when(entry.isNull(), btrim(token, lit(punctuation))).otherwise(token)

        def clean_tokens(lowered: Column, lookup: Lookup) -> Column:
            return _without_single_characters(
                zip_with(split("_spaced", " "), transform(lowered, lookup), strip_token)
            )

        normalized = df.withColumn("_spaced", normalize_whitespace(col(text_col)))
        return self._table.apply(
            normalized, split(lower("_spaced"), " "), clean_tokens, "_written"
        ).drop("_spaced")


class WordWeights:
    """Linear model for cleaned text, backed by a table of `token`, `w_pos`, `w_neg` and `w_neu`.

    Each class logit is the sum of its word weights divided by the square root of the word count. The class
    probabilities are the softmax of the three logits, and the compound score is `pos` minus `neg`.
    """

    def __init__(self, weights: DataFrame, inline_limit: int = INLINE_LIMIT):
        entry = make_struct(**{label: col(f"w_{label}") for label in SHARES})
        self._table = WordTable(
            weights.select("token", entry).toDF("word", "entry"), inline_limit
        )

    def score(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        def compute_scores(words: Column, weights: Lookup) -> Column:
            return let(words, lambda bound_words: self._scores(bound_words, weights))

        return self._table.apply(df, split_words(col(text_col)), compute_scores, into)

    @staticmethod
    def _scores(words: Column, weights: Lookup) -> Column:
        def exponentiate(sums: Column) -> Column:
            max_sum = greatest(*(sums[label] for label in SHARES))
            return make_struct(
                **{s: exp((sums[s] - max_sum) / sqrt(size(words))) for s in SHARES}
            )

        def normalize(exp_logits: Column) -> Column:
            probs = {
                label: exp_logits[label]
                / (exp_logits["pos"] + exp_logits["neg"] + exp_logits["neu"])
                for label in SHARES
            }
            return make_struct(compound=probs["pos"] - probs["neg"], **probs)

        exp_logits = aggregate(
            array_compact(transform(words, weights)),
            make_struct(**dict.fromkeys(SHARES, 0.0)),
            lambda sums, weight: make_struct(
                **{label: sums[label] + weight[label] for label in SHARES}
            ),
            exponentiate,
        )
        return when(size(words) > 0, let(exp_logits, normalize)).otherwise(
            neutral_scores()
        )


class PythonModel:
    """Runs a Python model, such as a neural network, in a pandas UDF.

    `load` is called once per task. It must return a function that takes a batch of non-null texts and
    returns a pandas DataFrame with the columns compound, pos, neg and neu, preserving row order.
    """

    def __init__(self, load: Callable[[], Callable[[pd.Series], pd.DataFrame]]):
        self._load = load

    def score(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        load, columns = self._load, list(SCORES)

        @pandas_udf(schemas.to_ddl(dict.fromkeys(SCORES, "double")))
        def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            predict = load()
            for texts in batches:
                yield predict(texts.fillna(""))[columns]

        return df.withColumn(into, score_batches(text_col))


def score_sentiment(df: DataFrame, text_col: str, model: SentimentModel) -> DataFrame:
    """Add the four `sentiment_*` scores and the label `sentiment_category`.

    Null or empty text is scored as fully neutral, regardless of the model.
    """

    def add_label(scores: Column) -> Column:
        return make_struct(
            **{name: scores[name] for name in SCORES},
            category=sentiment_label(scores["compound"]),
        )

    scores = when(col(text_col) != "", col("_scores")).otherwise(neutral_scores())
    return (
        model.score(df, text_col, "_scores")
        .withColumn("_scores", let(scores, add_label))
        .withColumns(
            {
                name: col("_scores")[name.removeprefix("sentiment_")]
                for name in schemas.SENTIMENT
            }
        )
        .drop("_scores")
    )


def score_with_model(
    df: DataFrame,
    text_col: str,
    model: SentimentModel | None = None,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Score with `model` if provided; otherwise fall back to rule-based scoring with `lexicon`."""
    if model is None and lexicon is None:
        raise ValueError("scoring needs a model or a lexicon to fall back on")
    return score_sentiment(df, text_col, Lexicon(lexicon) if model is None else model)


def backfill_sentiment(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Score `full_clean_text` if any sentiment column is missing. Null values alone do not trigger a backfill."""
    missing_cols = [name for name in schemas.SENTIMENT if name not in posts.columns]
    if not missing_cols:
        return posts
    if "full_clean_text" not in posts.columns:
        log.warning(
            "posts lack %s and have no cleaned text to score", ", ".join(missing_cols)
        )
        return posts
    log.warning("posts lack %s; scoring their text", ", ".join(missing_cols))
    return score_sentiment(posts, "full_clean_text", model)


def _without_single_characters(words: Column) -> Column:
    return F.filter(words, lambda word: length(word) > 1)
