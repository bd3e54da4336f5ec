"""Tokenization, stop word removal, lemmatization and keyword extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    explode_outer,
    length,
    lit,
    size,
    split,
    transform,
    when,
)

from threadlens.functions.arrays import let, most_frequent
from threadlens.functions.text import remove_links, tokenize
from threadlens.operators.word_table import INLINE_LIMIT, Lookup, WordTable

MIN_LENGTH = 3
KEYWORDS_PER_POST = 5
KEYWORD_SEPARATOR = ", "


class Vocabulary:
    """A language's stop words (`word`) and noun lemmas (`form`, `lemma`)."""

    def __init__(
        self, stopwords: DataFrame, lemmas: DataFrame, inline_limit: int = INLINE_LIMIT
    ):
        self.stopwords = WordTable(
            stopwords.withColumn("entry", lit(True)), inline_limit
        )
        self.lemmas = WordTable(
            lemmas.select("form", "lemma").toDF("word", "entry"), inline_limit
        )


def remove_stopwords(
    df: DataFrame, tokens: Column, vocabulary: Vocabulary, into: str
) -> DataFrame:
    """Add the column `into` with stop words and tokens shorter than three characters removed."""

    def filter_tokens(words: Column, lookup: Lookup) -> Column:
        return F.filter(
            words,
            lambda word, index: (length(word) >= MIN_LENGTH)
            & lookup(word, index).isNull(),
        )

    return vocabulary.stopwords.apply(df, tokens, filter_tokens, into)


def lemmatize(
    df: DataFrame, tokens: Column, vocabulary: Vocabulary, into: str
) -> DataFrame:
    """Add the column `into` with each known word form replaced by its lemma. Replacement is not recursive."""

    def replace_with_lemmas(words: Column, lookup: Lookup) -> Column:
        return transform(words, lambda word, index: coalesce(lookup(word, index), word))

    return vocabulary.lemmas.apply(df, tokens, replace_with_lemmas, into)


def with_tokens(df: DataFrame, clean_text: Column, vocabulary: Vocabulary) -> DataFrame:
    """Add `processed_tokens`: the cleaned text's lemmatized content words, preserving order and duplicates."""
    filtered = remove_stopwords(
        df, tokenize(clean_text), vocabulary, "processed_tokens"
    )
    return lemmatize(filtered, col("processed_tokens"), vocabulary, "processed_tokens")


def with_post_tokens(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `processed_tokens` from `full_clean_text`.

    Post text gets a second cleaning pass. That can only affect links formed by stripping
    punctuation, as in 'h.ttps://...', so only link removal is repeated.
    """
    return with_tokens(posts, remove_links(col("full_clean_text")), vocabulary)


def with_keywords(posts: DataFrame, k: int = KEYWORDS_PER_POST) -> DataFrame:
    """Add `top_keywords`: the `k` most frequent `processed_tokens`, comma-separated, or null if there are none."""
    keywords = let(
        most_frequent(col("processed_tokens"), k),
        lambda words: when(size(words) > 0, array_join(words, KEYWORD_SEPARATOR)),
    )
    return posts.withColumn("top_keywords", keywords)


def explode_keywords(posts: DataFrame) -> DataFrame:
    """Explode `top_keywords` into one row per post and `keyword`."""
    keywords = explode(split("top_keywords", KEYWORD_SEPARATOR))
    return posts.withColumn("keyword", keywords).filter(col("keyword") != "")


def explode_tokens(df: DataFrame) -> DataFrame:
    """Explode `processed_tokens` into one row per token, in the column `term`.

    With a plain `explode`, Spark infers a non-empty array filter that tokenizes every text two more times.
    """
    return df.withColumn("term", explode_outer("processed_tokens")).dropna(
        subset="term"
    )
