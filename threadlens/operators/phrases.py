"""Sentiment scoring for multi-word expressions, such as 'over the moon' or 'kind of'."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    substr,
    transform,
    translate,
    zip_with,
)

from threadlens.functions.arrays import let
from threadlens.operators.scoring import Lexicon
from threadlens.operators.word_table import INLINE_LIMIT, Lookup, WordTable

# Text cleaning removes this character, so a joined phrase cannot collide with a word in the input.
JOINER = "+"
MAX_PHRASE_WORDS = 9


class PhraseMatcher:
    """Matches known phrases in cleaned text. The phrase table requires a `phrase` column and can be any size."""

    def __init__(self, phrases: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._entries = phrases.select(
            col("phrase").alias("word"), size(split("phrase", " ")).alias("entry")
        )
        self._table = WordTable(self._entries, inline_limit)

    @cached_property
    def _lengths(self) -> range:
        longest = self._entries.agg(F.max("entry")).first()[0] or 0
        if longest > MAX_PHRASE_WORDS:
            raise ValueError(
                f"a phrase may have {MAX_PHRASE_WORDS} words, but one has {longest}"
            )
        return range(2, max(longest, 2) + 1)

    def join(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        """Add the column `into`: `text_col` with spaces inside phrases replaced by `JOINER`. Nulls are preserved.

        Overlapping phrases are resolved by leftmost-longest matching.
        """
        tokens = split(text_col, " ")

        def join_phrases(ngrams: Column, lookup: Lookup) -> Column:
            return let(
                tokens,
                lambda words: let(
                    transform(ngrams, lookup),
                    lambda matches: self._joined(words, matches),
                ),
            )

        return self._table.apply(df, let(tokens, self._runs), join_phrases, into)

    def _runs(self, words: Column) -> Column:
        """Build the n-grams starting at each word, ordered by phrase length and then by position."""

        def build_ngrams(length: int) -> Column:
            return transform(
                words,
                lambda _, index: array_join(F.slice(words, index + 1, length), " "),
            )

        return concat(*map(build_ngrams, self._lengths))

    def _joined(self, words: Column, matches: Column) -> Column:
        """Rebuild the text with phrases joined. `matches` holds the word count of each n-gram that is a phrase."""

        def longest_match(_: Column, index: Column) -> Column:
            return greatest(
                lit(1),
                *(
                    matches[size(words) * row + index]
                    for row in range(len(self._lengths))
                ),
            )

        parts = zip_with(
            self._gaps(transform(words, longest_match)),
            words,
            lambda sep, word: concat(sep, word),
        )
        return substr(array_join(parts, ""), lit(2))

    def _gaps(self, match_lengths: Column) -> Column:
        """Return the separator before each word, given the length of the longest phrase starting there (1 if none).

        Encoding each length as one digit lets a regular expression consume the selected phrases in one linear pass.
        """
        pattern = "|".join(
            f"{length}.{{{length - 1}}}" for length in (*self._lengths, 1)
        )
        spans = regexp_extract_all(
            array_join(match_lengths.cast("array<string>"), ""), lit(pattern), 0
        )
        return flatten(
            transform(
                spans,
                lambda digits: array_prepend(
                    array_repeat(lit(JOINER), F.length(digits) - 1), " "
                ),
            )
        )


class PhraseLexicon:
    """Scores cleaned text like `Lexicon`, treating each `phrase` in a second table as one token of its `kind`.

    An 'idiom' uses its own `valence` instead of those of its words, and can be intensified or negated by preceding
    words. A 'degree' or 'negator' phrase modifies what follows it. Phrases must be two or more cleaned words
    separated by single spaces; shorter entries are ignored, and duplicate rows are allowed.
    """

    def __init__(
        self, lexicon: DataFrame, phrases: DataFrame, inline_limit: int = INLINE_LIMIT
    ):
        phrases = phrases.filter(col("phrase").contains(" "))
        phrase_tokens = phrases.replace("idiom", "sentiment", "kind").withColumn(
            "token", translate("phrase", " ", JOINER)
        )
        entries = (
            table.select("token", "kind", "valence")
            for table in (lexicon, phrase_tokens)
        )
        self._lexicon = Lexicon(DataFrame.union(*entries), inline_limit=inline_limit)
        self._phrases = PhraseMatcher(phrases, inline_limit)

    def score(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        return self._lexicon.score(
            self._phrases.join(df, text_col, "_phrased"), "_phrased", into
        ).drop("_phrased")
