"""Rule-based sentiment scoring as column expressions over tokens and their lexicon entries.

The rules and constants are those published by Hutto and Gilbert, "VADER: A Parsimonious Rule-based
Model for Sentiment Analysis of Social Media Text", ICWSM 2014.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_overlap,
    bround,
    coalesce,
    element_at,
    exists,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    nanvl,
    octet_length,
    replace,
    signum,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from threadlens.functions.arrays import let, make_struct

LABELS = ("negative", "neutral", "positive")
LABEL_THRESHOLD = 0.05

# VADER rule weights.
DEGREE_BY_DISTANCE = (1.0, 0.95, 0.9)
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
NORMALIZATION_ALPHA = 15
NEGATION_FACTOR = -0.74
DEGREE_INCREMENT = 0.293
ALL_CAPS_INCREMENT = 0.733
EXCLAMATION_STEP, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_STEP, MANY_QUESTIONS = 0.18, 0.96
NEVER_SO_NEAR, NEVER_SO_FAR = 1.5, 1.25

# VADER phrases: idioms with their valence, and phrases that dampen the following words.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}
SOFTENING_PHRASES = ("just enough", "kind of", "sort of")

# Candidate idiom spans as inclusive (start, end) offsets from a sentiment word, in priority order.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))


@dataclass(frozen=True)
class SentimentRules:
    """Optional rules applied in addition to degree modifiers, negation and contrastive 'but'.

    Attributes:
        emphasis: Score the raw text, accounting for capitalization, '!', '?' and emoticons.
        phrases: Apply the rules for idioms, 'kind of', 'never so' and 'least'.
        first_context: Score a repeated word in the context of its first occurrence, as NLTK's scorer does.
        share_decimals: Decimal places for the pos, neg and neu proportions, or None to skip rounding.
    """

    emphasis: bool = False
    phrases: bool = False
    first_context: bool = False
    share_decimals: int | None = None


BASIC_RULES = SentimentRules()
EMPHASIS_RULES = SentimentRules(emphasis=True)
ALL_RULES = SentimentRules(
    emphasis=True, phrases=True, first_context=True, share_decimals=3
)


def sentiment_label(compound: Column) -> Column:
    """Label a score 'positive' if >= 0.05, 'negative' if <= -0.05, otherwise 'neutral' (including null and NaN)."""
    score = nanvl(compound, lit(0.0))
    return (
        when(score >= LABEL_THRESHOLD, "positive")
        .when(score <= -LABEL_THRESHOLD, "negative")
        .otherwise("neutral")
    )


def neutral_scores() -> Column:
    """Return the fully neutral scores used for missing text."""
    return make_struct(compound=0.0, pos=0.0, neg=0.0, neu=1.0)


class RawText(NamedTuple):
    """The original text and its case-preserved tokens. Used only by the emphasis rules."""

    text: Column
    words: Column


def compute_rule_scores(
    words: Column,
    lookup: Callable[[Column, Column], Column],
    rules: SentimentRules,
    raw: RawText,
) -> Column:
    """Return a struct of compound, pos, neg and neu scores for an array of lowercase words.

    `lookup` takes a word and its index and returns its `(kind, valence)`, or null if it is not in the lexicon.
    """

    def score_words(words: Column) -> Column:
        features = {
            "entries": transform(words, lookup),
            "contrast_at": array_position(words, "but") - 1,
        }
        if rules.emphasis:
            features |= {
                "written": raw.words,
                "some_calm": exists(raw.words, lambda word: ~_is_all_caps(word)),
            }
        valences = let(
            make_struct(**features),
            lambda bound: _TokenContext(words, bound, rules).values(),
        )
        emphasis = _punctuation_emphasis(raw.text) if rules.emphasis else lit(0.0)
        return _scores(valences, size(words), emphasis, rules)

    return let(words, score_words)


class _TokenContext:
    """The tokens of a single text and their precomputed features, indexed by position."""

    def __init__(self, words: Column, features: Column, rules: SentimentRules):
        self.words = words
        self.facts = features
        self.rules = rules
        self.entries = features["entries"]
        self.written = features["written"] if rules.emphasis else words

    def values(self) -> Column:
        """Return the context-adjusted valence of each sentiment word."""
        return array_compact(
            transform(
                self.entries,
                lambda entry, idx: when(entry["kind"] == "sentiment", self._value(idx)),
            )
        )

    def _value(self, idx: Column) -> Column:
        if self.rules.first_context:
            score = let(
                array_position(self.written, self.written[idx]).cast("int") - 1,
                self._in_context,
            )
        else:
            score = self._in_context(idx)
        contrast_idx = self.facts["contrast_at"]
        return score * (
            when((contrast_idx < 0) | (idx == contrast_idx), 1.0)
            .when(idx < contrast_idx, BEFORE_CONTRAST)
            .otherwise(AFTER_CONTRAST)
        )

    def _in_context(self, idx: Column) -> Column:
        valence = self.entries[idx]["valence"]
        if self.rules.emphasis:
            valence += signum(valence) * self._shout(idx)
        score = aggregate(
            lit([1, 2, 3]),
            valence,
            lambda acc, distance: self._modified(acc, idx, distance),
        )
        return self._with_phrases(score, idx) if self.rules.phrases else score

    def _modified(self, score: Column, idx: Column, distance: Column) -> Column:
        """Adjust `score` for any modifier `distance` tokens before `idx`."""
        modifier = get(self.entries, idx - distance)
        kind = modifier["kind"]
        valence = modifier["valence"]
        boost = (
            valence + self._shout(idx - distance) if self.rules.emphasis else valence
        )
        boost *= element_at(lit(list(DEGREE_BY_DISTANCE)), distance) * when(
            score < 0, -1.0
        ).otherwise(1.0)
        factor = when(kind == "negator", valence).otherwise(1.0)
        boosted_score = when(kind == "degree", score + boost).otherwise(score)
        if self.rules.phrases:
            return boosted_score * coalesce(self._phrase_factor(idx, distance), factor)
        return when(modifier.isNull(), score).otherwise(boosted_score * factor)

    def _shout(self, idx: Column) -> Column:
        return when(
            self.facts["some_calm"] & _is_all_caps(self.written[idx]),
            ALL_CAPS_INCREMENT,
        ).otherwise(0.0)

    def _phrase_factor(self, idx: Column, distance: Column) -> Column:
        """Return the phrase multiplier: 'never so' intensifies, and any "n't" word not in the lexicon negates."""
        is_never = self._is(idx - distance, "never")
        after_so = self._is(idx - 1, "so", "this")
        after_never_so = is_never & self._is(idx - 2, "so", "this")
        not_in_lexicon = get(self.entries, idx - distance).isNull()
        return when(
            self._is_plain(idx - distance),
            when((distance == 2) & is_never & after_so, NEVER_SO_NEAR)
            .when((distance == 3) & (after_never_so | after_so), NEVER_SO_FAR)
            .when(
                not_in_lexicon & get(self.words, idx - distance).contains("n't"),
                NEGATION_FACTOR,
            ),
        )

    def _with_phrases(self, score: Column, idx: Column) -> Column:
        def ngram(start: int, end: int) -> Column:
            return array_join(
                F.slice(self.words, idx + (start + 1), end - start + 1), " "
            )

        idioms = map_from_arrays(lit(list(IDIOMS)), lit(list(IDIOMS.values())))
        can_match_phrases = self._is_plain(idx - 3)
        idiom_valence = when(
            can_match_phrases,
            coalesce(*(idioms[ngram(*span)] for span in _IDIOM_SPANS)),
        )
        has_dampener = arrays_overlap(
            array(ngram(-3, -2), ngram(-2, -1)), lit(list(SOFTENING_PHRASES))
        )
        dampening = when(
            when(can_match_phrases, has_dampener), DEGREE_INCREMENT
        ).otherwise(0.0)
        is_hedge = self._is(idx, "kind") & self._is(idx + 1, "of")
        after_least = (
            self._is(idx - 1, "least")
            & self._is_plain(idx - 1)
            & ~self._is(idx - 2, "at", "very")
        )
        factor = when(is_hedge, 0.0).when(after_least, NEGATION_FACTOR).otherwise(1.0)
        return (coalesce(idiom_valence, score) - dampening) * factor

    def _is(self, idx: Column, *choices: str) -> Column:
        return get(self.words, idx).isin(*choices).eqNullSafe(True)

    def _is_plain(self, idx: Column) -> Column:
        """Return whether the token at `idx` exists and is not a sentiment word."""
        return (idx >= 0) & ~get(self.entries, idx)["kind"].eqNullSafe("sentiment")


def _is_all_caps(word: Column) -> Column:
    return word.rlike(r"\p{Lu}") & ~word.rlike(r"\p{Ll}")


def _punctuation_emphasis(text: Column) -> Column:
    def count_char(char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char)))

    question_count = count_char("?")
    question_boost = (
        when(question_count < 2, 0.0)
        .when(question_count > 3, MANY_QUESTIONS)
        .otherwise(question_count * QUESTION_STEP)
    )
    return (
        least(count_char("!"), lit(MOST_EXCLAMATIONS)) * EXCLAMATION_STEP
        + question_boost
    )


def _sign_with_tolerance(total: Column) -> Column:
    """Return the sign of a sum, treating values within floating-point error of zero as zero."""
    return when(F.abs(total) > 1e-10, signum(total)).otherwise(0.0)


def _scores(
    valences: Column, word_count: Column, emphasis: Column, rules: SentimentRules
) -> Column:
    def merge(acc: Column, valence: Column) -> Column:
        return make_struct(
            total=acc["total"] + valence,
            pos=acc["pos"] + when(valence > 0, valence + 1).otherwise(0.0),
            neg=acc["neg"] + when(valence < 0, 1 - valence).otherwise(0.0),
            neu=acc["neu"] - F.abs(signum(valence)),
            emphasis=acc["emphasis"],
        )

    def finish(acc: Column) -> Column:
        total, pos, neg, neu = acc["total"], acc["pos"], acc["neg"], acc["neu"]
        if rules.emphasis:
            signed_emphasis = _sign_with_tolerance(pos - neg) * acc["emphasis"]
            total += _sign_with_tolerance(total) * acc["emphasis"]
            pos, neg = pos + greatest(signed_emphasis, lit(0.0)), neg + greatest(
                -signed_emphasis, lit(0.0)
            )

        def to_proportion(subtotal: Column) -> Column:
            ratio = when(
                word_count > 0, try_divide(subtotal, pos + neg + neu)
            ).otherwise(0.0)
            return (
                ratio
                if rules.share_decimals is None
                else bround(ratio, rules.share_decimals)
            )

        compound = F.round(total / sqrt(total * total + NORMALIZATION_ALPHA), 4)
        return make_struct(
            compound=compound,
            pos=to_proportion(pos),
            neg=to_proportion(neg),
            neu=to_proportion(neu),
        )

    initial_value = make_struct(
        total=0.0, pos=0.0, neg=0.0, neu=word_count.cast("double"), emphasis=emphasis
    )
    return aggregate(valences, initial_value, merge, finish)
