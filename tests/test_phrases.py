"""Tests for matching and scoring idioms and degree phrases. All phrases, sentiment values and texts are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Container
from decimal import Decimal

import pytest

from tests.support import physical_plan, rows, table
from threadlens.operators.phrases import JOINER, PhraseLexicon, PhraseMatcher
from threadlens.operators.scoring import score_sentiment
from threadlens.operators.word_table import INLINE_LIMIT
from threadlens.queries import sql
from threadlens.queries.sentiment import score_sentiment_phrases

PHRASES = [
    ("the bomb", "idiom", Decimal("3")),
    ("the bomb squad", "idiom", Decimal("-1")),
    ("good death", "idiom", Decimal("0.5")),
    ("a bit", "degree", Decimal("-0.293")),
    ("far from", "negator", Decimal("-0.74")),
    ("good", "idiom", Decimal("-3")),
]


def reference_join_phrases(text: str, phrases: Container[str]) -> str:
    words, tokens, start = text.split(" "), [], 0
    while start < len(words):
        length = next(
            (
                length
                for length in (4, 3, 2)
                if " ".join(words[start : start + length]) in phrases
            ),
            1,
        )
        tokens.append(JOINER.join(words[start : start + length]))
        start += length
    return " ".join(tokens)


def column(spark, name: str, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


@pytest.mark.parametrize("inline_limit", [INLINE_LIMIT, 0])
def test_joins_leftmost_longest_phrase_matches(spark, inline_limit):
    rng = random.Random(0)
    phrases = ["a b", "b c", "a b c", "c c", "é a b c", "b a é", "a b"]
    texts = [" ".join(rng.choices("abcé", k=rng.randrange(15))) for _ in range(300)]
    texts += [None, "", " ", " a b ", "a  b", "c " * 20_001]
    matcher = PhraseMatcher(column(spark, "phrase", [*phrases, None]), inline_limit)
    actual = matcher.join(column(spark, "text", texts), "text", "joined").collect()
    assert len(actual) == len(texts) and dict(actual) == {
        text: text and reference_join_phrases(text, phrases) for text in texts
    }


def test_phrase_is_scored_as_single_token_without_shuffle(spark):
    valence_sums = {
        "the bomb": 3,
        "bomb": -2.2,
        "the bomb squad": -1,
        "not the bomb": 3 * -0.74,
        "very good death": 0.5 + 0.293,
        "a bit good": 2 - 0.293,
        "far from the bomb": 3 * -0.74,
        "the bomb but bad": 3 * 0.5 - 2.5 * 1.5,
        "": 0,
        None: 0,
    }
    model = PhraseLexicon(
        table(spark, "lexicon"), table(spark, "sentiment_phrases", PHRASES * 2)
    )
    scored = score_sentiment(column(spark, "text", valence_sums), "text", model)
    expected = {
        text: round(total / math.sqrt(total**2 + 15), 4)
        for text, total in valence_sums.items()
    }
    assert dict(rows(scored, "text", "sentiment_compound")) == expected
    assert "Exchange" not in physical_plan(scored)


def test_rejects_phrase_exceeding_max_length(spark):
    with pytest.raises(ValueError, match="one has 10"):
        PhraseMatcher(column(spark, "phrase", [" ".join("abcdefghij")])).join(
            column(spark, "text", []), "text", "joined"
        )
