from __future__ import annotations

import random
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests import plain_python
from tests.support import (
    LEXICON,
    assert_rows_equal,
    make_comment,
    evaluate_expression,
    rows,
    table,
)
from threadlens import schemas
from threadlens.functions.sentiment import (
    ALL_RULES,
    BASIC_RULES,
    EMPHASIS_RULES,
    IDIOMS,
    SOFTENING_PHRASES,
    sentiment_label,
)
from threadlens.operators import scoring
from threadlens.operators.features import enrich_comments
from threadlens.operators.word_table import INLINE_LIMIT
from threadlens.queries import sql
from threadlens.queries.sentiment import score_sentiment_all_rules

SCORE_COLUMNS = list(schemas.SENTIMENT)[:4]
PHRASES = [
    *LEXICON,
    *IDIOMS,
    *SOFTENING_PHRASES,
    *"but least at this pot pot a isn't ! ?? ...".split(),
    "never so",
]


def create_texts_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.mark.parametrize(
    ("rules", "compounds"),
    [
        (
            BASIC_RULES,
            {
                "good": 0.4588,
                "very good": 0.5095,
                "slightly good": 0.4033,
                "not good": -0.357,
                "not a a a good": -0.357,
                "not very good": -0.4013,
                "good but bad": -0.5789,
            },
        ),
        (
            EMPHASIS_RULES,
            {
                "GOOD film": 0.5766,
                "GOOD FILM": 0.4588,
                "good!!": 0.555,
                ":)": 0.4215,
                "pot!!": 0.0,
            },
        ),
        (
            ALL_RULES,
            {
                "kind of": 0.0,
                "least good": -0.357,
                "at least good": 0.4588,
                "it is the bomb": 0.6124,
            },
        ),
        (
            ALL_RULES,
            {
                "it is the shit fine": 0.6124,
                "it is one bad ass": 0.3612,
                "it is so yeah right": -0.4588,
                "cut the mustard fine": 0.4588,
                "the kiss of death": -0.3612,
                "hand to mouth fine": -0.4588,
                "never so good": 0.664,
                "never this pot good": 0.5423,
                "it just enough good": 0.4033,
                "it sort of good": 0.4033,
            },
        ),
    ],
    ids=["basic", "emphasis", "all", "phrases"],
)
def test_compound_scores_match_known_values(spark, rules, compounds):
    scored_df = scoring.score_sentiment(
        create_texts_df(spark, *compounds),
        "text",
        scoring.Lexicon(table(spark, "lexicon"), rules),
    )
    assert dict(rows(scored_df, "text", "sentiment_compound")) == compounds


@pytest.mark.parametrize("inline_limit", [INLINE_LIMIT, 1], ids=["inline", "joined"])
@pytest.mark.parametrize(
    "rules",
    [
        BASIC_RULES,
        EMPHASIS_RULES,
        replace(ALL_RULES, share_decimals=None),
        replace(BASIC_RULES, phrases=True),
    ],
    ids=["basic", "emphasis", "all", "phrases"],
)
def test_scores_match_python_reference_on_random_texts(spark, rules, inline_limit):
    rng = random.Random(3)
    formatters = (
        [str] * 4 + [str.upper, str.title, "{}!".format, '"{}",\n'.format]
        if rules.emphasis
        else [str]
    )
    texts = {
        " ".join(rng.choice(formatters)(rng.choice(PHRASES)) for _ in range(i % 12))
        for i in range(2000)
    }
    lexicon = scoring.Lexicon(table(spark, "lexicon"), rules, inline_limit)
    scored_df = scoring.score_sentiment(
        create_texts_df(spark, None, " ", *texts), "text", lexicon
    )
    expected = [
        (text, *plain_python.sentiment(text, LEXICON, rules))
        for text in [None, " ", *texts]
    ]
    assert scored_df.columns == ["text", *schemas.SENTIMENT]
    assert_rows_equal(rows(scored_df, "text", *SCORE_COLUMNS), expected)


def test_emphasis_is_skipped_when_valence_sum_is_zero_within_rounding_error(spark):
    entries = [
        ("aa", "sentiment", 1.1),
        ("bb", "sentiment", 2.2),
        ("cc", "sentiment", -3.3),
    ]
    lexicon = scoring.Lexicon(
        spark.createDataFrame(entries, ["token", "kind", "valence"]), EMPHASIS_RULES
    )
    assert rows(
        scoring.score_sentiment(create_texts_df(spark, "aa bb cc!!!"), "text", lexicon),
        "sentiment_compound",
    ) == [(0.0,)]


def test_label_thresholds(spark):
    labels = evaluate_expression(
        spark,
        sentiment_label(col("value")),
        [0.05, 0.0499, -0.05, float("nan"), None],
        "double",
    )
    assert labels == ["positive", "neutral", "negative", "neutral", "neutral"]


def test_comments_without_usable_text_are_not_scored(spark):
    comments_df = table(
        spark,
        "raw_comments",
        [make_comment("a", "p", body="123!"), make_comment("b", "p", body="k")],
    )
    enriched_df = enrich_comments(comments_df, scoring.Lexicon(table(spark, "lexicon")))
    assert rows(
        enriched_df, "id", "clean_body", "comment_length", *schemas.SENTIMENT
    ) == [
        ("a", *[None] * 7),
        ("b", "k", 1, 0.0, 0.0, 0.0, 0.0, "neutral"),
    ]


def test_backfill_runs_for_missing_columns_but_not_null_values(spark, caplog):
    lexicon = scoring.Lexicon(table(spark, "lexicon"))
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in schemas.SENTIMENT.items()
    }
    input_df = (
        create_texts_df(spark, "good").toDF("full_clean_text").withColumns(null_columns)
    )
    assert (
        scoring.backfill_sentiment(input_df, lexicon) is input_df and not caplog.records
    )
    backfilled_df = scoring.backfill_sentiment(input_df.drop("sentiment_neu"), lexicon)
    assert rows(backfilled_df, *schemas.SENTIMENT) == [
        (0.4588, 1.0, 0.0, 0.0, "positive")
    ]
    assert "sentiment_neu" in caplog.text


@pytest.mark.parametrize("inline_limit", [INLINE_LIMIT, 1], ids=["inline", "joined"])
def test_word_weight_scores_do_not_overflow_on_long_text(spark, inline_limit):
    model = scoring.WordWeights(table(spark, "model_weights"), inline_limit)
    scored_df = scoring.score_with_model(
        create_texts_df(spark, "good " * 200_000, "unknown", " "), "text", model
    )
    assert_rows_equal(
        rows(scored_df, *SCORE_COLUMNS),
        [(1.0, 1.0, 0.0, 0.0), (0.0, 1 / 3, 1 / 3, 1 / 3), (0.0, 0.0, 0.0, 1.0)],
    )


def test_score_with_model_accepts_python_model_or_lexicon(spark):
    def load_model():
        def predict(batch: pd.Series) -> pd.DataFrame:
            neg_score = batch.str.contains("rain").astype(float)
            return pd.DataFrame(
                {
                    "neu": 1 - neg_score,
                    "neg": neg_score,
                    "pos": 0.0,
                    "compound": -neg_score,
                }
            )

        return predict

    texts_df = create_texts_df(spark, "good rain", "good sun", None)
    model_scores_df = scoring.score_with_model(
        texts_df, "text", scoring.PythonModel(load_model)
    )
    lexicon_scores_df = scoring.score_with_model(
        texts_df, "text", lexicon=table(spark, "lexicon")
    )
    assert [
        label for _, label in rows(model_scores_df, "text", "sentiment_category")
    ] == ["negative", "neutral", "neutral"]
    assert [
        label for _, label in rows(lexicon_scores_df, "text", "sentiment_category")
    ] == ["positive", "positive", "neutral"]
    with pytest.raises(ValueError, match="model or a lexicon"):
        scoring.score_with_model(texts_df, "text")
