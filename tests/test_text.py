from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import plain_python
from tests.support import (
    assert_rows_equal,
    make_comment,
    evaluate_expression,
    make_post,
    rows,
    table,
)
from threadlens.functions import text
from threadlens.functions.arrays import most_frequent
from threadlens.operators import features
from threadlens.operators.tokens import Vocabulary, with_keywords
from threadlens.operators.word_table import INLINE_LIMIT

CLEAN_TEXT_CASES = {
    None: "",
    "Don't STOP: 24/7!": "dont stop",
    "see HTTPS://a.b/c?d=1 now": "see now",
    "[doc](http://a.b) www.a.b http": "doc wwwab http",
    "well-known snake_case ps5": "wellknown snake_case ps",
    "Café ÜBER 😀": "café über",
    "x² ٣ e\u0301": "x² e",
    "\x1ca b\x85\r\n  c\u200bd ": "a b cd",
    "İSTANBUL ΟΔΟΣ": "istanbul οδος",
    "h.ttpd": "httpd",
    "httpd": "",
}
STRIP_MARKDOWN_CASES = {
    None: None,
    "[a](b) [](c) [d]() [e](f(g))": "a  d [e](f(g))",
    "> &gt;>  quoted\n>next > kept\n >indented\r>after": "quoted\nnext > kept\n >indented\r>after",
    "&amp;gt; &#39; &; & x;": "gt;  &; & x;",
    "> " * 20_000 + "deep": "deep",
}


@pytest.fixture(scope="module", params=[INLINE_LIMIT, 1], ids=["inline", "joined"])
def vocabulary(spark, request) -> Vocabulary:
    return Vocabulary(
        table(spark, "stopwords"), table(spark, "lemmas"), inline_limit=request.param
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.clean_text, CLEAN_TEXT_CASES),
        (text.strip_markdown, STRIP_MARKDOWN_CASES),
        (text.word_count, {None: 0, "": 0, " \n": 0, "Top 10\xa0tips ! ": 4}),
        (text.ascii_safe, {"a😀é\n": "a??\n"}),
        (text.printable_title, {None: "Untitled", "": ""}),
        (text.category_slug, {"Arts & Fine Crafts": "arts_fine_crafts", "R&D": "r&d"}),
        (
            text.is_deletion_mark,
            {"[removed]": True, " [deleted]": False, "[Deleted]": False, None: False},
        ),
        (
            text.tokenize,
            {
                "": [],
                "gonna gonna gonnas cannot": [
                    "gon",
                    "na",
                    "gon",
                    "na",
                    "gonnas",
                    "can",
                    "not",
                ],
            },
        ),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_text_functions_return_expected_values(spark, function, cases):
    assert evaluate_expression(spark, function(col("value")), cases) == list(
        cases.values()
    )


def test_clean_text_and_word_count_match_python_on_unicode_3_2_characters(spark):
    def is_assigned_in_unicode_3_2(char: str) -> bool:
        return unicodedata.ucd_3_2_0.category(char) not in ("Cn", "Cs", "Co")

    characters = list(filter(is_assigned_in_unicode_3_2, map(chr, range(0x20000))))
    texts = [
        "x".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert evaluate_expression(spark, text.clean_text(col("value")), texts) == list(
        map(plain_python.clean, texts)
    )
    assert evaluate_expression(spark, text.word_count(col("value")), texts) == [
        len(value.split()) for value in texts
    ]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"hHtp .1_é😀\n\u3000", "http", "  "])).map("".join),
        min_size=30,
    )
)
def test_clean_text_matches_python_on_urls_and_whitespace(spark, texts):
    assert evaluate_expression(spark, text.clean_text(col("value")), texts) == list(
        map(plain_python.clean, texts)
    )


def test_most_frequent_matches_counter_on_small_and_large_arrays(spark):
    rng = random.Random(1)
    word_lists = [
        [f"w{rng.randrange(size // 3 + 1)}" for _ in range(size)]
        for size in [*range(40), 100_000]
    ]
    expected = [
        [word for word, _ in Counter(words).most_common(5)] for words in word_lists
    ]
    assert (
        evaluate_expression(
            spark, most_frequent(col("value"), 5), word_lists, "array<string>"
        )
        == expected
    )


def test_tokens_are_filtered_then_lemmatized_once(spark, vocabulary):
    posts = [
        make_post("filtered", title="The lbs ox don't", selftext="thes potses cannot"),
        make_post("copy", title="The lbs ox don't", selftext="thes potses cannot"),
        make_post("blank", title=None),
    ]
    tokens = ["lb", "dont", "the", "pots", "can"]
    tokenized = features.preprocess(table(spark, "raw_posts", posts), vocabulary)
    assert dict(rows(tokenized, "id", "processed_tokens")) == {
        "filtered": tokens,
        "copy": tokens,
        "blank": [],
    }


def test_posts_are_cleaned_twice_and_comments_once(spark, vocabulary):
    posts = table(spark, "raw_posts", [make_post("p", title="clay h.ttpd")])
    comments = table(
        spark, "raw_comments", [make_comment("c", "p", body="clay h.ttpd")]
    )
    assert rows(features.preprocess(posts, vocabulary), "processed_tokens") == [
        (["clay"],)
    ]
    assert rows(features.preprocess(comments, vocabulary), "processed_tokens") == [
        (["clay", "httpd"],)
    ]


def test_keyword_ties_are_broken_by_first_occurrence(spark, vocabulary):
    posts = [
        make_post("ties", title="bbb aaa ccc aaa bbb ddd eee fff"),
        make_post("forms", title="kiln pots pot"),
    ]
    posts.append(make_post("none", title="ox"))
    result = with_keywords(
        features.preprocess(table(spark, "raw_posts", posts), vocabulary)
    )
    expected = {"ties": "bbb, aaa, ccc, ddd, eee", "forms": "pot, kiln", "none": None}
    assert dict(rows(result, "id", "top_keywords")) == expected


def test_field_lengths_use_raw_text_and_total_length_uses_clean_text(spark):
    posts = features.with_clean_text(
        table(spark, "raw_posts", [make_post("p", title="Top 10 tips")])
    )
    actual = rows(
        features.word_counts(posts),
        "full_clean_text",
        "title_length",
        "selftext_length",
        "total_length",
    )
    assert actual == [("top tips ", 3, 0, 2)]


def test_reading_ease_is_null_without_sentences(spark):
    posts = table(
        spark,
        "raw_posts",
        [
            make_post("a", title="The cat", selftext="It sat... 42!"),
            make_post("b", title="1 2"),
        ],
    )
    actual = rows(
        features.text_complexity(posts),
        "id",
        "words",
        "sentences",
        "syllables",
        "reading_ease",
    )
    assert_rows_equal(
        actual,
        [("a", 5, 2, 4, 206.835 - 1.015 * 2.5 - 84.6 * 0.8), ("b", 2, 0, 0, None)],
    )
