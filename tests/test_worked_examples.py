"""Query tests on a small synthetic archive, with hand-calculated expected values."""

from __future__ import annotations

import re
from datetime import date, datetime
from statistics import correlation, variance

import pytest

from tests.support import (
    DAY,
    HOUR,
    MONDAY_NOON,
    assert_rows_equal,
    make_comment,
    make_post,
    rows,
    write_archive,
)
from threadlens.queries import jobs, statistics
from threadlens.queries.catalog import all_queries

# Compound scores for texts whose only sentiment terms are 'good', 'very good' or 'bad'.
GOOD, VERY_GOOD, BAD = 0.4588, 0.5095, -0.5423

ARTS = "Arts & Crafts"
NOON = MONDAY_NOON
LINK = {"is_self": False, "url": "http://example.org"}
MARCH_4 = date(2024, 3, 4)
MARCH_9 = date(2024, 3, 9)
MARCH_12 = date(2024, 3, 12)
POSTS = [
    make_post(
        "a",
        title="good pot",
        selftext="[removed]",
        score=10,
        num_comments=4,
        collection_time=NOON + 100,
    ),
    make_post(
        "b",
        title="bad kilns kiln",
        score=2,
        num_comments=2,
        created_utc=NOON + HOUR,
        **LINK,
    )
    | {"collection_time": NOON + HOUR + 200},
    make_post(
        "c",
        title="pot",
        selftext="",
        score=None,
        author="bob",
        created_utc=NOON + 8 * DAY,
    )
    | {"collection_time": NOON + 8 * DAY + 500},
    make_post(
        "d",
        title="good",
        subreddit="chess",
        category="Games",
        author="[deleted]",
        score=0,
        num_comments=6,
        **LINK,
    )
    | {"created_utc": NOON + 5 * DAY + 11 * HOUR, "collection_time": None},
    make_post(
        "a",
        title="good pot",
        selftext="back",
        score=16,
        num_comments=5,
        collection_time=NOON + 100 + 2 * HOUR,
    ),
]
COMMENTS = [
    make_comment("1", "a", score=3, subreddit="stale"),
    make_comment("2", "a", body="bad", score=5, author="ann"),
    make_comment(
        "3", "a", "1", body="?!", score=None, created_utc=NOON + 14 * DAY, author="ann"
    ),
    make_comment("4", "b", body="[deleted] bad", author="None"),
    make_comment("5", "gone", body="[deleted]", author=None, subreddit=None),
]
HAND_LABELS = [
    (1, "a", None, "positive"),
    (2, "b", None, "neutral"),
    (3, "b", None, "negative"),
]
PREDICTIONS = [(1, "a", "cheerful", "positive"), (2, "b", "cheerful", "positive")]

# Query name -> (result filter, columns to compare or "" for all, expected rows).
EXPECTED = {
    "null_deleted_text": (
        "id IN ('a', 'b', 'c', '4', '5')",
        "id text is_deleted",
        [
            ("a", None, True),
            ("b", None, False),
            ("c", "", False),
            ("4", "[deleted] bad", False),
            ("5", None, True),
        ],
    ),
    "post_age": (
        "true",
        "id age_seconds age_normalized",
        [("a", 100.0, 0.0), ("b", 200.0, 0.25), ("c", 500.0, 1.0), ("d", None, None)],
    ),
    "attach_post_context": (
        "true",
        "id post_id subreddit",
        [
            ("1", "a", "pottery"),
            ("2", "a", "pottery"),
            ("3", "a", "pottery"),
            ("4", "b", "pottery"),
        ],
    ),
    "engagement_ratios": (
        "true",
        "",
        [("pottery", 3, 4, 4 / 3, 6 / 12), ("chess", 1, 0, 0.0, None)],
    ),
    "headline_stats": (
        "true",
        "",
        [
            (
                *((2 * GOOD + BAD) / 4, 3.0, 10, 3, 0.25),
                correlation([3, 3, 1, 1], [4, 2, 0, 6]),
                variance([(GOOD + BAD) / 3, GOOD]),
            )
        ],
    ),
    "post_vs_comment_sentiment": (
        "true",
        "",
        [
            (ARTS, "positive", 1, 3, *[(VERY_GOOD + BAD) / 3] * 2, 1 / 3),
            (ARTS, "negative", 1, 1, BAD, BAD, 1.0),
        ],
    ),
    "rolling_sentiment_trend": (
        "true",
        "",
        [
            (ARTS, MARCH_4, 2, (GOOD + BAD) / 2, 0.5, 0, None),
            (ARTS, MARCH_12, 1, 0.0, 0.0, 2, (GOOD + BAD) / 2),
            ("Games", MARCH_9, 1, GOOD, 0.0, 0, None),
        ],
    ),
    "category_stats": ("true", "", [(ARTS, 3, 6.0, 2.0, 1), ("Games", 1, 0.0, 6.0, 2)]),
    "subreddit_stats": (
        "true",
        "category subreddit avg_score score_rank",
        [
            ("", "pottery", 6.0, 1),
            ("", "chess", 0.0, 2),
            (ARTS, "pottery", 6.0, 1),
            ("Games", "chess", 0.0, 1),
        ],
    ),
    "posting_volume": (
        "scope = 'all'",
        "slot day_of_week post_count rank",
        [(12, None, 2, 1), (13, None, 1, 2), (23, None, 1, 3)]
        + [(1, "Monday", 2, 1), (2, "Tuesday", 1, 2), (6, "Saturday", 1, 3)],
    ),
    "engagement_drivers": (
        "factor IN ('day', 'type')",
        "category level post_count median_score avg_comments",
        [
            (ARTS, "weekday", 3, 6.0, 2.0),
            (ARTS, "text", 2, 10.0, 2.0),
            (ARTS, "link", 1, 2.0, 2.0),
        ]
        + [("Games", "weekend", 1, 0.0, 6.0), ("Games", "link", 1, 0.0, 6.0)],
    ),
    "latest_posts": ("true", "id rank", [("c", 1), ("b", 2), ("a", 3), ("d", 1)]),
    "nest_top_comments": (
        "true",
        "post_id top_level_count top_comments.id",
        [("a", 2, ["2", "1"]), ("b", 1, ["4"]), ("c", 0, []), ("d", 0, [])],
    ),
    "distinctive_terms": (
        "rank <= 2",
        "",
        [
            ("pottery", 1, "bad", 3, 3, 3 / 13),
            ("pottery", 2, "pot", 2, 2, 2 / 12),
            ("chess", 1, "good", 1, 3, 1 / 13),
        ]
        + [("stale", 1, "very", 1, 1, 1 / 11), ("stale", 2, "good", 1, 3, 1 / 13)],
    ),
    "keyword_sentiment": (
        "keyword IN ('pot', 'kiln')",
        "",
        [("pot", 2, GOOD / 2, 3, (VERY_GOOD + BAD) / 3), ("kiln", 1, BAD, 1, BAD)],
    ),
    "taxonomy_coverage": (
        "position <= 3",
        "",
        [
            (1, ARTS, "Knitting", 3, 0, 0, 0),
            (2, ARTS, "pottery", 3, 3, 3, 3),
            (3, "Games", "chess", 1, 1, 1, 1),
        ],
    ),
    "author_engagement": (
        "true",
        "",
        [
            ("ann", 2, 2, 1, 17, 2, MARCH_4, date(2024, 3, 18), (GOOD + 2 * BAD) / 4),
            ("bob", 1, 1, 2, 3, 2, MARCH_4, MARCH_12, VERY_GOOD / 2),
        ],
    ),
    "compare_sentiment_scorers": (
        "true",
        "",
        [(ARTS, "lexicon", 2, 1.0, 1.0, 1), (ARTS, "cheerful", 2, 0.5, 1 / 3, 2)],
    ),
    "collect_and_analyze": (
        "true",
        "",
        [
            (MARCH_4, ARTS, 2, 6.0, (GOOD + BAD) / 2, 3.0),
            (MARCH_12, ARTS, 1, None, 0.0, 0.0),
        ]
        + [(MARCH_9, "Games", 1, 0.0, GOOD, 6.0)],
    ),
    "unlisted_plurals": ("true", "", [("kilns", "kiln", 1)]),
    "post_history": (
        "id = 'a'",
        "version valid_to score_change comment_change score_per_hour text_change",
        [
            (1, datetime(2024, 3, 4, 14, 1, 40), None, None, None, None),
            (2, None, 6, 1, 3.0, "restored"),
        ],
    ),
    "author_retention": (
        "subreddit = 'pottery'",
        "cohort_week weeks_later cohort_size contributions retention",
        [
            (MARCH_4, 0, 1, 3, 1.0),
            (MARCH_4, 2, 1, 1, 1.0),
            (date(2024, 3, 11), 0, 1, 1, 1.0),
        ],
    ),
    "link_spread": (
        "true",
        "",
        [
            (
                "http://example.org",
                2,
                2,
                "b",
                "pottery",
                datetime(2024, 3, 4, 13),
                5.0 * DAY + 10 * HOUR,
                2,
                1,
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    label_tables = {"hand_labels": HAND_LABELS, "model_predictions": PREDICTIONS}
    return write_archive(
        tmp_path_factory.mktemp("worked"),
        raw_posts=POSTS,
        raw_comments=COMMENTS,
        **label_tables,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, archive, name):
    condition, columns, expected = EXPECTED[name]
    assert_rows_equal(
        rows(all_queries()[name](spark, archive).filter(condition), *columns.split()),
        expected,
    )


def test_spike_requires_full_baseline_window_and_three_standard_deviations(
    spark, tmp_path
):
    def make_posts(day: int, count: int, subreddit: str, title: str) -> list[dict]:
        fields = {
            "created_utc": NOON + day * DAY,
            "subreddit": subreddit,
            "title": title,
        }
        return [make_post(f"{subreddit}{day}-{n}", **fields) for n in range(count)]

    posts = (
        make_posts(0, 7, "busy", "bad")
        + make_posts(27, 7, "busy", "bad")
        + make_posts(28, 6, "busy", "rook good")
    )
    posts += (
        make_posts(0, 1, "quiet", "pot")
        + make_posts(40, 3, "quiet", "the")
        + make_posts(41, 3, "quiet", "the")
    )
    assert_rows_equal(
        rows(
            statistics.detect_activity_spikes(
                spark, write_archive(tmp_path, raw_posts=posts)
            )
        ),
        [
            (
                "busy",
                date(2024, 4, 1),
                6,
                0.5,
                5.5 / 3.25**0.5,
                GOOD,
                BAD,
                ["good", "rook"],
            ),
            ("quiet", date(2024, 4, 13), 3, 0.0, 3.0, 0.0, None, []),
        ],
    )


def test_tidy_dataset_pseudonymizes_authors_and_overwrites_previous_output(
    spark, archive, tmp_path
):
    quoted = make_comment(
        "6", "d", body="> [good](http://example.org) &amp; it", subreddit="stale"
    )
    other_archive = write_archive(
        tmp_path / "in",
        raw_posts=POSTS,
        raw_comments=[quoted, make_comment("7", "a", created_utc=None)],
    )
    # The salts are dummy test values.
    (row,) = rows(
        jobs.build_tidy_dataset(
            spark, other_archive, str(tmp_path / "out"), "one salt"
        ).filter("id = '6'")
    )
    assert row[:5] + row[6:11] == (
        "comment",
        "6",
        "d",
        "chess",
        "Games",
        False,
        "good it",
        GOOD,
        "positive",
        2,
    )
    assert rows(spark.read.parquet(str(tmp_path / "out/dropped_records"))) == [
        ("comment", 1),
        ("post", 0),
    ]

    tidy = jobs.build_tidy_dataset(
        spark, archive, str(tmp_path / "out"), "another salt"
    )
    assert_rows_equal(
        rows(
            tidy.filter("id IN ('a', '5', '6')").drop(
                "kind", "post_id", "subreddit", "author_key"
            )
        ),
        [
            (
                "a",
                ARTS,
                True,
                "good pot",
                GOOD,
                "positive",
                2,
                120.205,
                12,
                "Monday",
                0.0,
                0.4,
            ),
            ("5", None, True, "", None, None, 0, None, 12, "Monday", None, None),
        ],
    )
    keys = dict(rows(tidy, "id", "author_key"))
    assert keys["a"] == keys["2"] != keys["1"] != row[5] and re.fullmatch(
        "[0-9a-f]{64}", keys["a"]
    )
    output_columns = spark.read.parquet(str(tmp_path / "out/tidy_posts")).columns
    assert "author" not in output_columns and {
        "sentiment_neu",
        "words_per_sentence",
    } <= set(output_columns)
