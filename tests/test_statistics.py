from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import desc, least, lit

from tests.support import (
    DAY,
    HOUR,
    MONDAY_NOON,
    assert_rows_equal,
    make_comment,
    make_post,
    rows,
    table,
)
from threadlens.operators import (
    activity,
    engagement,
    evaluation,
    keywords,
    moods,
    ranking,
)
from threadlens.operators.features import time_features
from threadlens.operators.snapshots import parse_created_epoch


def create_posts_df(spark, *records):
    return parse_created_epoch(table(spark, "raw_posts", records))


def test_null_labels_count_toward_distribution_totals_but_not_crosstab_totals(spark):
    labels = [("g", label) for label in ("positive", "positive", "negative", None)]
    labels_df = spark.createDataFrame(
        [*labels, ("unscored", None)], "category string, sentiment_category string"
    )
    distribution_df = moods.sentiment_distribution(labels_df, ["category"])
    assert rows(distribution_df) == [
        ("g", "negative", 1, 25.0, 2),
        ("g", "positive", 2, 50.0, 1),
    ]
    assert rows(moods.sentiment_crosstab(labels_df, ["category"])) == [
        ("g", 3, 1 / 3, 0.0, 2 / 3)
    ]
    assert rows(moods.sentiment_crosstab(labels_df, ["category"], normalize=False)) == [
        ("g", 3, 1, 0, 2)
    ]


def test_summary_treats_unscored_comments_as_neutral_and_zero_fills_posts_without_comments(
    spark,
):
    scores = [
        ("p", 0.6, "positive"),
        ("p", -0.3, "negative"),
        ("p", None, None),
        ("gone", 1.0, "positive"),
    ]
    comments_df = spark.createDataFrame(
        scores, "post_id string, sentiment_compound double, sentiment_category string"
    )
    summary_df = moods.comment_sentiment_summary(
        create_posts_df(spark, make_post("p"), make_post("quiet")), comments_df
    )
    assert_rows_equal(
        rows(summary_df),
        [("p", 3, 0.1, 100 / 3, 100 / 3, 100 / 3), ("quiet", 0, 0.0, 0.0, 0.0, 0.0)],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_correlations_are_pairwise_and_null_for_constant_column(spark, partitions):
    values = [
        (1.0, 1, 0.1),
        (2.0, 3, 0.1),
        (None, 9, 0.1),
        (math.inf, 9, 0.1),
        (4.0, 4, 0.1),
    ] * 3
    metrics_df = spark.createDataFrame(
        values, "a double, b int, constant double"
    ).repartition(partitions)
    cells = rows(
        engagement.correlation_matrix(metrics_df, ["a", "b", "constant", "absent"])
    )
    matrix = {(x, y): (n, r) for x, y, n, r in cells}
    assert len(matrix) == 9
    assert matrix["a", "b"] == matrix["b", "a"] == (9, pytest.approx(13 / 14))
    assert matrix["b", "b"] == (15, 1.0)
    assert matrix["constant", "b"] == matrix["constant", "constant"] == (15, None)


def test_peak_times_breaks_ties_by_earliest_hour_and_weekday(spark):
    offsets = [DAY - 3 * HOUR, DAY - 3 * HOUR, -9 * HOUR, -9 * HOUR, 2 * DAY - 7 * HOUR]
    records = [
        make_post(str(n), created_utc=MONDAY_NOON + offset)
        for n, offset in enumerate(offsets)
    ]
    posts_df = time_features(create_posts_df(spark, *records))
    assert rows(activity.peak_times(posts_df)) == [(3, 2, "Monday", 2)]
    assert rows(activity.hourly_volume(posts_df)) == [(3, 2), (5, 1), (9, 2)]
    assert rows(activity.peak_times(posts_df.limit(0))) == [(0, 0, "N/A", 0)]


def test_daily_series_averages_only_available_metrics(spark):
    posts_df = create_posts_df(
        spark,
        make_post("a", score=3),
        make_post("b", score=None),
        make_post("c", subreddit=None),
    ).drop("num_comments")
    assert rows(activity.daily_series(posts_df, "subreddit")) == [
        (date(2024, 3, 4), "pottery", 2, 3.0)
    ]


def test_period_is_start_exclusive_and_end_inclusive(spark):
    ages = {"future": -1, "now": 0, "inside": HOUR - 0.5, "edge": HOUR}
    posts_df = create_posts_df(
        spark,
        *(
            make_post(post_id, created_utc=MONDAY_NOON - age)
            for post_id, age in ages.items()
        ),
    )
    top_posts_df = ranking.top_posts_in_period(
        posts_df, ["hour"], datetime.fromtimestamp(MONDAY_NOON, UTC), 10
    )
    assert rows(top_posts_df, "rank", "id") == [(1, "inside"), (2, "now")]
    with pytest.raises(ValueError, match="unknown period"):
        ranking.created_within("fortnight", datetime.now(UTC))


def test_top_post_requires_non_null_score(spark):
    posts_df = create_posts_df(
        spark,
        make_post("b", score=-5),
        make_post("a", score=None),
        make_post("c", score=None, subreddit="chess"),
    )
    assert rows(ranking.top_post(posts_df, ["subreddit"]), "id") == [("b",)]
    ranked_rows = rows(
        ranking.top_posts(posts_df, ["subreddit"]), "id", "rank", "is_top_post"
    )
    assert ranked_rows == [("a", 2, False), ("b", 1, True), ("c", 1, False)]


def test_all_comments_are_top_level_when_link_columns_are_missing(spark):
    comments_df = table(
        spark,
        "raw_comments",
        [make_comment("a", "p"), make_comment("b", "p", "a", score=9)],
    )
    assert rows(ranking.top_comments(comments_df, k=1), "id") == [("a",)]
    assert rows(
        ranking.top_comments(comments_df.drop("parent_id", "link_id"), k=1), "id"
    ) == [("b",)]


def test_sharded_top_k_is_exact_for_large_k(spark):
    numbers_df = spark.range(400_000).withColumn("group", least("id", lit(1)))
    top_k_df = ranking.top_k(numbers_df, ["group"], [desc("id")], 1200)
    assert set(rows(top_k_df, "id", "rank")) == {
        (0, 1),
        *((400_000 - rank, rank) for rank in range(1, 1201)),
    }


def test_trending_keywords_compares_with_previous_calendar_week(spark):
    weeks = [0, 0, 1, 1, 1, 3, 3]
    posts_df = create_posts_df(
        spark,
        *(
            make_post(str(n), created_utc=MONDAY_NOON + 7 * DAY * week)
            for n, week in enumerate(weeks)
        ),
    )
    trending_df = keywords.trending_keywords(
        posts_df.withColumn("top_keywords", lit("clay"))
    )
    assert rows(trending_df, "post_count", "previous_count", "week_start") == [
        (2, 0, date(2024, 3, 25)),
        (2, 0, date(2024, 3, 4)),
        (3, 2, date(2024, 3, 11)),
    ]


def test_invalid_prediction_counts_as_incorrect_without_adding_a_class(spark):
    pairs = [
        ("positive", "positive"),
        ("positive", "error"),
        ("positive", None),
        ("negative", "positive"),
    ]
    metrics_df = evaluation.compute_classification_metrics(
        spark.createDataFrame(pairs, "actual string, predicted string")
    )
    metric_rows = rows(
        metrics_df, "accuracy", "f1_positive", "f1_negative", "f1_neutral", "macro_f1"
    )
    assert_rows_equal(metric_rows, [(0.25, 0.4, 0.0, None, 0.2)])
