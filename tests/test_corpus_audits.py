"""Tests for automated account detection and sample bias against hand-computed results. All comments are synthetic."""

from __future__ import annotations

from tests.support import assert_rows_equal, make_comment, rows, write_archive
from threadlens.operators.sample_bias import sample_bias
from threadlens.queries.authors import exclude_automated_accounts


def test_flags_account_when_half_its_comments_repeat_across_five_posts(spark, tmp_path):
    def make_rows(author: str | None, body: str, post_ids: str | list) -> list[tuple]:
        return [(author, body, post_id) for post_id in post_ids]

    bot_rows = [
        *make_rows("bot", "Good!", "abcd"),
        *make_rows("bot", "good", "e"),
        *make_rows("bot", "[deleted]", "abcde"),
    ]
    bot_rows += [*make_rows("bot", "bad", "aaaaa"), *make_rows("bot", "?!", "a")]
    fan_rows = [*make_rows("fan", "good", "abcde"), *make_rows("fan", "bad", "aaaaaa")]
    other_rows = [
        *make_rows("four", "good", [*"abcdd", None]),
        *make_rows("None", "good", "abcde"),
        *make_rows(None, "good", "abcde"),
    ]
    comments = [
        make_comment(str(i), post_id, author=author, body=body)
        for i, (author, body, post_id) in enumerate(bot_rows + fan_rows + other_rows)
    ]
    archive_dir = write_archive(tmp_path / "archive", raw_comments=comments)
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        actual = rows(exclude_automated_accounts(spark, archive_dir, output_dir))
    good_score, bad_score = 0.4588, -0.5423
    assert_rows_equal(
        actual,
        [
            (
                "pottery",
                37,
                10,
                ["bot"],
                (26 * good_score + 11 * bad_score) / 37,
                (21 * good_score + 6 * bad_score) / 27,
            )
        ],
    )
    assert rows(spark.read.parquet(f"{output_dir}/automated_accounts")) == [
        ("bot", 10, 5)
    ]
    assert spark.read.parquet(f"{output_dir}/human_comments").count() == len(
        fan_rows + other_rows
    )


def test_max_cdf_gap_can_occur_just_before_sampled_value(spark):
    population_df = spark.createDataFrame(
        [("a", value) for value in (1, 2, 2, 3, 4, None)], "group string, x long"
    )
    sample_rows = [
        ("a", "top", 4),
        ("a", "top", 3),
        ("a", "low", 1),
        ("a", "low", None),
        ("a", "blank", None),
    ]
    samples_df = spark.createDataFrame(sample_rows, "group string, name string, x long")
    assert_rows_equal(
        rows(
            sample_bias(population_df, samples_df, "group", "name", ["x"]).drop(
                "group", "measure"
            )
        ),
        [
            ("top", 2, 5, 3.5, 2.4, 0.6),
            ("low", 1, 5, 1.0, 2.4, 0.8),
            ("blank", 0, 5, None, 2.4, None),
        ],
    )
