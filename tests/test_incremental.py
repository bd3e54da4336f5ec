"""Tests for out-of-order, replayed and interrupted incremental loads."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import (
    DAY,
    MONDAY_NOON,
    crash_at_write,
    make_post,
    rows,
    table,
    write_archive,
    write_files,
)
from threadlens.plans.incremental import DailyActivity, LatestPosts, ListingLoader
from threadlens.queries.loading import upsert_latest_posts
from threadlens.sources.stored_table import StoredTable


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_merge_keeps_latest_snapshot_regardless_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            make_post("a", row_no=1, collection_time=9.0, score=None),
            make_post("b", row_no=2, collection_time=5.0),
        ],
        [
            make_post("a", row_no=3, collection_time=math.nan),
            make_post("b", row_no=4, collection_time=5.0),
            make_post("b", row_no=5, created_utc=None),
        ],
    ]
    latest = LatestPosts(spark, str(tmp_path))
    for batch_index in order:
        latest.merge(table(spark, "raw_posts", batches[batch_index]))
    assert rows(latest.posts.read(), "id", "row_no", "score") == [
        ("a", 1, None),
        ("b", 4, 1),
    ]
    assert rows(latest.quarantine.read(), "row_no") == [(5,)]


def test_each_listing_is_upserted_as_separate_batch(spark, tmp_path):
    archive = write_archive(
        tmp_path / "archive",
        raw_posts=[make_post("p", listing=name) for name in "abcdef"],
    )
    assert rows(
        upsert_latest_posts(spark, archive, str(tmp_path / "store")), "listing"
    ) == [("f",)]
    assert LatestPosts(spark, str(tmp_path / "store")).posts.next_version() == 6


def test_retried_load_replaces_snapshots_once_and_rewrites_only_affected_days(
    spark, resources, tmp_path
):
    def make_post_on_day(
        day: int, post_id: str, row_no: int, score: int | None
    ) -> dict:
        return make_post(
            post_id,
            row_no=row_no,
            score=score,
            created_utc=MONDAY_NOON + (day - 4) * DAY,
        )

    first_batch = [
        make_post_on_day(1, "still", 10, 1),
        make_post_on_day(2, "moves", 11, 2),
        make_post_on_day(3, "loses", 12, 3),
    ]
    second_batch = [
        make_post_on_day(1, "still", 20, 100),
        make_post_on_day(5, "moves", 1, 4),
        make_post_on_day(3, "loses", 2, None),
    ]
    activity = DailyActivity(spark, str(tmp_path), resources.sentiment)
    activity.load(table(spark, "raw_posts", first_batch), 0)
    series_before_crash = rows(activity.series())
    with crash_at_write("series", after_writing=False):
        activity.load(table(spark, "raw_posts", second_batch), 1)
    assert rows(activity.series()) == series_before_crash

    for _ in range(2):
        DailyActivity(spark, str(tmp_path), resources.sentiment).load(
            table(spark, "raw_posts", second_batch), 1
        )
        assert rows(activity.series(), "date", "post_count", "score", "change") == [
            (date(2024, 3, 1), 1, 1.0, "same"),
            (date(2024, 3, 3), 1, None, "updated"),
            (date(2024, 3, 5), 1, 4.0, "new"),
        ]
    rewritten = StoredTable(
        spark, str(tmp_path / "series"), ["date", "subreddit"]
    ).changes(1)
    assert rows(rewritten, "date") == [(date(2024, 3, 3),), (date(2024, 3, 5),)]


@pytest.mark.parametrize("stopped_at", ["loaded_files", "posts"])
def test_loader_skips_loaded_files_and_resumes_after_crash(spark, tmp_path, stopped_at):
    def make_csv(*records: str) -> str:
        return "\n".join(["id,title,created_utc", *records])

    loader = ListingLoader(spark, str(tmp_path / "store"))
    source = write_files(
        tmp_path / "in",
        {"b/forum_latest_data.csv": make_csv("1,b,0", "2,b,0", "2,again,0", ",x,0")},
    )
    loader.load(source)
    new_files = {
        f"{run}/forum_latest_data.csv": make_csv(f"1,{run},0", f"3,{run},junk")
        for run in "acd"
    }
    write_files(
        tmp_path / "in",
        new_files | {"b/forum_latest_data.csv": make_csv("4,must not be read,0")},
    )
    with crash_at_write(stopped_at, after_writing=False):
        loader.load(source, files_per_batch=2)

    for _ in range(2):
        ListingLoader(spark, str(tmp_path / "store")).load(source, files_per_batch=2)
        assert rows(loader.posts.read(), "id", "title") == [("1", "a"), ("2", "b")]
        assert (
            loader.quarantine.read().count() == loader.loaded_files.read().count() == 4
        )
