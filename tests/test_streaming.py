"""Tests for streaming jobs with late data, duplicates and crashes between a batch write and its commit."""

from __future__ import annotations

import json
import uuid
from contextlib import nullcontext
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    MONDAY_NOON,
    make_arrow_table,
    make_comment,
    crash_at_write,
    make_post,
    rows,
    table,
)
from threadlens.operators.scoring import Lexicon
from threadlens.sources.stored_table import StoredTable
from threadlens.sources.thread_dumps import parse_dumps
from threadlens.streaming.comments import CommentSentiment, EarlyComments, ThreadBursts
from threadlens.streaming.ingest import ThreadIngest
from threadlens.streaming.job import StreamJob, read_inbox
from threadlens.streaming.posts import EnrichedPosts, LiveDailyActivity, LiveTopPosts


def deliver_and_run(
    job: StreamJob, *input_batches: list[dict], crash_after_writing: str | None = None
) -> None:
    """Write one file per input and run the job, restarting it if a crash is injected."""
    inboxes = {name: Path(job.folder, "inbox", name) for name in job.inputs}
    for (name, inbox), records in zip(inboxes.items(), input_batches, strict=True):
        inbox.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, records), inbox / f"{uuid.uuid4()}.parquet"
        )
    crash_contexts = (
        [crash_at_write(crash_after_writing, after_writing=True)]
        if crash_after_writing
        else []
    )
    for run_context in (*crash_contexts, nullcontext()):
        with run_context:
            job.catch_up(
                *(
                    read_inbox(job.spark, str(inbox), name)
                    for name, inbox in inboxes.items()
                )
            )


def test_late_and_duplicate_posts_are_counted_exactly_once(spark, resources, tmp_path):
    job = LiveDailyActivity(spark, str(tmp_path), resources.sentiment)
    deliver_and_run(
        job,
        [
            make_post("a", row_no=2, score=100),
            make_post("a", row_no=1, score=4),
            make_post("b", row_no=3, category=None),
        ],
    )
    duplicates = [make_post("a", row_no=4), make_post("b", row_no=5)]
    late_batch = [
        *duplicates,
        make_post("c", row_no=6, score=2),
        make_post("d", row_no=7, created_utc=0.0),
    ]
    deliver_and_run(job, late_batch, crash_after_writing="series")
    assert rows(job.result(), "date", "post_count", "score", "sentiment_compound") == [
        (date(1970, 1, 1), 1, 1.0, 0.4588),
        (date(2024, 3, 4), 2, 3.0, 0.4588),
    ]


def test_keeps_earliest_snapshot_when_snapshots_arrive_out_of_order(
    spark, resources, tmp_path
):
    job = EnrichedPosts(spark, str(tmp_path), resources)
    invalid_post = make_post("a", row_no=0, created_utc=1.7e12)
    deliver_and_run(
        job,
        [
            make_post("a", row_no=5, title="good"),
            make_post("b", row_no=6, title="good"),
            invalid_post,
        ],
    )
    second_batch = [
        make_post("a", row_no=1, title="bad"),
        make_post("b", row_no=7, title="bad"),
        invalid_post,
    ]
    deliver_and_run(job, second_batch, crash_after_writing="posts")
    assert rows(job.result(), "id", "sentiment_category") == [
        ("a", "negative"),
        ("b", "positive"),
    ]
    assert rows(job.quarantine.read(), "row_no") == [(0,)]


@pytest.mark.parametrize("reserves", [0, 30])
def test_evicted_post_reenters_top_k_when_top_post_loses_score_or_changes_subreddit(
    spark, tmp_path, reserves
):
    def make_snapshots(collection_time: float, **scores: int | None) -> list[dict]:
        return [
            make_post(post_id, score=score, collection_time=collection_time)
            for post_id, score in scores.items()
        ]

    def get_top_posts() -> list[str]:
        return [
            f"{subreddit} {post_id}"
            for subreddit, _, post_id in rows(job.result(), "subreddit", "rank", "id")
        ]

    job = LiveTopPosts(spark, str(tmp_path), k=2, reserves=reserves)
    deliver_and_run(
        job,
        [
            *make_snapshots(1.0, a=9, b=8, c=7, d=1),
            make_post("e", subreddit="chess", collection_time=1.0),
        ],
    )
    deliver_and_run(job, make_snapshots(2.0, d=20) + make_snapshots(0.0, a=0))
    assert get_top_posts() == ["chess e", "pottery d", "pottery a"]
    deliver_and_run(job, make_snapshots(3.0, d=None), crash_after_writing="posts")
    assert get_top_posts() == ["chess e", "pottery a", "pottery b"]
    deliver_and_run(
        job,
        [
            make_post("a", subreddit="knitting", collection_time=4.0),
            make_post("e", subreddit=None, collection_time=4.0),
        ],
    )
    assert get_top_posts() == ["knitting a", "pottery b", "pottery c"]


def test_top_k_candidates_are_reloaded_only_for_exhausted_subreddit(spark, tmp_path):
    job = LiveTopPosts(spark, str(tmp_path), k=1, reserves=0)
    original_read = StoredTable.read
    reloaded_ids = []
    deliver_and_run(
        job,
        [
            make_post(f"{name}{n}", subreddit=name, score=n)
            for name in ("go", "chess")
            for n in range(3)
        ],
    )

    def spy_read(stored_table: StoredTable, **options: object):
        result_df = original_read(stored_table, **options)
        reloaded_ids.extend(
            rows(result_df, "id") if stored_table.path.endswith("/posts") else []
        )
        return result_df

    with patch.object(StoredTable, "read", spy_read):
        updates = [
            make_post("go2", subreddit="go", score=-1),
            make_post("chess0", subreddit="chess", score=9),
        ]
        deliver_and_run(job, [update | {"collection_time": 9e9} for update in updates])
    assert reloaded_ids == [("go0",), ("go1",), ("go2",)] and rows(
        job.result(), "id"
    ) == [("chess0",), ("go1",)]


def test_streams_score_with_joined_lexicon_and_store_only_ids_for_deduplication(
    spark, tmp_path
):
    joined_lexicon = Lexicon(table(spark, "lexicon"), inline_limit=1)
    activity_job = LiveDailyActivity(spark, f"{tmp_path}/daily", joined_lexicon)
    sentiment_job = CommentSentiment(spark, f"{tmp_path}/moods", joined_lexicon)
    deliver_and_run(activity_job, [make_post("a"), make_post("a", title="bad")])
    deliver_and_run(
        sentiment_job, [make_comment("c", "a"), make_comment("c", "a", body="bad")]
    )
    assert rows(activity_job.result(), "post_count", "sentiment_compound") == [
        (1, 0.4588)
    ]
    assert (
        rows(sentiment_job.result(), "comment_count", "pos_percentage")
        == [(1, 100.0)] * 4
    )
    assert (
        rows(activity_job.seen.read()) == [("a",)]
        and not (tmp_path / "daily/checkpoint/state").exists()
    )
    columns_per_file = (
        pq.read_schema(file).names
        for file in tmp_path.rglob("*.parquet")
        if "inbox" not in file.parts
    )
    assert not {"title", "selftext", "body", "clean_body"} & {
        name for names in columns_per_file for name in names
    }


def test_deduplicates_when_ids_exceed_broadcast_limit(spark, resources, tmp_path):
    job = LiveDailyActivity(spark, str(tmp_path), resources.sentiment)
    deliver_and_run(job, [make_post("a", score=1), make_post(None, score=2)])
    with patch("threadlens.streaming.job.is_small", return_value=False):
        second_batch = [
            make_post("a", score=99),
            make_post(None, score=99),
            make_post("b", score=6),
            make_post("b", score=99),
        ]
        deliver_and_run(job, second_batch, crash_after_writing="seen")
    assert rows(job.result(), "post_count", "score") == [(3, 3.0)]


def test_each_comment_falls_in_four_sliding_windows(spark, resources, tmp_path):
    job = CommentSentiment(spark, str(tmp_path), resources.sentiment)
    deliver_and_run(job, [make_comment("a", "p", body="good", created_utc=MONDAY_NOON)])
    deliver_and_run(
        job,
        [make_comment("b", "p", body="!", created_utc=MONDAY_NOON - 1)],
        crash_after_writing="moods",
    )
    windows = sorted(
        rows(job.result(), "period_start", "comment_count", "pos_percentage")
    )
    assert [window[1:] for window in windows] == [
        (1, 0.0),
        (2, 50.0),
        (2, 50.0),
        (2, 50.0),
        (1, 100.0),
    ]
    assert (windows[0][0], windows[-1][0]) == (
        datetime(2024, 3, 3, 12),
        datetime(2024, 3, 4, 12),
    )


def test_late_comment_merges_bursts_and_deletes_superseded_rows(spark, tmp_path):
    def make_comments_at(*offsets: float) -> list[dict]:
        return [
            make_comment(str(uuid.uuid4()), "p", created_utc=MONDAY_NOON + offset)
            for offset in offsets
        ]

    job = ThreadBursts(spark, str(tmp_path))
    deliver_and_run(job, make_comments_at(0, 3600, 5400.5, DAY))
    assert job.result().count() == 4
    deliver_and_run(job, make_comments_at(1800, -60, DAY), crash_after_writing="bursts")
    assert sorted(rows(job.result(), "burst_start", "burst_end", "comment_count")) == [
        (datetime(2024, 3, 4, 11, 59), datetime(2024, 3, 4, 13), 4),
        (*[datetime(2024, 3, 4, 13, 30, 0, 500000)] * 2, 1),
        (*[datetime(2024, 3, 5, 12)] * 2, 2),
    ]


@pytest.mark.parametrize("crash_after_writing", ["posts", "waiting_comments"])
def test_comments_are_buffered_until_their_post_arrives(
    spark, tmp_path, crash_after_writing
):
    def make_comments_at(*offsets: float) -> list[dict]:
        return [
            make_comment(str(offset), "p", created_utc=MONDAY_NOON + offset)
            for offset in offsets
        ]

    job = EarlyComments(spark, str(tmp_path))
    deliver_and_run(
        job, [], [*make_comments_at(3600, 3601, -1), make_comment("orphan", "gone")]
    )
    assert rows(job.result()) == []
    deliver_and_run(
        job,
        [make_post("p", subreddit=None)],
        make_comments_at(3600, 50),
        crash_after_writing=crash_after_writing,
    )
    deliver_and_run(job, [make_post("p", created_utc=0.0)], make_comments_at(0))
    assert rows(job.result()) == [("p", None, 3, 0.0)]
    assert rows(job.waiting.read(), "id") == [("orphan",)]


def test_dumps_are_written_exactly_once_when_batch_is_replayed(
    spark, resources, tmp_path
):
    # Synthetic response payloads.
    thread_json = json.dumps(
        {"id": "p", "top_comments": [{"id": str(n)} for n in range(12)]}
    )
    injection_payloads = [
        '{"id":"a"},"x":1',
        '{"id":"b"},"value":{"id":"z"}',
        '{"id":"c"},"complete":true}',
        '{"id":"d"}]',
    ]
    payloads = [thread_json, "{", thread_json, *injection_payloads]
    dumps = [
        {"dump_id": n, "listing": "latest", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    job = ThreadIngest(spark, str(tmp_path), resources.taxonomy)
    deliver_and_run(job, dumps[:1])
    deliver_and_run(job, dumps)
    for commit in (tmp_path / "checkpoint/commits").glob("*1*"):
        commit.unlink()
    deliver_and_run(job, dumps[1:])
    result_rows = rows(job.result(), "dump_id", "status", "post_id", "comment_count")
    assert result_rows[:3] == [
        (0, "ok", "p", 10),
        (1, "malformed", None, 0),
        (2, "ok", "p", 10),
    ]
    assert result_rows[3:] == [(n, "malformed", None, 0) for n in range(3, 7)]
    assert rows(
        parse_dumps(table(spark, "thread_dumps", dumps)), "dump_id", "status"
    ) == [row[:2] for row in result_rows]
