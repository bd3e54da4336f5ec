"""Tests for the output files of the collection and analysis jobs."""

from __future__ import annotations

import csv
import json
import re
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests import plain_python
from tests.support import (
    DAY,
    MONDAY_NOON,
    make_comment,
    make_post,
    rows,
    run_sql,
    table,
    write_files,
)
from threadlens import schemas
from threadlens.operators.features import enrich_posts
from threadlens.operators.snapshots import get_first_snapshots
from threadlens.plans import exports, ingest
from threadlens.plans.analyze import OUTPUTS, Analysis, analyze
from threadlens.plans.category_reports import write_category_reports
from threadlens.plans.charts import write_chart_tables
from threadlens.plans.collect import CollectionSettings, collect
from threadlens.plans.summary_report import write_summary_report
from threadlens.queries.jobs import run_analysis
from threadlens.scratch import materialize

NOW = datetime.fromtimestamp(MONDAY_NOON + DAY, UTC)
POSTS = [
    make_post(
        "new", title='A "good", pot\n', selftext=" kiln ", score=2, num_comments=1
    ),
    make_post(
        "old",
        title="Bad café glaze",
        score=50,
        num_comments=4,
        created_utc=MONDAY_NOON - 20 * DAY - 3 * 3600,
    ),
    make_post(
        "dull",
        title=None,
        score=None,
        created_utc=MONDAY_NOON - 21 * DAY,
        subreddit="POTTERY",
    ),
    make_post("rook", title="good rook", score=7, subreddit="chess", category="Games"),
    make_post(
        "future", score=99, created_utc=MONDAY_NOON + 7 * DAY, subreddit="knitting"
    ),
    make_post("stray", subreddit="elsewhere", category="Unknown"),
]


def read_csv(folder: Path) -> list[dict[str, str]]:
    records = []
    for part_path in sorted(folder.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def extract_headings(report: str) -> list[str]:
    return re.findall(r"^#+ (.*)$", report, re.MULTILINE)


@pytest.fixture(scope="module")
def enriched(spark, resources):
    return materialize(
        enrich_posts(get_first_snapshots(table(spark, "raw_posts", POSTS)), resources),
        "posts",
    )


def test_collection_splits_budget_and_overwrites_previous_output(
    spark, resources, tmp_path
):
    raw_posts = table(spark, "raw_posts", POSTS)
    comments = [
        make_comment(f"c{n:02d}", "old", score=n, category="stale") for n in range(12)
    ]
    comments += [
        make_comment("reply", "old", "c00", score=99),
        make_comment("later", "old", created_utc=MONDAY_NOON + 2 * DAY),
    ]
    raw_comments = table(spark, "raw_comments", comments)
    collect(raw_posts, raw_comments, resources, CollectionSettings(NOW), str(tmp_path))
    settings = CollectionSettings(NOW, budget=2, periods={"all_time": "all"})
    posts, _ = collect(raw_posts, raw_comments, resources, settings, str(tmp_path))

    expected_posts = {
        ("all_time", "old", 10),
        ("all_time", "rook", 0),
        ("latest", "new", 0),
        ("latest", "rook", 0),
    }
    assert rows(posts, "listing", "id", "comment_count") == sorted(expected_posts)
    written = {
        record["id"]: record
        for record in read_csv(tmp_path / "forum_posts/listing=latest")
    }["new"]
    assert (written["title"], written["selftext"]) == ('A "good", pot\n', " kiln ")
    assert written["created_datetime"] == "2024-03-04T12:00:00.000000Z"
    assert {
        *schemas.POST,
        *schemas.LENGTHS,
        *schemas.CALENDAR,
        *schemas.SENTIMENT,
        "top_keywords",
    } <= set(written)
    (partition_dir,) = tmp_path.glob("forum_comments/listing=*")
    top_comments = {(f"c{n:02d}", "Arts & Crafts") for n in range(2, 12)}
    assert {
        (record["id"], record["category"]) for record in read_csv(partition_dir)
    } == top_comments


def test_in_place_analysis_reuses_stored_features_and_ignores_own_outputs(
    spark, resources, tmp_path
):
    header = ",".join(["id,title,subreddit,category,created_utc", *schemas.SENTIMENT])
    records = [
        "1,lost,chess,Games,junk",
        "1,good,chess,Games,0,-0.5,0,1,0,negative",
        "1,later,chess,Games,0",
    ]
    folder = write_files(
        tmp_path, {"forum_latest_data.csv": "\n".join([header, *records])}
    )
    datasets = "combined_posts clean_posts sentiment_data daily_by_subreddit daily_by_category".split()
    expected = dict.fromkeys(
        [*datasets, "categories/games", "categories/games_clean"], 1
    )
    for _ in range(2):
        assert dict(rows(analyze(spark, folder, folder, resources))) == expected

    (combined,) = read_csv(tmp_path / "combined_posts")
    assert (
        combined["sentiment_category"],
        json.loads(combined["processed_tokens"]),
    ) == ("negative", ["good"])
    assert read_csv(tmp_path / "dropped_records") == [
        {"kind": "posts", "listing": "latest", "bad_times": "1"}
    ]
    assert {report.name for report in tmp_path.rglob("*.md")} == {
        "summary.md",
        "games.md",
    }
    assert len(list(tmp_path.glob("charts/*/_SUCCESS"))) == 4


def test_analysis_scores_only_posts_from_files_missing_sentiment_columns(
    spark, resources, tmp_path
):
    files = {
        "new/forum_latest_data.csv": f"id,title,{','.join(schemas.SENTIMENT)}\n1,good,-0.9,0,1,0,negative\n3,good\n",
        "old/forum_latest_data.csv": "id,title,created_datetime,sentiment_compound\n2,good,yesterday,-1\n",
        "older/forum_latest_data.csv": "id,title\n",
    }
    analyze(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out"), resources
    )
    scores = {
        record["id"]: record["sentiment_compound"]
        for record in read_csv(tmp_path / "out/sentiment_data")
    }
    assert scores == {"1": "-0.9", "2": "0.4588", "3": ""}


def test_analysis_discovers_listings_by_filename_and_accounts_for_every_file(
    spark, resources, tmp_path
):
    files = {
        "a/forum_top_today_data.csv": "id,created_utc,category\n1,0,Games\n2,junk\n3,0,Unknown\n4,0,Unknown\n5,0,",
        "b/forum_comments_data.csv": "id,created_utc\n1,0\n",
        "b/forum_hot_comments_data.csv": "",
        **dict.fromkeys(
            ["forum_clean_data.csv", "forum__data.csv", "a/notes.txt", "b/notes.txt"],
            "id\n9\n",
        ),
    }
    folder = write_files(tmp_path, files)
    sections = ("files", "records", "dropped", "kept")
    counts = {
        "top_today": (1, 5, 1, 4),
        "comments": (1, 1, 0, 0),
        "hot_comments": (1, 0, 0, 0),
    }
    expected = {
        (section, name, n)
        for name in counts
        for section, n in zip(sections, counts[name])
    }
    expected |= {
        ("skipped", "forum_clean_data.csv", 1),
        ("skipped", "forum__data.csv", 1),
        ("skipped", "notes.txt", 2),
    }
    expected |= {
        ("category", "Games", 1),
        ("category", "Unknown", 2),
        ("total", "posts", 4),
        ("total", "comments", 0),
    }
    for _ in range(2):
        analysis = Analysis(spark, folder, folder, resources)
        analysis.write()
        assert rows(analysis.account()) == sorted(expected)
    assert {entry.name for entry in tmp_path.iterdir() if entry.is_dir()} == {
        "a",
        "b",
        *OUTPUTS,
    }
    assert [
        record["category"] for record in read_csv(tmp_path / "posts_per_category")
    ] == ["Unknown", "Games"]
    assert {record["path"] for record in read_csv(tmp_path / "skipped_files")} == set(
        list(files)[3:]
    )


def test_analysis_without_post_files_writes_nothing(spark, resources, tmp_path):
    folder = write_files(
        tmp_path, {"forum_latest_comments_data.csv": "id,body\n1,good\n"}
    )
    assert rows(analyze(spark, folder, folder, resources)) == []
    assert len(list(tmp_path.iterdir())) == 1


def test_sample_manifest_matches_python_reference_and_written_files(
    spark, data_root, tmp_path
):
    folder = data_root / "sf0.01"
    files = dict(rows(run_sql(folder, "FROM listing_files")))

    def get_expected_records(kind: str) -> list[dict]:
        records = plain_python.parse_listing_records(files, kind)
        return plain_python.deduplicate_by_id(
            [
                record
                for record in records
                if record["created_datetime"] or not record["has_epoch"]
            ]
        )

    posts = get_expected_records("posts")
    comments = get_expected_records("comments")
    expected = dict.fromkeys(
        ["combined_posts", "clean_posts", "sentiment_data"], len(posts)
    )
    expected |= dict.fromkeys(["combined_comments", "clean_comments"], len(comments))
    for group_col in ("subreddit", "category"):
        daily_groups = {
            (post["created_datetime"].date(), post[group_col])
            for post in posts
            if post["created_datetime"] and post[group_col]
        }
        expected[f"daily_by_{group_col}"] = len(daily_groups)
    manifest = dict(rows(run_analysis(spark, str(folder), str(tmp_path))))
    assert {name: len(read_csv(tmp_path / name)) for name in expected} == expected

    known_categories = {
        category
        for (category,) in rows(run_sql(folder, "SELECT category FROM taxonomy"))
    }
    for category, count in Counter(
        post["category"] for post in posts if post["category"] in known_categories
    ).items():
        slug = category.lower().replace(" & ", "_").replace(" ", "_")
        expected |= {f"categories/{slug}": count, f"categories/{slug}_clean": count}
        assert (
            len(read_csv(tmp_path / f"categories/full/category_slug={slug}")) == count
        )
    assert manifest == expected


def test_combine_comments_reports_invalid_timestamps_and_omits_missing_link_columns(
    spark, resources, tmp_path
):
    comments = [
        make_comment("007", "p"),
        make_comment("x", "p", created_utc=None, listing="all_time"),
    ]
    raw_comments = table(spark, "raw_comments", comments).drop(*schemas.REPLY_LINKS)
    exports.combine_comments(
        raw_comments.union(raw_comments), resources.vocabulary, str(tmp_path)
    )
    created_at = "2024-03-04T12:01:00.000000Z"
    expected = {
        "id": "007",
        "subreddit": "pottery",
        "created_datetime": created_at,
        "clean_body": "very good",
    }
    assert read_csv(tmp_path / "clean_comments") == [expected]
    dropped = {
        record["listing"]: record["bad_times"]
        for record in read_csv(tmp_path / "dropped_comments")
    }
    assert dropped == {"all_time": "1", "latest": "0"}


def test_time_series_are_built_from_available_columns(spark, caplog):
    records = [("a", "chess", "2024-03-04T23:30:00-02:00"), ("b", "chess", "soon")]
    posts = spark.createDataFrame(records, ["id", "subreddit", "created_datetime"])
    datasets = exports.analysis_datasets(posts)
    assert list(datasets) == ["sentiment_data", "daily_by_subreddit"]
    assert rows(datasets["daily_by_subreddit"]) == [(date(2024, 3, 5), "chess", 1)]
    assert "1 posts have no readable date" in caplog.text
    assert list(exports.analysis_datasets(posts.drop("created_datetime"))) == [
        "sentiment_data"
    ]


def test_summary_report_contains_expected_sections_and_metrics(
    spark, resources, enriched, tmp_path
):
    write_summary_report(
        enriched, None, resources.taxonomy, str(tmp_path), generated_at=NOW
    )
    (path,) = tmp_path.rglob("*.md")
    report = path.read_text(encoding="utf-8")
    categories = ["Arts & Crafts", "Games"]
    subreddits = [
        "Knitting (Arts & Crafts)",
        "pottery (Arts & Crafts)",
        "chess (Games)",
    ]
    assert extract_headings(report)[1:] == [
        *["Overall", "Sentiment", "Categories", *categories],
        *["Subreddits", *subreddits, "Time patterns", *categories],
    ]
    for snippet in (
        "Generated at 2024-03-05 12:00:00 UTC.",
        "- Posts: 6\n- Comments: 0\n- Subreddits: POTTERY, chess, elsewhere, knitting, pottery\n",
        "  - positive: 4 (66.7%)\n  - negative: 1 (16.7%)\n",
        '- Mean score: 26.0\n- Mean comments: 1.7\n- Top post: "Bad caf? glaze" in pottery (score 50)',
        "- Peak hour: 12:00 (5 posts)\n- Posts by weekday:\n  - Monday: 5\n  - Tuesday: 1\n",
    ):
        assert snippet in report


def test_category_reports_cover_only_categories_with_posts(
    spark, resources, enriched, tmp_path
):
    write_category_reports(enriched, resources.taxonomy, str(tmp_path))
    reports = {
        path.name: path.read_text(encoding="utf-8") for path in tmp_path.rglob("*.md")
    }
    assert set(reports) == {"arts_crafts.md", "games.md"}
    report = reports["arts_crafts.md"]
    assert extract_headings(report)[1:] == [
        "Overview",
        "Sentiment",
        "Subreddits",
        "knitting",
        "pottery",
        "Time patterns",
    ]
    assert "  - caf?: 1 posts\n" in report
    assert (
        '  - "A "good", pot " (score 2, 1 comments)\n  - "Untitled" (score n/a, 0 comments)'
        in report
    )

    write_category_reports(
        enriched.filter("category = 'Games'"), resources.taxonomy, str(tmp_path)
    )
    assert [path.name for path in tmp_path.rglob("*.md")] == ["games.md"]


def test_chart_tables_are_written_in_plot_order(enriched, tmp_path):
    write_chart_tables(enriched, str(tmp_path))
    assert [
        point["x"] for point in read_csv(tmp_path / "charts/post_volume_by_hour")
    ] == ["9", "12"]
    ranking = [
        point["x"] for point in read_csv(tmp_path / "charts/avg_score_by_subreddit")
    ]
    assert ranking == ["knitting", "pottery", "chess", "elsewhere", "POTTERY"]


def test_invalid_responses_are_quarantined_with_payload(spark, resources, tmp_path):
    # Synthetic responses: a valid one with a non-numeric score, a truncated one and an error.
    payloads = [
        '{"id": "a", "score": "hidden", "gilded": "2"}',
        '{"id": "b", "title": "cut"',
        '{"error": 429}',
    ]
    dumps = table(
        spark,
        "thread_dumps",
        [{"listing": "latest", "payload": payload} for payload in payloads],
    )
    posts = ingest.ingest_posts(dumps.union(dumps), resources.taxonomy, str(tmp_path))
    assert rows(posts, "id", "score", "gilded", "author", "category") == [
        ("a", None, 2, "None", "Unknown")
    ]
    quarantined = rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "status", "payload"
    )
    assert quarantined == [("malformed", payloads[1]), ("no_id", payloads[2])]
