"""Tests for purging deleted posts and comments. All text and author names are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from tests.support import (
    make_comment,
    make_post,
    rows,
    session_settings,
    table,
    write_archive,
    write_files,
)
from threadlens import schemas
from threadlens.cli import main
from threadlens.filesystem import Folder
from threadlens.operators.deletions import find_deletion_markers, redact_deleted
from threadlens.plans.dumps import import_dumps
from threadlens.plans.purge import purge_archive, unpurged_files
from threadlens.sources.archive import Archive
from threadlens.sources.raw_records import append_snapshots, merge_snapshots, read_posts

SECRET = "regretted words"
COMPARED_COLUMNS = ("row_no", "id", "selftext", "author")
POSTS = [
    make_post("a", selftext=SECRET),
    make_post("a", selftext="[removed]"),
    make_post("a", selftext="[deleted]", created_utc=None),
    make_post("b", selftext="[removed]"),
    make_post("b", selftext=SECRET),
    make_post("c", selftext=" [deleted]"),
    make_post("c", selftext="[Removed]"),
    make_post("c", selftext=None),
    make_post(None, selftext="[removed]"),
    make_post(None, selftext="kept"),
]
PURGED_POSTS = [
    *((row_no, "a", "[deleted]", None) for row_no in (0, 1, 2)),
    *((row_no, "b", "[removed]", None) for row_no in (3, 4)),
    (5, "c", " [deleted]", "ann"),
    (6, "c", "[Removed]", "ann"),
    (7, "c", None, "ann"),
    (8, None, "[removed]", None),
    (9, None, "kept", "ann"),
]
COMMENTS = [
    make_comment("a", "a"),
    make_comment("c", "b", body=SECRET),
    make_comment("c", "b", body="[deleted]"),
]


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    unparsed_tables = {
        "thread_dumps": [{"listing": "latest", "payload": SECRET}],
        "listing_files": [("a.csv", SECRET)],
    }
    return Archive(
        spark,
        write_archive(
            tmp_path / "archive",
            raw_posts=POSTS,
            raw_comments=COMMENTS,
            **unparsed_tables,
        ),
    )


def contains_secret(archive: Archive) -> bool:
    files = (path for path in Path(archive.folder).rglob("*.parquet") if path.is_file())
    return any(SECRET in str(pq.ParquetFile(path).read().to_pylist()) for path in files)


def test_purge_redacts_only_text_and_author_of_deleted_records_in_all_files(
    spark, archive, tmp_path, capsys
):
    original_contents = {
        path: path.read_bytes() for path in Path(archive.folder).iterdir()
    }
    purged = Archive(spark, str(tmp_path / "purged"))
    main(["purge", "--archive", archive.folder, "--output", purged.folder], spark)

    assert rows(purged.table("raw_posts"), *COMPARED_COLUMNS) == PURGED_POSTS
    assert rows(purged.comments(), "id", "body", "author") == [
        ("a", "very good", "bob"),
        ("c", "[deleted]", None),
    ]
    unchanged_columns = [
        name
        for name in schemas.TABLES["raw_posts"]
        if name not in ("selftext", "author")
    ]
    assert rows(purged.table("raw_posts"), *unchanged_columns) == rows(
        archive.table("raw_posts"), *unchanged_columns
    )
    assert rows(purged.table("lexicon")) == rows(archive.table("lexicon"))
    assert contains_secret(archive) and not contains_secret(purged)
    assert original_contents == {
        path: path.read_bytes() for path in Path(archive.folder).iterdir()
    }

    assert rows(unpurged_files(archive, "raw_posts"), "rows") == [(6,)]
    assert rows(unpurged_files(purged, "raw_posts")) == []
    main(["purge", "--archive", archive.folder], spark)
    assert "raw_comments.parquet" in capsys.readouterr().out


def test_purge_resumes_after_crash_and_rejects_unrelated_or_stale_output(
    archive, tmp_path
):
    def failing_rename(
        folder: Folder, old_name: str, new_name: str, original_rename=Folder.rename
    ) -> None:
        if new_name == "raw_posts.parquet":
            raise OSError("staged crash")
        original_rename(folder, old_name, new_name)

    output_dir = str(tmp_path / "purged")
    with patch.object(Folder, "rename", failing_rename), pytest.raises(
        OSError, match="staged crash"
    ):
        purge_archive(archive, output_dir)
    purged = purge_archive(archive, output_dir)
    assert rows(purged.table("raw_posts"), *COMPARED_COLUMNS) == PURGED_POSTS
    assert purged.table("raw_comments").count() == len(
        COMMENTS
    ) and not contains_secret(purged)

    write_archive(
        Path(archive.folder),
        raw_posts=[*POSTS, make_post("late")],
        raw_comments=COMMENTS,
    )
    for invalid_dir in (archive.folder, output_dir):
        with pytest.raises(FileExistsError):
            purge_archive(archive, invalid_dir)
    with pytest.raises(FileNotFoundError):
        purge_archive(
            Archive(archive.spark, str(tmp_path / "misspelt")), str(tmp_path / "unused")
        )


def test_loads_after_purge_stay_redacted_but_can_upgrade_deletion_marker(
    spark, archive, tmp_path
):
    purged = purge_archive(archive, str(tmp_path / "purged"))
    new_snapshots = [
        make_post("a", row_no=0),
        make_post("a", row_no=20, selftext=SECRET),
        make_post("b", row_no=21, selftext="[deleted]"),
    ]
    for _ in range(2):
        merge_snapshots(
            purged, "raw_posts", table(spark, "raw_posts", new_snapshots * 2)
        )
    fetched_dir = write_files(
        tmp_path / "fetched",
        {"posts.jsonl": json.dumps(make_post("b", selftext=SECRET))},
    )
    append_snapshots(
        purged, "raw_posts", read_posts(spark, fetched_dir, datetime.now(UTC)), "latest"
    )
    assert purged.table("raw_posts").count() == len(POSTS) + 3 and not contains_secret(
        purged
    )

    purged_again = purge_archive(purged, str(tmp_path / "again"))
    assert (
        rows(purged_again.table("raw_posts").filter("id = 'b'"), "selftext", "author")
        == [("[deleted]", None)] * 4
    )


def test_import_into_purged_archive_skips_already_imported_dumps(spark, tmp_path):
    lines = [
        json.dumps(make_post("a", selftext=text)) for text in (SECRET, "[deleted]")
    ]
    dumps_dir = write_files(
        tmp_path / "dumps", {"posts/old.jsonl": "\n".join([*lines, SECRET])}
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    output_dir = str(tmp_path / "purged")
    with patch.object(
        Folder, "rename", side_effect=OSError("staged crash")
    ), pytest.raises(OSError):
        import_dumps(archive, dumps_dir)
    with pytest.raises(RuntimeError, match="stopped import"):
        purge_archive(archive, output_dir)

    import_dumps(archive, dumps_dir)
    purged = purge_archive(archive, output_dir)
    write_files(tmp_path / "dumps", {"posts/new.jsonl": lines[0]})
    import_dumps(purged, dumps_dir)
    assert (
        rows(purged.table("raw_posts"), "selftext", "author")
        == [("[deleted]", None)] * 3
    )
    assert not contains_secret(purged)


def test_shuffle_join_redaction_matches_broadcast_and_splits_skewed_key(spark):
    row_no = col("id")
    snapshots_df = spark.range(0, 90_000, numPartitions=12).select(
        row_no.alias("row_no"),
        when(row_no % 3 == 0, 0)
        .otherwise(floor(row_no / 4))
        .cast("string")
        .alias("id"),
        when(row_no % 100 == 0, "[removed]").otherwise("text").alias("body"),
        lit("ann").alias("author"),
    )
    markers_df = find_deletion_markers(snapshots_df, "body")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, shuffle_join_conf):
        redacted_df = redact_deleted(snapshots_df, markers_df, "body", max_rows=10)
        assert rows(redacted_df) == rows(
            redact_deleted(snapshots_df, markers_df, "body")
        )
        assert (
            max(
                size
                for _, size in rows(redacted_df.groupBy(spark_partition_id()).count())
            )
            < 90_000 / 5
        )
