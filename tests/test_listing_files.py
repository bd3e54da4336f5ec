"""Tests for reading directories of listing files. All file contents, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests import plain_python
from tests.support import (
    assert_rows_equal,
    rows,
    run_sql,
    session_settings,
    table,
    write_files,
)
from threadlens.queries import loading
from threadlens.sources.csv_ranges import split_into_ranges
from threadlens.sources.file_tree import FileTree
from threadlens.sources.listing_files import (
    COMMENTS,
    POSTS,
    RAW_COLUMNS,
    ListingFiles,
    ListingLayout,
)
from threadlens.sources.packed_files import unpack_files

EDGE_CASE_FILES = {
    "a b+c%20/é/forum_latest_data.csv": '\ufefftitle,id,score\n" NA, ""x""\r\n\\",007,12.0\n\n,,\nshort\n',
    "crlf/forum_latest_data.csv": '\r\nid,created_utc,title\r\n1,1.7e9,"a\r\nb"\r\n\r\n2,nan,\r\n3,junk, c \r\n4\r\n',
    "again/forum_this_week_data.csv": 'id,"a,b",author\nid,"a,b",author\n#1,5" disk,None,"surplus ""\n",x\n',
    "iso/forum_all_time_comments_data.csv": "id,created_datetime,body\n1,2024-03-10T02:30:00-05:00,null\n2,NaT, \n",
    "both/forum_all_time_comments_data.csv": "created_datetime,created_utc,id\n2024-01-01,,1\n",
    "forum_this_month_data.csv": "",
    "blank/forum_this_month_data.csv": "\n\n",
    "blank_crlf/forum_this_month_data.csv": "\r\n\r\n",
    "header/forum_this_month_data.csv": "id,created_utc",
    "x=1/forum_latest_comments_data.csv": "id\n1\n",
    "forum_combined_data.csv": "id\nexport\n",
    "forum_latest_data.csv.tmp": "id\ntemporary\n",
    "old_forum_latest_data.csv": '"unclosed',
}


def random_files() -> dict[str, str]:
    rng = random.Random(9)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        " ",
        "\\",
        "#",
        "x",
        "é",
        "'",
        "\t",
        "\0",
    ]
    files = {}
    for i in range(40):
        header = rng.sample(
            ["id", "title", "selftext", "author", "url", "flair", "other"],
            k=rng.randint(2, 7),
        )
        content = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            content, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(30):
            num_fields = rng.choice([len(header)] * 3 + [2, 10])
            writer.writerow(
                [
                    "".join(rng.choices(fragments, k=rng.randrange(5)))
                    for _ in range(num_fields)
                ]
            )
        files[f"random_{i}/forum_latest_data.csv"] = content.getvalue()
    return files


def expected_records(
    files: dict[str, str], kind: str, columns: list[str]
) -> list[tuple]:
    return [
        tuple(map(record.get, columns))
        for record in plain_python.parse_listing_records(files, kind)
    ]


def expected_log(files: dict[str, str]) -> list[tuple]:
    def build_log_entry(path: str, kind: str) -> tuple:
        if kind == "ignored":
            return path, kind, *[None] * 6
        header = (plain_python.parse_csv_rows(files[path]) or [[]])[0]
        timestamp_col = next(
            (name for name in ("created_utc", "created_datetime") if name in header),
            "none",
        )
        records = plain_python.parse_listing_records({path: files[path]}, kind)
        dates = [
            record["created_datetime"].date()
            for record in records
            if record["created_datetime"]
        ]
        counts = (
            len(records),
            len(records) - len(dates),
            sum(record["id"] is None for record in records),
        )
        return (
            path,
            kind,
            timestamp_col,
            *counts,
            min(dates, default=None),
            max(dates, default=None),
        )

    return [build_log_entry(path, plain_python.file_kind(path)) for path in files]


@pytest.fixture(scope="module")
def sample(data_root) -> tuple[str, dict[str, str]]:
    return str(data_root / "sf0.1"), dict(
        rows(run_sql(data_root / "sf0.1", "FROM listing_files"))
    )


@pytest.mark.parametrize("kind", [POSTS, COMMENTS])
def test_edge_case_files_match_python_reference_in_order(spark, tmp_path, kind):
    files = EDGE_CASE_FILES | random_files()
    columns = ["path", "listing", *RAW_COLUMNS[kind], "created_datetime"]
    records = ListingFiles(
        FileTree(spark, write_files(tmp_path / "in put", files))
    ).records(kind)
    sorted_rows = sorted(
        rows(records, "path", "position", *columns), key=lambda row: row[:2]
    )
    assert [row[2:] for row in sorted_rows] == expected_records(files, kind, columns)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("id,category\n1,Games\r\n\r\n2,Arts\n", [("1", "Games"), ("2", "Arts")]),
        ("id,category\r\n1,Games\n\n2,Arts\r\n", [("1", "Games"), ("2", "Arts")]),
        (
            'id,category\r\n1,"t\r"\r\n2,a\rb\r\n3,"c\r\nd"',
            [("1", "t\r"), ("2", "a\rb"), ("3", "c\r\nd")],
        ),
        (
            f"id,category\n1,Games{',' * 21_000}\n2,{'x' * 200_000}\n",
            [("1", "Games"), ("2", "x" * 200_000)],
        ),
    ],
    ids=["crlf-after-lf", "lf-after-crlf", "returns-in-text", "wide-and-long"],
)
def test_parses_mixed_line_endings_and_large_records(
    spark, tmp_path, content, expected
):
    listing_files = ListingFiles(
        FileTree(spark, write_files(tmp_path, {"forum_latest_data.csv": content}))
    )
    assert rows(listing_files.records(POSTS), "id", "category") == expected


def test_reads_hidden_and_deeply_nested_directories(spark, tmp_path):
    folders = sorted(["_old", ".bak", "a/_b/.c/d/e", "[x]*"])
    source = write_files(
        tmp_path,
        {f"{folder}/forum_latest_data.csv": f"id\n{folder}\n" for folder in folders},
    )
    assert rows(ListingFiles(FileTree(spark, source)).records(POSTS), "id") == [
        (folder,) for folder in folders
    ]


def test_file_larger_than_split_size_uses_single_header(spark, tmp_path):
    files = {
        "forum_latest_data.csv": "title,id\n"
        + "".join(f'"line\nid,title\n",{n}\n' for n in range(300))
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = rows(
            ListingFiles(FileTree(spark, write_files(tmp_path, files))).records(POSTS),
            "id",
            "title",
        )
    assert_rows_equal(records, expected_records(files, POSTS, ["id", "title"]))


@pytest.mark.parametrize("split_bytes", [5, 37, 400])
def test_records_and_positions_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    fragments = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "x", "é", " "]
    fuzzed_csvs = (
        "\n" * (i % 9) + "id,title\n" + "".join(rng.choices(fragments, k=500))
        for i in range(30)
    )
    files = EDGE_CASE_FILES | {
        f"junk_{i}/forum_latest_data.csv": text for i, text in enumerate(fuzzed_csvs)
    }
    source = write_files(tmp_path, files | random_files())
    unsplit, split = (
        ListingFiles(FileTree(spark, source, size)) for size in (None, split_bytes)
    )
    assert rows(split.scan(POSTS)) == rows(unsplit.scan(POSTS)) and rows(
        split.load_log()
    ) == rows(unsplit.load_log())


def test_large_file_is_split_across_tasks_unless_compressed(spark, tmp_path):
    content = "id,title\n" + "".join(
        f'{n},"one\n{n},""two""\n"\n' for n in range(1, 40_001)
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    tree = FileTree(
        spark,
        write_files(tmp_path, {"forum_latest_data.csv": content}),
        split_bytes=20_000,
    )
    records = (
        ListingFiles(tree)
        .records(POSTS)
        .selectExpr("position", "id", "spark_partition_id() AS task")
    )
    assert sorted(rows(records, "position", "id")) == [
        (n, str(n)) for n in range(1, 40_001)
    ]
    assert max(count for _, count in rows(records.groupBy("task").count())) < 30_000
    assert (
        split_into_ranges(tree, tree.files).filter("path = 'packed.csv.gz'").count()
        == 1
    )


def test_load_log_includes_empty_and_ignored_files(spark, tmp_path):
    load_log = ListingFiles(
        FileTree(spark, write_files(tmp_path, EDGE_CASE_FILES))
    ).load_log()
    assert_rows_equal(rows(load_log), expected_log(EDGE_CASE_FILES))


@pytest.mark.parametrize(
    ("query", "kind"),
    [(loading.scan_post_files, POSTS), (loading.scan_comment_files, COMMENTS)],
)
def test_sample_files_match_python_reference(spark, sample, query, kind):
    folder, files = sample
    records = query(spark, folder)
    assert_rows_equal(rows(records), expected_records(files, kind, records.columns))


def test_sample_load_log_matches_python_reference(spark, sample):
    folder, files = sample
    assert_rows_equal(
        rows(loading.validate_listing_files(spark, folder)), expected_log(files)
    )


def test_incremental_load_of_sample_files_keeps_first_record_per_id(spark, sample):
    folder, files = sample
    valid_posts = [
        post
        for post in plain_python.parse_listing_records(files, POSTS)
        if post["id"] and post["created_datetime"]
    ]
    loaded = loading.load_new_listing_files(spark, folder)
    assert_rows_equal(
        rows(loaded),
        [
            tuple(map(post.get, loaded.columns))
            for post in plain_python.deduplicate_by_id(valid_posts)
        ],
    )


def test_supports_custom_prefix_and_listing_names(spark, tmp_path):
    files = {
        "site_hot now_data.csv": "id,created_utc\n1,0\n",
        "forum_latest_data.csv": "id\n2\n",
    }
    listing_files = ListingFiles(
        FileTree(spark, write_files(tmp_path, files)),
        ListingLayout("site", ["hot now"]),
    )
    assert rows(listing_files.records(POSTS), "listing", "id", "created_datetime") == [
        ("hot now", "1", datetime(1970, 1, 1))
    ]
    assert listing_files.has_files(POSTS) and not listing_files.has_files(COMMENTS)


def test_unpacking_restores_files_byte_for_byte(spark, tmp_path):
    unpack_files(
        table(spark, "listing_files", EDGE_CASE_FILES.items()), str(tmp_path / "a b")
    )
    written = filter(Path.is_file, tmp_path.rglob("*"))
    restored = {
        str(path.relative_to(tmp_path / "a b")): path.read_bytes() for path in written
    }
    assert restored == {
        path: content.encode() for path, content in EDGE_CASE_FILES.items()
    }


def test_unpacking_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the folder"):
        unpack_files(
            table(spark, "listing_files", [("../escaped", "")]),
            str(tmp_path / "inside"),
        )
    assert not (tmp_path / "escaped").exists()
