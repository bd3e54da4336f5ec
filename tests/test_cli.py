from __future__ import annotations

import shutil

import pytest

from tests.support import make_comment, make_post, rows, write_archive
from threadlens.cli import main
from threadlens.plans.incremental import ListingLoader
from threadlens.queries.catalog import all_queries
from threadlens.streaming.posts import LiveTopPosts


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("archive"),
        raw_posts=[make_post("p")],
        raw_comments=[make_comment("c", "p")],
    )


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_query_prints_or_writes_result(spark, archive, tmp_path, capsys):
    main(["query", "post_keywords", "--archive", archive], spark)
    assert "good, pot" in capsys.readouterr().out
    main(
        [
            "query",
            "post_keywords",
            "--archive",
            archive,
            "--output",
            str(tmp_path),
            "--format",
            "parquet",
        ],
        spark,
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [("p", "good, pot")]


def test_collected_listings_can_be_analyzed_and_loaded(
    spark, archive, tmp_path, capsys
):
    listings_dir = str(tmp_path / "listings")
    prefix_args = ["--prefix", "site"]
    collect_args = ["--as-of", "2024-03-05", "--top", "today=day"]
    main(
        [
            "collect",
            "--archive",
            archive,
            "--output",
            listings_dir,
            *collect_args,
            *prefix_args,
        ],
        spark,
    )
    main(
        ["analyze", "--archive", archive, "--source", listings_dir, *prefix_args], spark
    )
    assert "combined_comments" in capsys.readouterr().out
    main(
        [
            "load",
            "--source",
            listings_dir,
            "--output",
            str(tmp_path / "store"),
            "--listings",
            "today",
            *prefix_args,
        ],
        spark,
    )
    assert rows(
        ListingLoader(spark, str(tmp_path / "store")).posts.read(), "id", "listing"
    ) == [("p", "today")]
    dropped_records_df = spark.read.csv(
        f"{listings_dir}/dropped_records", header=True
    ).filter("kind = 'posts'")
    assert rows(dropped_records_df, "listing") == [("latest",), ("today",)]


def test_stream_processes_available_data_and_stops(spark, archive, tmp_path):
    (tmp_path / "inbox/raw_posts").mkdir(parents=True)
    shutil.copy(f"{archive}/raw_posts.parquet", tmp_path / "inbox/raw_posts")
    path_args = ["--inbox", str(tmp_path / "inbox"), "--output", str(tmp_path / "job")]
    main(["stream", "top-posts", "--archive", archive, *path_args], spark)
    assert rows(LiveTopPosts(spark, str(tmp_path / "job")).result(), "id") == [("p",)]
