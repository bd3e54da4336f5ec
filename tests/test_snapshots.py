from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import make_comment, make_post, rows, table
from threadlens import schemas
from threadlens.operators import snapshots
from threadlens.operators.audit import audit_raw_tables


def test_parses_string_epochs_and_drops_invalid_rows(spark):
    raw_df = spark.createDataFrame(
        [("1700000000.5",), ("junk",), (None,), ("1.7e12",)], "created_utc string"
    )
    assert rows(snapshots.parse_created_epoch(raw_df)) == [
        (1700000000.5, datetime(2023, 11, 14, 22, 13, 20, 500000))
    ]
    no_epoch_df = raw_df.toDF("other")
    assert snapshots.parse_created_epoch(no_epoch_df) is no_epoch_df


@pytest.mark.parametrize("partitions", [1, 7])
def test_keeps_first_valid_snapshot_without_merging_fields(spark, partitions):
    records = [
        make_post("a", created_utc=None, score=1),
        make_post("a", score=None),
        make_post("a", score=3),
        make_post("A", score=4),
    ]
    raw_df = table(spark, "raw_posts", records)
    deduped_df = snapshots.get_first_snapshots(
        raw_df.union(raw_df).repartition(partitions)
    )
    assert rows(deduped_df, "id", "row_no", "score") == [("A", 3, 4), ("a", 1, None)]
    assert rows(snapshots.get_first_snapshots(deduped_df)) == rows(deduped_df)


def test_dedupe_treats_null_ids_as_equal(spark):
    records_df = spark.createDataFrame([(None, 2), (None, 1)], "id string, place int")
    assert rows(snapshots.dedupe_by_id(records_df, ["place"])) == [(None, 1)]


def test_unioned_listings_split_back_into_posts_and_comments(spark):
    posts_df = table(spark, "raw_posts", [make_post("p")])
    comments_df = table(spark, "raw_comments", [make_comment("c", "p")])
    comment_listing_df = comments_df.withColumn("listing", lit("latest_comments"))
    split_posts_df, split_comments_df = snapshots.split_by_kind(
        snapshots.union_listings([posts_df, comment_listing_df])
    )
    assert rows(split_posts_df) == rows(posts_df)
    assert set(split_comments_df.columns) == set(schemas.TABLES["raw_comments"])
    assert rows(split_comments_df, *comments_df.columns) == rows(comments_df)


def test_audit_accounts_for_every_row(spark):
    posts = [
        make_post("a", row_no=0),
        make_post("a", row_no=0),
        make_post("a"),
        make_post("b", created_utc=1.7e12),
    ]
    comments = [
        make_comment("x", "a", score=None),
        make_comment("y", "b", subreddit=None),
        make_comment("z", None),
    ]
    audit_df = audit_raw_tables(
        table(spark, "raw_posts", posts), table(spark, "raw_comments", comments)
    )
    assert rows(audit_df) == [
        ("comment", "latest", 3, 0, 0, 0, 3, 1, 1, 2),
        ("post", "latest", 4, 1, 1, 1, 1, 0, 0, 0),
    ]
