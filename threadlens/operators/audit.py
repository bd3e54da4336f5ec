"""Row count reconciliation between the raw tables and the deduplicated posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from threadlens.functions.times import is_valid_epoch
from threadlens.operators.snapshots import get_first_snapshots, stack_kinds

_KEPT_COUNTS = ("kept", "no_subreddit", "no_score", "orphans")


def audit_raw_tables(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Reconcile row counts per kind and listing: `row_count` = `repeated` + `bad_time` + `superseded` + `kept`.

    Among the kept rows, also count those with a null subreddit or score, and orphan comments with no kept post.
    """
    keys = ["kind", "listing"]
    raw_counts = (
        stack_kinds(raw_posts, raw_comments)
        .groupBy(*keys, "row_no", is_valid_epoch(col("created_utc")).alias("valid"))
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeated"),
            count_if(~col("valid")).alias("bad_time"),
            count_if("valid").alias("valid"),
        )
    )
    posts = get_first_snapshots(raw_posts)
    known_posts = posts.select(col("id").alias("post_id"), lit(True).alias("known"))
    post_counts = _count_kept_rows(posts, "listing").withColumn("orphans", lit(0))
    comment_counts = (
        _count_kept_rows(get_first_snapshots(raw_comments), "listing", "post_id")
        .join(known_posts, "post_id", "left")
        .withColumn("orphans", when(col("known"), 0).otherwise(col("kept")))
    )
    kept_counts = (
        stack_kinds(post_counts, comment_counts)
        .groupBy(*keys)
        .sum(*_KEPT_COUNTS)
        .toDF(*keys, *_KEPT_COUNTS)
    )
    return (
        raw_counts.join(kept_counts, keys, "left")
        .fillna(0)
        .withColumn("superseded", col("valid") - col("kept"))
        .select(*keys, "row_count", "repeated", "bad_time", "superseded", *_KEPT_COUNTS)
    )


def _count_kept_rows(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(
        count("*").alias("kept"),
        count_if(col("subreddit").isNull()).alias("no_subreddit"),
        count_if(col("score").isNull()).alias("no_score"),
    )
