"""Streaming jobs over comment snapshots. Comments are deduplicated, keeping the first snapshot received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    floor,
    lit,
    when,
    window,
)

from threadlens.functions.times import epoch_to_timestamp
from threadlens.operators.features import enrich_comments
from threadlens.operators.joins import join_lookup
from threadlens.operators.moods import (
    compute_sentiment_metrics,
    aggregate_sentiment_sums,
)
from threadlens.operators.scoring import SentimentModel
from threadlens.operators.snapshots import parse_created_epoch, stack_kinds
from threadlens.sources.sinks import run_concurrently
from threadlens.sources.stored_table import add_to_running_totals
from threadlens.streaming.job import DeduplicatingStreamJob


class CommentSentiment(DeduplicatingStreamJob):
    """Computes comment sentiment metrics per subreddit over sliding windows."""

    inputs = ("raw_comments",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SentimentModel,
        period: str = "24 hours",
        step: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._model = model
        self._period, self._step = period, step
        self._sums = self.table("moods", ["period_start", "subreddit"])

    def prepare(self, raw_comments: DataFrame) -> DataFrame:
        return parse_created_epoch(raw_comments).select(
            "id", "row_no", "created_datetime", "subreddit", "body"
        )

    def measure(self, new_records: DataFrame) -> DataFrame:
        return enrich_comments(new_records, self._model).drop("body", "clean_body")

    def add(self, new_records: DataFrame, batch_id: int) -> None:
        period_start = window("created_datetime", self._period, self._step)["start"]
        windowed = new_records.dropna(subset="subreddit").withColumn(
            "period_start", period_start
        )
        self._sums.upsert(
            add_to_running_totals(
                self._sums, aggregate_sentiment_sums(windowed, self._sums.key), batch_id
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return compute_sentiment_metrics(self._sums.read())


class ThreadBursts(DeduplicatingStreamJob):
    """Sessionizes each post's comments into bursts with no gap longer than `gap_seconds`."""

    inputs = ("raw_comments",)

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 1800):
        super().__init__(spark, folder)
        self._pause = gap_seconds
        self._bursts = self.table("bursts", ["post_id", "start"])

    def prepare(self, raw_comments: DataFrame) -> DataFrame:
        return parse_created_epoch(raw_comments).select(
            "id", "row_no", "post_id", "created_utc", "score"
        )

    def add(self, new_records: DataFrame, batch_id: int) -> None:
        """Merge the batch with its posts' stored bursts, writing only the bursts that change.

        Comments in the same `gap_seconds`-wide time bucket always belong to one burst, so they are
        pre-aggregated. A post then has at most one row per bucket, regardless of its comment count.
        """
        created = col("created_utc")
        intervals = (
            new_records.dropna(subset="post_id")
            .groupBy("post_id", floor(created / self._pause).alias("slot"))
            .agg(
                F.min(created).alias("start"),
                F.max(created).alias("end"),
                count("*").alias("comment_count"),
                coalesce(F.sum("score"), lit(0)).alias("total_score"),
                lit(False).alias("stored"),
            )
            .drop("slot")
        )
        if self._bursts.exists(before=batch_id):
            stored_bursts = self._bursts.read(
                before=batch_id, matching=new_records.select("post_id").distinct()
            )
            intervals = intervals.unionByName(
                stored_bursts.withColumn("stored", lit(True))
            )
        self._bursts.upsert(
            self._merged(intervals), batch_id, delete_if=col("end").isNull()
        )

    def result(self) -> DataFrame:
        return self._bursts.read().select(
            "post_id",
            epoch_to_timestamp(col("start")).alias("burst_start"),
            epoch_to_timestamp(col("end")).alias("burst_end"),
            "comment_count",
            "total_score",
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Return bursts that contain a new interval, plus tombstones (null `end`) for stored bursts merged into them."""
        post_window = Window.partitionBy("post_id").orderBy("start", desc("stored"))
        gap = col("start") - F.max("end").over(
            post_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        burst_window = Window.partitionBy("post_id", "burst")
        is_burst_start = col("opens")
        return (
            intervals.withColumn("opens", coalesce(gap > self._pause, lit(True)))
            .withColumn("burst", count_if(is_burst_start).over(post_window))
            .withColumns(
                {
                    "end": when(is_burst_start, F.max("end").over(burst_window)),
                    "comment_count": F.sum("comment_count").over(burst_window),
                    "total_score": F.sum("total_score").over(burst_window),
                    "unchanged": every("stored").over(burst_window),
                }
            )
            .filter(~col("unchanged") & (is_burst_start | col("stored")))
            .select("post_id", "start", "end", "comment_count", "total_score")
        )


class EarlyComments(DeduplicatingStreamJob):
    """Counts the comments in each post's first `window_seconds`, whether the post or its comments arrive first.

    A stream-stream join would keep every comment in state indefinitely and skew a huge thread into one
    partition. Instead, each comment is buffered as a separate row, and only until its post arrives.
    """

    inputs = ("raw_posts", "raw_comments")
    identity = ("id", "kind")

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 3600):
        super().__init__(spark, folder)
        self._window = window_seconds
        self._posts = self.table("posts", ["post_id"])
        self._counts = self.table("early_comments", ["post_id"])
        self.waiting = self.table("waiting_comments", ["post_id", "id"])

    def prepare(self, raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
        combined = parse_created_epoch(
            stack_kinds(raw_posts.withColumn("post_id", col("id")), raw_comments)
        )
        return combined.select(
            *self.identity, "row_no", "post_id", "subreddit", "created_utc"
        )

    def add(self, new_records: DataFrame, batch_id: int) -> None:
        is_post = col("kind") == "post"
        new_posts = new_records.filter(is_post).select(
            "post_id", "subreddit", col("created_utc").alias("posted")
        )
        self._posts.upsert(new_posts, batch_id)

        comments = (
            new_records.filter(~is_post)
            .dropna(subset="post_id")
            .select("id", "post_id", "created_utc")
        )
        parent_posts = self._posts.read(matching=comments.select("post_id").distinct())
        matches = join_lookup(
            comments, parent_posts, "post_id", ["id"], "left"
        ).withColumn("waited", lit(False))
        if self.waiting.exists(before=batch_id):
            buffered_comments = self.waiting.read(
                before=batch_id, matching=new_posts.select("post_id")
            )
            buffered_matches = join_lookup(
                buffered_comments, new_posts, "post_id", ["id"]
            )
            matches = matches.unionByName(
                buffered_matches.withColumn("waited", lit(True))
            )
        matches = self.stage(matches, "current_matches")

        was_buffered = col("waited")
        buffer_changes = matches.filter(was_buffered | col("posted").isNull()).select(
            *comments.columns, was_buffered
        )
        run_concurrently(
            self.spark,
            lambda: self.waiting.upsert(
                buffer_changes, batch_id, delete_if=was_buffered
            ),
            lambda: self._counts.upsert(self._totals(matches, batch_id), batch_id),
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _totals(self, matches: DataFrame, batch_id: int) -> DataFrame:
        def aggregate_by_post(df: DataFrame) -> DataFrame:
            return df.groupBy("post_id", "subreddit").agg(
                F.sum("early_comments").alias("early_comments"),
                F.min("first_delay_seconds").alias("first_delay_seconds"),
            )

        delay = col("created_utc") - col("posted")
        early_comments = matches.filter(delay.between(0, self._window))
        counts = aggregate_by_post(
            early_comments.withColumns(
                {"early_comments": lit(1), "first_delay_seconds": delay}
            )
        )
        if not self._counts.exists(before=batch_id):
            return counts
        return aggregate_by_post(
            counts.unionByName(
                self._counts.read(before=batch_id, matching=counts.select("post_id"))
            )
        )
