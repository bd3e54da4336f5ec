"""Streaming jobs over post snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, max_by, struct

from threadlens.operators.activity import DAILY_MEASURES, daily_means, daily_sums
from threadlens.operators.features import EnrichmentResources, enrich_posts, score_posts
from threadlens.operators.ranking import score_desc_order, top_k
from threadlens.operators.scoring import SentimentModel
from threadlens.operators.snapshots import (
    get_invalid_time_rows,
    fetch_order,
    get_first_snapshots,
    parse_created_epoch,
)
from threadlens.plans.incremental import invalid_timestamp_quarantine
from threadlens.sources.sinks import run_concurrently
from threadlens.sources.stored_table import add_to_running_totals
from threadlens.streaming.job import DeduplicatingStreamJob, StreamJob


class EnrichedPosts(StreamJob):
    """Maintains one enriched row per post, from its snapshot with the lowest `row_no`, regardless of arrival order."""

    inputs = ("raw_posts",)

    def __init__(
        self, spark: SparkSession, folder: str, resources: EnrichmentResources
    ):
        super().__init__(spark, folder)
        self._resources = resources
        self._posts = self.table("posts", ["id"], prefer=["row_no"])
        self.quarantine = invalid_timestamp_quarantine(spark, folder)

    def prepare(self, raw_posts: DataFrame) -> DataFrame:
        return raw_posts

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._posts.upsert(
                enrich_posts(get_first_snapshots(batch), self._resources), batch_id
            ),
            lambda: self.quarantine.upsert(get_invalid_time_rows(batch), batch_id),
        )

    def result(self) -> DataFrame:
        return self._posts.read()


class LiveDailyActivity(DeduplicatingStreamJob):
    """Maintains a daily time series that counts each post once, using the first snapshot received."""

    inputs = ("raw_posts",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SentimentModel,
        group_col: str = "category",
    ):
        super().__init__(spark, folder)
        self._model = model
        self._by = group_col
        self._sums = self.table("series", ["date", group_col])

    def prepare(self, raw_posts: DataFrame) -> DataFrame:
        fields = (
            "created_datetime",
            self._by,
            "title",
            "selftext",
            "score",
            "num_comments",
        )
        return parse_created_epoch(raw_posts).select("id", "row_no", *fields)

    def measure(self, new_records: DataFrame) -> DataFrame:
        return score_posts(new_records, self._model).select(
            "id", "created_datetime", self._by, *DAILY_MEASURES
        )

    def add(self, new_records: DataFrame, batch_id: int) -> None:
        self._sums.upsert(
            add_to_running_totals(
                self._sums, daily_sums(new_records, self._by), batch_id
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._sums.read().select(*self._sums.key, *daily_means())


class LiveTopPosts(StreamJob):
    """Maintains each subreddit's top `k` posts, ranked by their most recently fetched state.

    Scores can decrease, so each subreddit keeps a shortlist with `reserves` extra posts. The first post past
    the cutoff is kept as a marker: an upper bound for every post not on the shortlist. A batch is ranked only
    against the shortlists of its own subreddits. A subreddit's stored posts are rescanned only when its own
    marker reaches the top `k`.
    """

    inputs = ("raw_posts",)

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 3, reserves: int = 30
    ):
        super().__init__(spark, folder)
        self._k, self._length = k, k + reserves
        self._posts = self.table("posts", ["subreddit", "id"])
        self._shortlists = self.table("shortlists", ["subreddit", "rank"])

    def prepare(self, raw_posts: DataFrame) -> DataFrame:
        """Emit a post's latest state for every subreddit it has been in, so it can be deleted from previous ones."""
        current = max_by(
            struct("subreddit", "title", "score", "num_comments"), fetch_order()
        ).alias("current")
        posts = (
            parse_created_epoch(raw_posts)
            .groupBy("id")
            .agg(current, collect_set("subreddit").alias("subreddits"))
        )
        has_left = (~col("subreddit").eqNullSafe(col("current.subreddit"))).alias(
            "has_left"
        )
        state_cols = ("current.title", "current.score", "current.num_comments")
        return posts.withColumn("subreddit", explode("subreddits")).select(
            "id", "subreddit", *state_cols, has_left
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.stage(batch).withColumn("is_marker", lit(False))
        has_left = col("has_left")
        self._posts.upsert(batch, batch_id, delete_if=has_left)
        if not self._shortlists.exists(before=batch_id):
            self._shortlists.upsert(
                self._shortlisted(batch.filter(~has_left)), batch_id
            )
            return
        previous = self._shortlists.read(
            before=batch_id, matching=batch.select("subreddit").distinct()
        )
        unchanged = previous.join(batch, ["id", "is_marker"], "left_anti").drop("rank")
        updated = self.stage(
            self._shortlisted(batch.filter(~has_left).unionByName(unchanged)),
            "current_shortlists",
        )
        subreddits_to_rebuild = updated.filter(
            col("is_marker") & (col("rank") <= self._k)
        ).select("subreddit")
        if not subreddits_to_rebuild.isEmpty():
            rebuilt = self._shortlisted(
                self._posts.read(matching=subreddits_to_rebuild)
            )
            updated = updated.join(
                subreddits_to_rebuild, "subreddit", "left_anti"
            ).unionByName(rebuilt)
        self._shortlists.upsert(
            self._changed_places(previous, updated),
            batch_id,
            delete_if=col("id").isNull(),
        )

    def result(self) -> DataFrame:
        top_posts = self._shortlists.read().filter(col("rank") <= self._k)
        return top_posts.select(
            "subreddit", "rank", "id", "title", "score", "num_comments"
        )

    def _shortlisted(self, posts: DataFrame) -> DataFrame:
        ranked = top_k(
            posts, ["subreddit"], [*score_desc_order(), "is_marker"], self._length + 1
        )
        return ranked.withColumn(
            "is_marker", col("is_marker") | (col("rank") > self._length)
        )

    def _changed_places(self, previous: DataFrame, updated: DataFrame) -> DataFrame:
        """Return the shortlist rows that changed, with null values for ranks that no longer exist."""
        key = self._shortlists.key
        values = struct(*updated.drop(*key).columns)
        joined = previous.select(*key, values.alias("old")).join(
            updated.select(*key, values.alias("new")), key, "full"
        )
        return joined.filter(~col("old").eqNullSafe(col("new"))).select(*key, "new.*")
