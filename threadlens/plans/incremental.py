"""Incrementally maintained tables whose update cost scales with the size of the load, not the table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from threadlens.operators.activity import DAILY_MEASURES, daily_means, daily_sums
from threadlens.operators.features import score_posts
from threadlens.operators.scoring import SentimentModel
from threadlens.operators.snapshots import (
    get_invalid_time_rows,
    fetch_order,
    get_first_snapshots,
    parse_created_epoch,
)
from threadlens.scratch import materialize
from threadlens.sources.file_ledger import FILES_PER_BATCH, iter_unprocessed_batches
from threadlens.sources.file_tree import FileTree
from threadlens.sources.listing_files import (
    POSTS,
    STANDARD_LAYOUT,
    ListingFiles,
    ListingLayout,
)
from threadlens.sources.sinks import run_concurrently
from threadlens.sources.stored_table import StoredTable, add_to_running_totals


def invalid_timestamp_quarantine(spark: SparkSession, folder: str) -> StoredTable:
    """Return the quarantine table for raw rows with an invalid creation time, deduplicated by `row_no`."""
    return StoredTable(spark, f"{folder}/quarantine", ["row_no"], prefer=["row_no"])


class LatestPosts:
    """Keeps the most recently fetched snapshot of each post. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.posts = StoredTable(
            spark, f"{folder}/posts", ["id"], prefer=[fetch_order().desc()]
        )
        self.quarantine = invalid_timestamp_quarantine(spark, folder)

    def merge(self, raw_posts: DataFrame) -> None:
        run_concurrently(
            self._spark,
            partial(self.posts.upsert, parse_created_epoch(raw_posts)),
            partial(self.quarantine.upsert, get_invalid_time_rows(raw_posts)),
        )


class ListingLoader:
    """Upserts post listings from a directory tree into one table, reading each file once.

    Posts are deduplicated by keeping the first record by path and position, regardless of file arrival order.
    Records without an id or timestamp are quarantined. Each batch is recorded in the file ledger before it is
    read, so the next run resumes an interrupted load with exactly the same files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: ListingLayout = STANDARD_LAYOUT
    ):
        self._spark, self._layout = spark, layout
        self.posts = StoredTable(
            spark, f"{folder}/posts", ["id"], prefer=["path", "position"]
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", ["path", "position"]
        )
        self.loaded_files = StoredTable(spark, f"{folder}/loaded_files", ["path"])

    def load(self, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Upsert records from unprocessed files under `source_dir`. The directory tree is listed only once."""
        tree = FileTree(self._spark, source_dir)
        listings = (
            ListingFiles(tree, self._layout)
            .files.filter(col("kind") == POSTS)
            .select("path", "size")
        )
        is_valid = col("id").isNotNull() & col("created_datetime").isNotNull()
        for batch_id, files in iter_unprocessed_batches(
            self.loaded_files, listings, files_per_batch
        ):
            if self.posts.has_version(batch_id) and self.quarantine.has_version(
                batch_id
            ):
                continue
            records = materialize(
                ListingFiles(tree, self._layout, only=files).records(POSTS),
                "new-records",
            )
            run_concurrently(
                self._spark,
                partial(self.posts.upsert, records.filter(is_valid), batch_id),
                partial(self.quarantine.upsert, records.filter(~is_valid), batch_id),
            )


class DailyActivity:
    """Maintains daily aggregates incrementally, handling late-arriving posts and superseded snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SentimentModel,
        group_col: str = "subreddit",
    ):
        self._model = model
        self._by = group_col
        self._posts = StoredTable(spark, f"{folder}/posts", ["id"])
        self._sums = StoredTable(spark, f"{folder}/series", ["date", group_col])

    def load(self, raw_posts: DataFrame, number: int) -> None:
        """Merge a load, writing only the affected posts and days.

        Load numbers must increase. Repeating a number resumes that load if it was interrupted, and is
        otherwise a no-op.
        """
        self._catch_up()
        if not self._posts.has_version(number):
            self._posts.upsert(self._changed_posts(raw_posts), number)
            self._catch_up()

    def series(self) -> DataFrame:
        """Return the daily series with each row's `change` in the last load: 'new', 'updated' or 'same'."""
        last_load = self._sums.next_version() - 1
        change_type = (
            when(col("load") < last_load, "same")
            .when(col("is_new"), "new")
            .otherwise("updated")
        )
        return self._sums.read().select(
            *self._sums.key, *daily_means(), change_type.alias("change")
        )

    def _changed_posts(self, raw_posts: DataFrame) -> DataFrame:
        """Score and return only the posts that are new or have a lower `row_no` than the stored snapshot."""
        incoming_df = get_first_snapshots(raw_posts)
        if self._posts.exists():
            stored_df = self._posts.read(matching=raw_posts.select("id")).select(
                "id", col("row_no").alias("stored")
            )
            is_new_or_earlier = coalesce(col("row_no") < col("stored"), lit(True))
            incoming_df = incoming_df.join(stored_df, "id", "left").filter(
                is_new_or_earlier
            )
        scored_df = score_posts(incoming_df, self._model)
        return scored_df.select(
            "id", "row_no", "created_datetime", self._by, *DAILY_MEASURES
        )

    def _catch_up(self) -> None:
        """Apply the latest post changes to the aggregates: add the new rows and retract the ones they replaced."""
        version = self._posts.next_version() - 1
        if self._sums.has_version(version):
            return
        changes_df = self._posts.changes(version)
        weighted_df = changes_df.withColumn("weight", lit(1))
        if self._posts.exists(before=version):
            superseded_df = self._posts.read(
                before=version, matching=changes_df.select("id")
            )
            weighted_df = weighted_df.unionByName(
                superseded_df.withColumn("weight", lit(-1))
            )
        deltas = daily_sums(weighted_df, self._by, col("weight")).withColumn(
            "loads", lit(1).cast("bigint")
        )
        totals = add_to_running_totals(self._sums, deltas, version).withColumns(
            {"is_new": col("loads") == 1, "load": lit(version).cast("bigint")}
        )
        self._sums.upsert(totals, version, delete_if=col("post_count") == 0)
