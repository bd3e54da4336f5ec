"""Full and incremental ingestion of raw responses and listing files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from threadlens.functions.times import to_epoch_seconds
from threadlens.operators.deletions import (
    DELETION_MARKER_COLUMNS,
    extract_deletion_marker,
)
from threadlens.operators.snapshots import stack_kinds
from threadlens.plans import ingest
from threadlens.plans.incremental import DailyActivity, LatestPosts, ListingLoader
from threadlens.plans.purge import purge_archive
from threadlens.queries.defaults import (
    NUM_BATCHES,
    SECOND_LOAD_FROM,
    resolve_output_folder,
)
from threadlens.scratch import IterationCheckpoint, scratch_folder
from threadlens.sources.archive import Archive
from threadlens.sources.file_tree import FileTree
from threadlens.sources.listing_files import COMMENTS, POSTS, RAW_COLUMNS, ListingFiles
from threadlens.sources.packed_files import unpack_files
from threadlens.sources.raw_records import merge_snapshots
from threadlens.sources.replay import split_into_batches
from threadlens.sources.sinks import read_table, run_concurrently, write_table


def ingest_thread_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw JSON responses into typed posts, write them per listing and quarantine invalid responses."""
    archive = Archive(spark, data_dir)
    return ingest.ingest_posts(
        archive.table("thread_dumps"),
        archive.taxonomy,
        resolve_output_folder(spark, output),
    )


def ingest_thread_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the comments nested in raw JSON responses into typed records with their post's metadata."""
    archive = Archive(spark, data_dir)
    return ingest.ingest_comments(
        archive.table("thread_dumps"),
        archive.taxonomy,
        resolve_output_folder(spark, output),
    )


def scan_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all post listing files into one typed table, regardless of column order or schema version."""
    return _scan(Archive(spark, data_dir), POSTS)


def scan_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all comment listing files into one typed table, including reply links where present."""
    return _scan(Archive(spark, data_dir), COMMENTS)


def validate_listing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the load log: each file's kind, record count and count of invalid timestamps or ids."""
    load_log = ListingFiles(
        FileTree(spark, Archive(spark, data_dir).unpacked_listing_files())
    ).load_log()
    path = f"{resolve_output_folder(spark, output)}/load_log"
    write_table(load_log, path)
    return read_table(spark, path, load_log.schema)


def load_new_listing_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = NUM_BATCHES,
) -> DataFrame:
    """Load listing files in incremental batches, reading each file once, and return the stored post table."""
    loader = ListingLoader(spark, resolve_output_folder(spark, output))
    landing_folder = scratch_folder(spark, "inbox")
    packed_files = Archive(spark, data_dir).table("listing_files")
    for batch in split_into_batches(packed_files, F.hash("path"), deliveries):
        unpack_files(batch, landing_folder)
        loader.load(landing_folder)
    output_columns = (
        "id",
        "path",
        "listing",
        "title",
        "subreddit",
        "category",
        "score",
        "created_datetime",
    )
    return loader.posts.read().select(*output_columns)


def upsert_latest_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one listing at a time into a stored table and return the latest snapshot of each post."""
    raw_posts = Archive(spark, data_dir).table("raw_posts")
    listing = col("listing")
    target = LatestPosts(spark, resolve_output_folder(spark, output))
    batches = [
        raw_posts.filter(listing.eqNullSafe(name))
        for (name,) in raw_posts.select(listing).distinct().collect()
    ]
    for batch in batches or [raw_posts]:
        target.merge(batch)
    output_columns = (
        "subreddit",
        "selftext",
        "author",
        "score",
        "num_comments",
        "collection_time",
    )
    return target.posts.read().select("id", "row_no", "listing", *output_columns)


def refresh_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Return the stored daily series per subreddit after two loads, with the second load's effect on each row."""
    archive = Archive(spark, data_dir)
    raw_posts = archive.table("raw_posts")
    in_first_load = (
        col("collection_time") < to_epoch_seconds(second_load_from)
    ).eqNullSafe(True)
    activity = DailyActivity(
        spark, resolve_output_folder(spark, output), archive.lexicon
    )
    activity.load(raw_posts.filter(in_first_load), number=0)
    activity.load(raw_posts.filter(~in_first_load), number=1)
    return activity.series()


def purge_deleted_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted content after each listing load and return every snapshot with its item's deletion `mark`.

    The query builds its own archive in scratch space, so each purge also deletes the previous version's folder.
    """
    raw_tables = {
        name: Archive(spark, data_dir).table(name) for name in DELETION_MARKER_COLUMNS
    }
    listing = col("listing")
    checkpoint = IterationCheckpoint(spark, "purged-archive")
    archive = checkpoint.replace(partial(Archive, spark))
    for (name,) in stack_kinds(*raw_tables.values()).select(
        listing
    ).distinct().collect() or [(None,)]:
        tasks = (
            partial(
                merge_snapshots,
                archive,
                table,
                raw_tables[table].filter(listing.eqNullSafe(name)),
            )
            for table in raw_tables
        )
        run_concurrently(spark, *tasks)
        archive = checkpoint.replace(partial(purge_archive, archive))
    posts, comments = (
        archive.table(table).withColumnRenamed(column, "text")
        for table, column in DELETION_MARKER_COLUMNS.items()
    )
    snapshots = stack_kinds(posts, comments.withColumn("title", lit(None))).withColumn(
        "mark", extract_deletion_marker("text")
    )
    return snapshots.select(
        "kind", "row_no", "id", "listing", "mark", "title", "text", "author", "score"
    )


def _scan(archive: Archive, kind: str) -> DataFrame:
    files = ListingFiles(FileTree(archive.spark, archive.unpacked_listing_files()))
    columns = (
        "created_datetime" if name == "created_utc" else name
        for name in RAW_COLUMNS[kind]
    )
    return files.records(kind).select("path", "listing", *columns)
