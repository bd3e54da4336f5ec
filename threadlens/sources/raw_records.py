"""Read the site's raw posts and comments from JSON Lines files and load them into an archive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, regexp_replace

from threadlens import schemas
from threadlens.functions.authors import NO_AUTHOR
from threadlens.functions.times import to_epoch_seconds
from threadlens.functions.values import parse_as_type
from threadlens.operators.snapshots import drop_redeliveries
from threadlens.operators.taxonomy import assign_category
from threadlens.sources.archive import Archive

# The prefix that the site adds to post ids in references such as `link_id`.
POST_PREFIX = "t3_"


def read_posts(spark: SparkSession, path: str, collected_at: datetime) -> DataFrame:
    """Read typed posts and set `collection_time` to the time they were fetched."""
    return _read(spark, path, schemas.POST).withColumn(
        "collection_time", lit(to_epoch_seconds(collected_at))
    )


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read typed comments and derive `post_id` from `link_id`."""
    comments = _read(
        spark, path, schemas.COMMENT | {"subreddit": "string"} | schemas.REPLY_LINKS
    )
    return comments.withColumn(
        "post_id", regexp_replace("link_id", f"^{POST_PREFIX}", "")
    )


def append_snapshots(
    archive: Archive, table: str, records: DataFrame, listing: str
) -> None:
    """Append records to 'raw_posts' or 'raw_comments', assigning a category and a `row_no` above the current maximum."""
    row_no = monotonically_increasing_id() + next_row_number(archive, table)
    numbered_records = records.withColumns({"row_no": row_no, "listing": lit(listing)})
    snapshots = assign_category(numbered_records, archive.taxonomy).select(
        *schemas.TABLES[table]
    )
    archive.honour_deletions(table, snapshots).write.parquet(
        archive.path(table), mode="append"
    )


def merge_snapshots(archive: Archive, table: str, snapshots: DataFrame) -> None:
    """Append snapshots that already have a `row_no`, deduplicating on it so that loads are idempotent."""
    new_snapshots = drop_redeliveries(snapshots.select(*schemas.TABLES[table]))
    if archive.has_table(table):
        new_snapshots = new_snapshots.join(
            archive.table(table).select("row_no"), "row_no", "left_anti"
        )
    archive.honour_deletions(table, new_snapshots).write.parquet(
        archive.path(table), mode="append"
    )


def next_row_number(archive: Archive, table: str) -> int:
    """Return the table's maximum `row_no` plus one, or 0 if the table is missing or empty."""
    max_row_no = (
        archive.table(table).agg(F.max("row_no")).first()[0]
        if archive.has_table(table)
        else None
    )
    return 0 if max_row_no is None else max_row_no + 1


def _read(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read JSON Lines, dropping rows without an id. A malformed value affects only its own field."""
    raw_df = (
        spark.read.schema(schemas.to_ddl(dict.fromkeys(columns, "string")))
        .json(path)
        .dropna(subset="id")
    )
    typed_df = raw_df.select(
        *(
            parse_as_type(col(name), data_type).alias(name)
            for name, data_type in columns.items()
        )
    )
    return typed_df.fillna({"author": NO_AUTHOR})
