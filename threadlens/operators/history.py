"""Post version history (SCD Type 2) built from snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    sha2,
    try_divide,
    try_subtract,
    unhex,
    when,
)

from threadlens.functions.text import is_deletion_mark
from threadlens.functions.times import epoch_to_timestamp, is_valid_epoch
from threadlens.operators.snapshots import keep_first, parse_created_epoch

_SECONDS_PER_HOUR = 3600


def post_history(raw_posts: DataFrame) -> DataFrame:
    """Build one `version` per post and collection time, with its validity interval and changes from the previous one.

    Snapshots with the same collection time are deduplicated, keeping the last loaded. `text_change` is 'same',
    'deleted', 'restored' or 'edited'. Texts are compared by digest to avoid shuffling them.
    """
    collected_at = col("collection_time")
    text_hashes = array(
        *(sha2(coalesce(name, lit("")), 256) for name in ("title", "selftext"))
    )
    snapshots = (
        parse_created_epoch(raw_posts)
        .filter(is_valid_epoch(collected_at))
        .select(
            *("id", "row_no", collected_at, "score", "num_comments"),
            unhex(array_join(text_hashes, "")).alias("digest"),
            is_deletion_mark(col("selftext")).alias("is_deleted"),
        )
    )
    version_window = Window.partitionBy("id").orderBy(collected_at)

    def previous(name: str) -> Column:
        return lag(name).over(version_window)

    def delta(name: str) -> Column:
        return try_subtract(name, previous(name))

    text_change = (
        when(previous("digest").isNull(), None)
        .when(col("digest") == previous("digest"), "same")
        .when(col("is_deleted"), "deleted")
        .when(previous("is_deleted"), "restored")
        .otherwise("edited")
    )
    return keep_first(snapshots, ["id", "collection_time"], [desc("row_no")]).select(
        "id",
        row_number().over(version_window).alias("version"),
        "row_no",
        epoch_to_timestamp(collected_at).alias("valid_from"),
        lead(epoch_to_timestamp(collected_at)).over(version_window).alias("valid_to"),
        "score",
        "num_comments",
        delta("score").alias("score_change"),
        delta("num_comments").alias("comment_change"),
        try_divide(delta("score"), delta("collection_time") / _SECONDS_PER_HOUR).alias(
            "score_per_hour"
        ),
        text_change.alias("text_change"),
    )
