"""Propagate a deletion from one snapshot to all snapshots of the same post or comment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, least, when

from threadlens.functions.text import DELETION_MARKERS
from threadlens.operators.joins import (
    BROADCAST_ROWS,
    is_small,
    join_lookup,
    might_match,
)

# The column that holds the site's deletion marker in each raw table.
DELETION_MARKER_COLUMNS = {"raw_posts": "selftext", "raw_comments": "body"}


def extract_deletion_marker(text_col: str) -> Column:
    """Return the text if it equals a deletion marker. '[deleted]' takes precedence over '[removed]' and sorts first."""
    return when(col(text_col).isin(*DELETION_MARKERS), col(text_col))


def find_deletion_markers(snapshots: DataFrame, text_col: str) -> DataFrame:
    """Return the highest-precedence `mark` for each `id` deleted in any snapshot, even if it was later restored."""
    deleted = snapshots.filter(
        col(text_col).isin(*DELETION_MARKERS) & col("id").isNotNull()
    )
    return deleted.groupBy("id").agg(F.min(text_col).alias("mark"))


def redact_deleted(
    snapshots: DataFrame,
    markers: DataFrame,
    text_col: str,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return all snapshots, with `text_col` set to the deletion marker and `author` to null for deleted ids.

    A snapshot's own marker also applies, even if its id is null. Up to `max_rows` markers are broadcast. Above
    that, only snapshots that pass a Bloom filter are shuffled, and skewed ids are salted.
    """
    markers = markers.select("id", col("mark").alias("_mark"))
    if is_small(markers, max_rows):
        joined = snapshots.join(broadcast(markers), "id", "left")
    else:
        probed = might_match(markers.select("id"), snapshots, "_suspect")
        is_candidate = col("_suspect")
        candidates = join_lookup(
            probed.filter(is_candidate), markers, "id", spread_by=["row_no"], how="left"
        )
        joined = candidates.unionByName(
            probed.filter(~is_candidate), allowMissingColumns=True
        )
    marker = least("_mark", extract_deletion_marker(text_col))
    redacted_cols = {
        text_col: coalesce(marker, text_col),
        "author": when(marker.isNull(), col("author")),
    }
    return joined.withColumns(redacted_cols).select(*snapshots.columns)
