"""Post overlap between listings and author overlap between subreddits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from threadlens.functions.authors import is_author
from threadlens.operators.joins import join_lookup
from threadlens.scratch import materialize

TILE_SIZE = 256


def listing_overlap(snapshots: DataFrame) -> DataFrame:
    """Compute distinct id counts, the shared id count and the Jaccard index for each pair of listings.

    Ids are first aggregated to a count per combination of listings. All metrics are derived from that
    summary, which stays small regardless of the size of the archive.
    """
    summary = (
        snapshots.groupBy("id")
        .agg(sort_array(collect_set("listing")).alias("listings"))
        .groupBy("listings")
        .count()
        .agg(collect_list(struct("listings", "count")).alias("combinations"))
    )

    def count_ids_in(*listing_cols: str) -> Column:
        required = array(*listing_cols)
        matching = F.filter(
            "combinations",
            lambda entry: size(array_except(required, entry["listings"])) == 0,
        )
        return aggregate(
            matching["count"], lit(0).cast("bigint"), lambda total, count: total + count
        )

    listing_names = array_distinct(flatten("combinations.listings"))
    return (
        summary.withColumn("listing_a", explode(listing_names))
        .withColumn(
            "listing_b",
            explode(F.filter(listing_names, lambda name: name > col("listing_a"))),
        )
        .select(
            "listing_a",
            "listing_b",
            count_ids_in("listing_a").alias("posts_a"),
            count_ids_in("listing_b").alias("posts_b"),
            count_ids_in("listing_a", "listing_b").alias("shared"),
        )
        .withColumn("jaccard", _jaccard("posts_a", "posts_b"))
    )


def audience_overlap(activity: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Compute author counts, their overlap and the Jaccard index for each pair of subreddits sharing an author.

    The counts come from block multiplication of the author-by-subreddit matrix with its transpose.
    Each author's subreddits are hashed into tiles of about `tile_size`, identical blocks from different authors
    are merged into one weighted block, and blocks are distributed across the cluster before being exploded.
    Tiles are built and joined on per-tile keys, so a bot active in every subreddit is split across many tasks.
    """
    memberships = activity.filter(
        is_author(col("author")) & col("subreddit").isNotNull()
    )
    memberships = materialize(
        memberships.select("author", "subreddit").distinct(), "audiences"
    )
    tiles = _assign_tiles(memberships, tile_size)
    row_tile = explode(sequence(lit(0), "tile")).alias("tile")
    column_tiles = tiles.select(
        "author", col("tile").alias("own"), row_tile, col("subreddits").alias("columns")
    )
    blocks = (
        tiles.join(column_tiles, ["author", "tile"])
        .groupBy(
            col("subreddits").alias("rows"),
            "columns",
            (col("tile") == col("own")).alias("diagonal"),
        )
        .count()
    )
    shared_counts = (
        blocks.withColumn("one", explode("rows"))
        .withColumn(
            "other",
            explode(
                F.filter("columns", lambda name: ~col("diagonal") | (name > col("one")))
            ),
        )
        .groupBy(
            least("one", "other").alias("subreddit_a"),
            greatest("one", "other").alias("subreddit_b"),
        )
        .agg(F.sum("count").alias("shared"))
    )
    author_counts = memberships.groupBy("subreddit").count()
    return (
        shared_counts.join(
            author_counts.toDF("subreddit_a", "authors_a"), "subreddit_a"
        )
        .join(author_counts.toDF("subreddit_b", "authors_b"), "subreddit_b")
        .select("subreddit_a", "subreddit_b", "authors_a", "authors_b", "shared")
        .withColumn("jaccard", _jaccard("authors_a", "authors_b"))
    )


def _assign_tiles(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Hash each author's `subreddits` into tiles of about `tile_size`, skipping authors with only one subreddit."""
    subreddit_counts = memberships.groupBy("author").count().filter(col("count") > 1)
    tile = pmod(xxhash64("subreddit"), ceil(col("count") / tile_size)).alias("tile")
    grouped = join_lookup(
        memberships, subreddit_counts, "author", ["subreddit"]
    ).groupBy("author", tile)
    return grouped.agg(sort_array(collect_list("subreddit")).alias("subreddits"))


def _jaccard(size_a: str, size_b: str) -> Column:
    return col("shared") / (col(size_a) + col(size_b) - col("shared"))
