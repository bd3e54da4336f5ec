"""Queries on the categories and thread structure of posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.operators import links, taxonomy, threads
from threadlens.sources.archive import Archive


def assign_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize posts by the current taxonomy, both case-insensitively and case-sensitively, and flag changes."""
    archive = Archive(spark, data_dir)
    return (
        archive.posts()
        .withColumn("stored", col("category"))
        .transform(
            taxonomy.assign_category,
            archive.taxonomy,
            case_sensitive=True,
            into="category_exact_case",
        )
        .transform(taxonomy.assign_category, archive.taxonomy)
        .withColumn("changed", ~col("category").eqNullSafe(col("stored")))
        .select("id", "subreddit", "category", "category_exact_case", "changed")
    )


def taxonomy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts matching each taxonomy entry by category, by subreddit, by both and by exact name."""
    archive = Archive(spark, data_dir)
    return taxonomy.taxonomy_coverage(archive.posts(), archive.taxonomy)


def filter_scope(
    spark: SparkSession,
    data_dir: str,
    category: str = "Screens & Sounds",
    subreddit: str = "pixelquesting",
) -> DataFrame:
    """Filter posts by category, by subreddit and by both in a single pass, emitting one row per matching scope."""
    scopes = {
        "category": taxonomy.in_scope(category=category),
        "subreddit": taxonomy.in_scope(subreddit=subreddit),
        "both": taxonomy.in_scope(category, subreddit),
    }
    scope_col = explode_non_null(
        *(
            when(condition, make_struct(scope=scope))
            for scope, condition in scopes.items()
        )
    )
    return (
        Archive(spark, data_dir)
        .posts()
        .select(scope_col, "id", "category", "subreddit", "title", "score")
    )


def attach_post_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join comments to their posts to add the subreddit and category, dropping unmatched comments."""
    archive = Archive(spark, data_dir)
    joined_df = threads.attach_post_context(archive.comments(), archive.posts())
    return joined_df.select("id", "post_id", "score", "subreddit", "category")


def reply_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth, root comment and reply tree size."""
    return threads.reply_trees(Archive(spark, data_dir).comments())


def link_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shared link's first appearance, reach, speed of spread and discussion volume."""
    archive = Archive(spark, data_dir)
    return links.link_spread(archive.posts(), archive.comments())
