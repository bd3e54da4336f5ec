"""Queries on author activity and interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import authors, influence, overlap, sketches
from threadlens.operators.snapshots import parse_created_epoch, stack_kinds
from threadlens.plans.automation import write_human_comments
from threadlens.queries.defaults import resolve_salt, resolve_output_folder
from threadlens.sources.archive import Archive


def pseudonymize_authors(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """Return a stable pseudonym for the author of each post and comment. Requires a user-supplied salt."""
    archive = Archive(spark, data_dir)
    pseudonymized_df = authors.pseudonymize_authors(
        stack_kinds(archive.posts(), archive.comments()), resolve_salt(spark, salt)
    )
    return pseudonymized_df.select("kind", "id", "has_author", "author_key")


def author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity volume, communities, posting times and engagement."""
    return authors.author_engagement(Archive(spark, data_dir).scored_writings())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure author overlap between subreddits."""
    archive = Archive(spark, data_dir)
    return overlap.audience_overlap(stack_kinds(archive.posts(), archive.comments()))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by the replies they receive, giving more weight to replies from influential authors."""
    archive = Archive(spark, data_dir)
    return influence.author_influence(
        influence.reply_links(archive.posts(), archive.comments())
    )


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors in each subreddit per day, per month and overall.

    All snapshots are included, so an author whose name was later removed from a post is still counted.
    """
    archive = Archive(spark, data_dir)
    snapshots = stack_kinds(archive.table("raw_posts"), archive.table("raw_comments"))
    return sketches.active_authors(parse_created_epoch(snapshots))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention per subreddit: how many new authors are active again in later weeks."""
    archive = Archive(spark, data_dir)
    return authors.author_retention(stack_kinds(archive.posts(), archive.comments()))


def exclude_automated_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write accounts that mostly post duplicate text and all other accounts' comments; return the sentiment changes."""
    archive = Archive(spark, data_dir)
    return write_human_comments(
        archive.comments(), archive.lexicon, resolve_output_folder(spark, output)
    )
