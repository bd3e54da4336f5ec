"""End-to-end collection and analysis jobs, and their individual stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.operators.engagement import CORRELATED_FEATURES
from threadlens.operators.features import with_clean_text
from threadlens.operators.taxonomy import restrict_to_taxonomy
from threadlens.operators.tokens import with_keywords, with_post_tokens
from threadlens.plans import collect, exports, tidy
from threadlens.plans.analyze import analyze
from threadlens.plans.category_reports import write_category_reports
from threadlens.plans.charts import write_chart_tables
from threadlens.plans.report_parts import REPORT_COLUMNS
from threadlens.plans.summary_report import write_summary_report
from threadlens.queries.defaults import AS_OF, resolve_salt, resolve_output_folder
from threadlens.scratch import materialize
from threadlens.sources.archive import Archive
from threadlens.sources.listing_files import STANDARD_LAYOUT
from threadlens.sources.sinks import read_table

SETTINGS = collect.CollectionSettings(AS_OF)

_CLEAN_TEXT_COLUMNS = ("clean_title", "clean_selftext", "full_clean_text")
_DAILY_BY_CATEGORY_SCHEMA = "date date, category string, post_count bigint, score double, sentiment_compound double, num_comments double"


def collect_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: collect.CollectionSettings = SETTINGS,
) -> DataFrame:
    """Collect, enrich and write the latest and top posts of each configured subreddit, with their comments."""
    posts = _run_collection(
        Archive(spark, data_dir), settings, resolve_output_folder(spark, output)
    )
    feature_columns = (
        "category",
        "sentiment_compound",
        "top_keywords",
        "comment_count",
    )
    return posts.select("listing", "id", "rank", "subreddit", "score", *feature_columns)


def collect_listing_comments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: collect.CollectionSettings = SETTINGS,
) -> DataFrame:
    """Enrich the ten highest-ranked top-level comments of each sampled post and write them per listing."""
    archive = Archive(spark, data_dir)
    raw_comments = archive.table("raw_comments")
    post_keys = collect.sample_post_keys(
        archive.table("raw_posts"), archive.taxonomy, settings
    )
    comment_keys = collect.sample_comment_keys(raw_comments, post_keys, settings)
    folder = resolve_output_folder(spark, output)
    comments = collect.write_comment_listings(
        raw_comments, post_keys, comment_keys, archive.lexicon, settings, folder
    )
    context_columns = (
        "post_id",
        "rank",
        "subreddit",
        "category",
        "score",
        "created_datetime",
    )
    feature_columns = (
        "clean_body",
        "comment_length",
        "sentiment_compound",
        "sentiment_category",
    )
    return comments.select("listing", "id", *context_columns, *feature_columns)


def audit_sample_bias(
    spark: SparkSession, data_dir: str, settings: collect.CollectionSettings = SETTINGS
) -> DataFrame:
    """Compare each collected listing with its subreddit's full archive on score, comments, length and sentiment."""
    archive = Archive(spark, data_dir)
    return collect.audit_listings(
        archive.posts(), archive.taxonomy, archive.lexicon, settings
    )


def run_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all exports, time series, reports and chart tables from the listing files and return dataset sizes."""
    archive = Archive(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return analyze(
        spark,
        archive.unpacked_listing_files(),
        folder,
        archive.resources,
        STANDARD_LAYOUT,
    )


def collect_and_analyze(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: collect.CollectionSettings = SETTINGS,
) -> DataFrame:
    """Collect listings into a folder, analyze them in place and return the written daily series by category.

    The analysis runs twice to simulate a restart. It must be idempotent: the second run finds the first
    run's outputs alongside the listings and must produce the same results.
    """
    archive = Archive(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    _run_collection(archive, settings, folder)
    for _ in range(2):
        manifest = analyze(spark, folder, folder, archive.resources, settings.layout)
    if manifest.isEmpty():
        return spark.createDataFrame([], _DAILY_BY_CATEGORY_SCHEMA)
    return read_table(
        spark,
        f"{folder}/daily_by_category",
        StructType.fromDDL(_DAILY_BY_CATEGORY_SCHEMA),
    )


def combine_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all post listings into one cleaned, tokenized table and write its full and clean exports."""
    archive = Archive(spark, data_dir)
    posts = exports.combine_posts(
        archive.table("raw_posts"),
        archive.vocabulary,
        resolve_output_folder(spark, output),
    )
    source_columns = (
        "row_no",
        "listing",
        "subreddit",
        "category",
        "score",
        "num_comments",
    )
    return posts.select(
        "id",
        *source_columns,
        "created_datetime",
        *_CLEAN_TEXT_COLUMNS,
        "processed_tokens",
    )


def combine_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all comment listings into one cleaned, tokenized table and write its full and clean exports."""
    archive = Archive(spark, data_dir)
    comments = exports.combine_comments(
        archive.table("raw_comments"),
        archive.vocabulary,
        resolve_output_folder(spark, output),
    )
    source_columns = ("row_no", "post_id", "subreddit", "score", "parent_id", "link_id")
    return comments.select(
        "id", *source_columns, "created_datetime", "clean_body", "processed_tokens"
    )


def export_category_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write full and clean post datasets for each configured category, then read back and return the clean ones."""
    archive = Archive(spark, data_dir)
    posts = materialize(
        exports.filter_configured_posts(archive.tokenized_posts(), archive.taxonomy),
        "category-posts",
    )
    return exports.write_by_category(posts, resolve_output_folder(spark, output))


def build_analysis_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sentiment dataset and write it along with the daily series by subreddit and by category."""
    archive = Archive(spark, data_dir)
    posts = with_clean_text(archive.posts())
    return exports.build_analysis_datasets(
        posts, archive.lexicon, resolve_output_folder(spark, output)
    )


def build_tidy_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Build a pseudonymized dataset of posts and comments with sentiment, readability and time features.

    Deletion markers and Markdown are removed from the text.
    """
    archive = Archive(spark, data_dir)
    salt = resolve_salt(spark, salt)
    folder = resolve_output_folder(spark, output)
    raw_tables = archive.table("raw_posts"), archive.table("raw_comments")
    tidy_df = tidy.build_tidy_dataset(
        *raw_tables, archive.taxonomy, archive.lexicon, salt, folder
    )
    return tidy_df.drop(
        "sentiment_pos", "sentiment_neg", "sentiment_neu", "words_per_sentence"
    )


def summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus-wide Markdown report and return its metrics."""
    archive = Archive(spark, data_dir)
    posts = materialize(
        archive.measured_posts().select(*REPORT_COLUMNS), "report-posts"
    )
    return write_summary_report(
        posts,
        archive.comments(),
        archive.taxonomy,
        resolve_output_folder(spark, output),
    )


def category_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Markdown report for each configured category that has posts and return the report metrics."""
    archive = Archive(spark, data_dir)
    configured_posts = restrict_to_taxonomy(
        archive.measured_posts(), archive.taxonomy, on="category"
    )
    posts_with_keywords = with_keywords(
        with_post_tokens(configured_posts, archive.vocabulary)
    )
    posts = materialize(
        posts_with_keywords.select(*REPORT_COLUMNS, "top_keywords"), "report-posts"
    )
    return write_category_reports(
        posts, archive.taxonomy, resolve_output_folder(spark, output)
    )


def chart_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tables for the sentiment, hourly volume, mean score and correlation charts."""
    chart_columns = (
        "category",
        "subreddit",
        "hour_of_day",
        "sentiment_category",
        *CORRELATED_FEATURES,
    )
    posts = materialize(
        Archive(spark, data_dir).measured_posts().select(*chart_columns), "chart-posts"
    )
    return write_chart_tables(posts, resolve_output_folder(spark, output))


def _run_collection(
    archive: Archive, settings: collect.CollectionSettings, folder: str
) -> DataFrame:
    raw_posts = archive.table("raw_posts")
    raw_comments = archive.table("raw_comments")
    posts, _ = collect.collect(
        raw_posts, raw_comments, archive.resources, settings, folder
    )
    return posts
