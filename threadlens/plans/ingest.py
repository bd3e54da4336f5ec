"""Ingest raw JSON responses into post and comment datasets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from threadlens.operators.snapshots import drop_redeliveries
from threadlens.operators.taxonomy import Taxonomy
from threadlens.scratch import materialize
from threadlens.sources.sinks import run_concurrently, write_listings, write_table
from threadlens.sources.thread_dumps import (
    parse_dumps,
    rejected_dumps,
    thread_comments,
    thread_posts,
)


def ingest_posts(
    dumps: DataFrame, taxonomy: Taxonomy, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Extract posts, write them per listing and return them. Invalid dumps go to `<output>/quarantine`."""
    parsed_df = materialize(parse_dumps(drop_redeliveries(dumps, "dump_id")), "threads")
    posts, _ = run_concurrently(
        dumps.sparkSession,
        partial(
            write_listings,
            thread_posts(parsed_df, taxonomy),
            f"{output}/posts",
            file_format,
        ),
        partial(
            write_table, rejected_dumps(parsed_df), f"{output}/quarantine", file_format
        ),
    )
    return posts


def ingest_comments(
    dumps: DataFrame, taxonomy: Taxonomy, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Extract the nested comments from the dumps, write them per listing and return them."""
    comments = thread_comments(
        parse_dumps(drop_redeliveries(dumps, "dump_id")), taxonomy
    )
    return write_listings(comments, f"{output}/comments", file_format)
