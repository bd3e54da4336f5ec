"""Job that detects automated accounts and filters out their comments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from threadlens.operators.automation import (
    detect_automated_accounts,
    automation_effect,
    fingerprint_comments,
    exclude_accounts,
)
from threadlens.operators.features import enrich_comments
from threadlens.operators.scoring import SentimentModel
from threadlens.scratch import materialize
from threadlens.sources.sinks import run_concurrently, write_table


def write_human_comments(
    comments: DataFrame,
    model: SentimentModel,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Replace `automated_accounts` and `human_comments` in `output`, and return how each subreddit's mood changes."""
    fingerprinted = materialize(
        fingerprint_comments(enrich_comments(comments, model)), "counted-comments"
    )
    automated_accounts = materialize(
        detect_automated_accounts(fingerprinted), "automated-accounts"
    )
    human_comments = exclude_accounts(comments, automated_accounts).select(
        *comments.columns
    )
    run_concurrently(
        comments.sparkSession,
        partial(
            write_table, automated_accounts, f"{output}/automated_accounts", file_format
        ),
        partial(write_table, human_comments, f"{output}/human_comments", file_format),
    )
    return automation_effect(fingerprinted, automated_accounts)
