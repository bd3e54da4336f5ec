"""Replay an archived table as a series of batches, to backfill or test an incremental job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into roughly equal batches by ascending `sort_key`, which must be numeric and non-null."""
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    upper_bounds = (
        df.agg(percentile_approx(sort_key, quantiles)).first()[0] or [0] * num_batches
    )
    batches, remaining_df = [], df
    for upper_bound in upper_bounds[:-1]:
        batches.append(remaining_df.filter(sort_key <= upper_bound))
        remaining_df = remaining_df.filter(sort_key > upper_bound)
    return [*batches, remaining_df]
