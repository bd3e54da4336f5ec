"""Shared report helpers that aggregate one profile row per group and render its columns as Markdown.

A report's facts and text are both projections of the same profiles, so they are always consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bround,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    ifnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from threadlens.functions.aggregates import (
    count_by_hour,
    peak_hour,
    tally,
    count_by_weekday,
)
from threadlens.functions.arrays import make_struct
from threadlens.functions.sentiment import LABELS
from threadlens.functions.times import to_epoch_seconds
from threadlens.operators.engagement import engagement_measures

# Columns that the reports require from enriched posts.
REPORT_COLUMNS = (
    "id",
    "subreddit",
    "category",
    "title",
    "score",
    "num_comments",
    "created_datetime",
    "hour_of_day",
    "day_of_week",
    "sentiment_category",
)


def build_profiles(posts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate engagement metrics and the `labels`, `hours` and `weekdays` histograms for each group."""
    return posts.groupBy(*group_cols).agg(
        *engagement_measures(),
        tally(col("sentiment_category"), LABELS).alias("labels"),
        count_by_hour().alias("hours"),
        count_by_weekday().alias("weekdays"),
    )


def nonzero_counts(
    counts_col: str, names: Sequence[str], commonest_first: bool = False
) -> Column:
    """Return the `name`, `posts` and `percent` of each non-empty bucket in a profile histogram."""

    def make_bucket(count: Column, index: Column) -> Column:
        sort_key = -count if commonest_first else lit(0)
        percent = try_divide(100 * count, "post_count")
        return make_struct(
            order=sort_key,
            at=index,
            name=lit(list(names))[index],
            posts=count,
            percent=percent,
        )

    return sort_array(
        F.filter(transform(counts_col, make_bucket), lambda bucket: bucket["posts"] > 0)
    )


def format_line(template: str, *values: Column | str) -> Column:
    """Fill the '%s' placeholders with column values, rendering nulls as 'n/a' and line breaks as spaces."""
    texts = (
        regexp_replace(ifnull(_column(value).cast("string"), lit("n/a")), r"\R", " ")
        for value in values
    )
    return format_string(template, *texts)


def format_one_decimal(number: Column | str) -> Column:
    return when(_column(number).isNotNull(), format_string("%.1f", bround(number, 1)))


def join_lines(*parts: Column | str) -> Column:
    """Join the non-null parts with newlines. Plain strings are treated as literals."""
    return concat_ws("\n", *map(lit, parts))


def join_paragraphs(*parts: Column | str) -> Column:
    """Join the non-null parts with blank lines. Plain strings are treated as literals."""
    return concat_ws("\n\n", *map(lit, parts))


def format_sublist(
    title: str, items: Column, format_item: Callable[[Column], Column]
) -> Column:
    """Render a title bullet with a nested bullet per item, or null if there are no items."""
    bullets = transform(items, lambda item: concat(lit("  - "), format_item(item)))
    return when(size(items) > 0, join_lines(f"- {title}:", bullets))


def collect_sorted(text: Column, *sort_cols: str) -> Column:
    """Aggregate a group's non-null `text` values into an array ordered by `sort_cols`."""
    keyed_text = when(text.isNotNull(), struct(*sort_cols, text.alias("text")))
    return sort_array(collect_list(keyed_text))["text"]


def format_generated_at(generated_at: datetime | None) -> str:
    timestamp = (
        datetime.now(UTC)
        if generated_at is None
        else datetime.fromtimestamp(to_epoch_seconds(generated_at), UTC)
    )
    return f"Generated at {timestamp:%Y-%m-%d %H:%M:%S} UTC."


def response_lines(metrics: Column | None = None) -> Column:
    """Render engagement metrics from the `metrics` struct, or from the profile's columns by default."""
    metrics = (
        struct("post_count", "avg_score", "avg_comments")
        if metrics is None
        else metrics
    )
    return join_lines(
        format_line("- Posts: %s", metrics["post_count"]),
        format_line("- Mean score: %s", format_one_decimal(metrics["avg_score"])),
        format_line("- Mean comments: %s", format_one_decimal(metrics["avg_comments"])),
    )


def label_lines() -> Column:
    return format_sublist(
        "Posts by sentiment",
        nonzero_counts("labels", LABELS, commonest_first=True),
        lambda label: format_line(
            "%s: %s (%s%%)",
            label["name"],
            label["posts"],
            format_one_decimal(label["percent"]),
        ),
    )


def peak_hour_line() -> Column:
    return format_line(
        "- Peak hour: %s:00 (%s posts)", peak_hour(col("hours")), array_max("hours")
    )


def weekday_lines(weekdays: Column) -> Column:
    return format_sublist(
        "Posts by weekday",
        weekdays,
        lambda day: format_line("%s: %s", day["name"], day["posts"]),
    )


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
