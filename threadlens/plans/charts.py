"""Build the data tables for the standard charts, usable with any plotting tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from threadlens.functions.sentiment import LABELS
from threadlens.operators.activity import hourly_volume
from threadlens.operators.engagement import correlation_matrix, group_stats
from threadlens.operators.moods import sentiment_crosstab
from threadlens.operators.snapshots import union_listings
from threadlens.sources.sinks import read_table, run_concurrently, write_table


def build_chart_tables(posts: DataFrame) -> dict[str, DataFrame]:
    """Return each chart's data points (`x`, `series`, `value`) in plot order."""
    shares = sentiment_crosstab(posts, ["category"]).unpivot(
        "category", list(LABELS), "label", "share"
    )
    ranking = group_stats(posts, ["subreddit"]).orderBy(
        desc_nulls_last("avg_score"), "subreddit"
    )
    return {
        "sentiment_by_category": _to_chart_points(
            shares.orderBy("category", "label"), "category", "share", col("label")
        ),
        "post_volume_by_hour": _to_chart_points(
            hourly_volume(posts).orderBy("hour_of_day"), "hour_of_day", "post_count"
        ),
        "avg_score_by_subreddit": _to_chart_points(ranking, "subreddit", "avg_score"),
        "correlation_heatmap": _to_chart_points(
            correlation_matrix(posts).orderBy("x", "y"), "x", "r", col("y")
        ),
    }


def write_chart_tables(
    posts: DataFrame, output: str, file_format: str = "csv"
) -> DataFrame:
    """Write each table to `<output>/charts/<chart>`, and return all data points labeled by `chart`."""

    def write_chart(chart: str, points: DataFrame) -> DataFrame:
        path = f"{output}/charts/{chart}"
        write_table(points, path, file_format)
        written = read_table(posts.sparkSession, path, points.schema, file_format)
        return written.select(lit(chart).alias("chart"), "*")

    write_tasks = [
        partial(write_chart, chart, points)
        for chart, points in build_chart_tables(posts).items()
    ]
    return union_listings(run_concurrently(posts.sparkSession, *write_tasks))


def _to_chart_points(
    df: DataFrame, x: str, value: str, series: Column | str = ""
) -> DataFrame:
    return df.select(
        col(x).cast("string").alias("x"),
        lit(series).alias("series"),
        col(value).cast("double").alias("value"),
    )
