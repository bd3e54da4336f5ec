"""Prepare a pseudonymized, analysis-ready dataset from raw posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, trim, try_divide, when

from threadlens import schemas
from threadlens.functions.text import strip_markdown
from threadlens.operators import features
from threadlens.operators.authors import pseudonymize_authors
from threadlens.operators.scoring import SentimentModel
from threadlens.operators.snapshots import (
    get_invalid_time_rows,
    get_first_snapshots,
    stack_kinds,
)
from threadlens.operators.taxonomy import Taxonomy, assign_category
from threadlens.operators.threads import attach_post_context
from threadlens.plans.exports import write_datasets
from threadlens.scratch import materialize
from threadlens.sources.sinks import read_table

_CONTEXT_COLUMNS = (
    "id",
    "post_id",
    "subreddit",
    "category",
    "author_key",
    "is_deleted",
    "tidy_text",
)
_FEATURE_COLUMNS = (
    "words",
    "words_per_sentence",
    "reading_ease",
    "hour_of_day",
    "day_of_week",
)
_POST_FEATURE_COLUMNS = ("age_normalized", "comments_per_upvote")


def build_tidy_dataset(
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    taxonomy: Taxonomy,
    model: SentimentModel,
    salt: str,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite `tidy_posts`, `tidy_comments` and `dropped_records` in `output`; return the union of the first two.

    Strips deletion markers and Markdown from the text, adds sentiment, readability and time features, and
    pseudonymizes authors. Comments inherit the subreddit and current category of their post.
    """
    posts = materialize(
        assign_category(get_first_snapshots(raw_posts), taxonomy).drop(
            "permalink", "url"
        ),
        "tidy-posts",
    )
    post_cols = {
        "post_id": col("id"),
        "comments_per_upvote": try_divide("num_comments", "score"),
    }
    comment_cols = {"title": lit(None).cast("string"), "selftext": col("body")}
    comment_cols |= dict.fromkeys(_POST_FEATURE_COLUMNS, lit(None).cast("double"))
    comments = attach_post_context(get_first_snapshots(raw_comments), posts, "left")
    tables = {
        "tidy_posts": _clean_and_enrich(
            features.post_age(posts).withColumns(post_cols), model, salt
        ),
        "tidy_comments": _clean_and_enrich(
            comments.withColumns(comment_cols), model, salt
        ),
    }
    drop_counts = (
        get_invalid_time_rows(df).agg(count("*").alias("bad_times"))
        for df in (raw_posts, raw_comments)
    )
    write_datasets(
        tables | {"dropped_records": stack_kinds(*drop_counts)}, output, file_format
    )
    spark = raw_posts.sparkSession
    return stack_kinds(
        *(
            read_table(spark, f"{output}/{name}", df.schema, file_format)
            for name, df in tables.items()
        )
    )


def _clean_and_enrich(df: DataFrame, model: SentimentModel, salt: str) -> DataFrame:
    has_text = col("tidy_text") != ""
    return (
        features.null_deleted_text(df, "selftext")
        .withColumns(
            {name: strip_markdown(col(name)) for name in ("title", "selftext")}
        )
        .transform(features.score_posts, model)
        .withColumn("tidy_text", trim("full_clean_text"))
        .withColumns({name: when(has_text, col(name)) for name in schemas.SENTIMENT})
        .transform(features.text_complexity)
        .transform(features.time_features)
        .transform(pseudonymize_authors, salt)
        .select(
            *_CONTEXT_COLUMNS,
            *schemas.SENTIMENT,
            *_FEATURE_COLUMNS,
            *_POST_FEATURE_COLUMNS,
        )
    )
