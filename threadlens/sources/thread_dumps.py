"""Parse the site's raw JSON responses, each a post with its top comments, into flat, typed records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    posexplode,
    struct,
    transform,
    when,
)

from threadlens import schemas
from threadlens.functions.authors import NO_AUTHOR
from threadlens.functions.times import epoch_to_timestamp
from threadlens.functions.values import parse_as_type, parse_json_object
from threadlens.operators.ranking import COMMENTS_PER_POST
from threadlens.operators.taxonomy import Taxonomy, assign_category

OK, NO_ID, MALFORMED = "ok", "no_id", "malformed"

_COMMENT_SCHEMA = schemas.to_ddl(dict.fromkeys(schemas.COMMENT, "string"))


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Add each dump's `thread` and `status` ('ok', 'no_id' or 'malformed'). Only rejected dumps keep their payload."""
    parsed = with_json_object(
        dumps, "payload", [*schemas.POST, "top_comments"], "thread"
    )
    return parsed.withColumn("payload", when(col("status") != OK, col("payload")))


def with_json_object(
    df: DataFrame, json_col: str, fields: Iterable[str], into: str
) -> DataFrame:
    """Parse `fields` from a JSON column into the struct column `into`, and add the parse `status`.

    Expanding the struct with a generator prevents downstream filters from parsing the JSON again.
    """
    parsed = col(into)
    status = (
        when(parsed.isNull(), MALFORMED)
        .when(parsed["id"].isNull(), NO_ID)
        .otherwise(OK)
    )
    parse_expr = inline(
        array(struct(parse_json_object(col(json_col), fields).alias(into)))
    )
    return df.select("*", parse_expr).withColumn("status", status)


def rejected_dumps(parsed: DataFrame) -> DataFrame:
    """Return the dumps that yield no post, with their payload and status."""
    return parsed.filter(col("status") != OK).drop("thread")


def thread_posts(parsed: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return one typed post for each valid dump."""
    return _with_created_datetime(
        _extract_threads(parsed, taxonomy).drop("top_comments")
    )


def thread_comments(
    parsed: DataFrame, taxonomy: Taxonomy, k: int = COMMENTS_PER_POST
) -> DataFrame:
    """Return the top `k` comments of each valid dump, with their `position` and their post's metadata."""
    top_comments = F.slice(from_json("top_comments", "array<string>"), 1, k)
    comments = (
        _extract_threads(parsed, taxonomy)
        .select(
            "*",
            posexplode(
                transform(top_comments, lambda item: from_json(item, _COMMENT_SCHEMA))
            ).alias("at", "item"),
        )
        .select(
            "dump_id",
            (col("at") + 1).alias("position"),
            "listing",
            *_typed_fields(col("item"), schemas.COMMENT),
            col("id").alias("post_id"),
            "subreddit",
            "category",
        )
    )
    return _with_created_datetime(comments.fillna({"author": NO_AUTHOR}))


def _extract_threads(parsed: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    fields = _typed_fields(col("thread"), schemas.POST)
    return (
        parsed.filter(col("status") == OK)
        .select("dump_id", "listing", *fields, "collection_time", "thread.top_comments")
        .fillna({"author": NO_AUTHOR})
        .transform(assign_category, taxonomy)
    )


def _typed_fields(source: Column, column_types: Mapping[str, str]) -> list[Column]:
    return [
        parse_as_type(source[name], data_type).alias(name)
        for name, data_type in column_types.items()
    ]


def _with_created_datetime(df: DataFrame) -> DataFrame:
    return df.withColumn("created_datetime", epoch_to_timestamp(col("created_utc")))
