"""Schema definitions for the data that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping

POST = {
    "id": "string",
    "title": "string",
    "selftext": "string",
    "created_utc": "double",
    "score": "bigint",
    "num_comments": "bigint",
    "permalink": "string",
    "url": "string",
    "author": "string",
    "subreddit": "string",
    "upvote_ratio": "double",
    "is_self": "boolean",
    "over_18": "boolean",
    "spoiler": "boolean",
    "stickied": "boolean",
    "gilded": "bigint",
}
POST_METADATA = {"collection_time": "double", "category": "string"}

COMMENT = {
    "id": "string",
    "body": "string",
    "score": "bigint",
    "created_utc": "double",
    "author": "string",
}
COMMENT_METADATA = {"post_id": "string", "subreddit": "string", "category": "string"}
REPLY_LINKS = {"parent_id": "string", "link_id": "string"}

LOAD_METADATA = {"row_no": "bigint", "listing": "string"}
DELETION_MARKER = {"id": "string", "mark": "string"}

LENGTHS = {"title_length": "int", "selftext_length": "int", "total_length": "int"}
CALENDAR = {
    "day_of_week": "string",
    "hour_of_day": "int",
    "month": "string",
    "year": "int",
    "is_weekend": "boolean",
}
SENTIMENT = {
    "sentiment_compound": "double",
    "sentiment_pos": "double",
    "sentiment_neg": "double",
    "sentiment_neu": "double",
    "sentiment_category": "string",
}
KEYWORDS = {"top_keywords": "string"}

TABLES = {
    "raw_posts": LOAD_METADATA | POST | POST_METADATA,
    "raw_comments": LOAD_METADATA | COMMENT | COMMENT_METADATA | REPLY_LINKS,
    "thread_dumps": {
        "dump_id": "bigint",
        "listing": "string",
        "collection_time": "double",
        "payload": "string",
    },
    "listing_files": {"path": "string", "content": "string"},
    "hand_labels": {
        "label_id": "bigint",
        "post_id": "string",
        "annotator": "string",
        "label": "string",
    },
    "model_predictions": {
        "prediction_id": "bigint",
        "post_id": "string",
        "model": "string",
        "predicted": "string",
    },
    "taxonomy": {
        "category": "string",
        "subreddit": "string",
        "category_ord": "int",
        "subreddit_ord": "int",
    },
    "lexicon": {"token": "string", "kind": "string", "valence": "decimal(5,3)"},
    "sentiment_phrases": {
        "phrase": "string",
        "kind": "string",
        "valence": "decimal(5,3)",
    },
    "stopwords": {"word": "string"},
    "lemmas": {"form": "string", "lemma": "string"},
    "model_weights": {
        "token": "string",
        "w_pos": "double",
        "w_neg": "double",
        "w_neu": "double",
    },
}

# Load sequence column for each raw table. Rows with the same sequence number are duplicates.
LOAD_ORDER = {
    "raw_posts": "row_no",
    "raw_comments": "row_no",
    "thread_dumps": "dump_id",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
