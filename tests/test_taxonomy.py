from __future__ import annotations

import pytest

from tests.support import make_post, rows, table
from threadlens.operators.joins import BROADCAST_ROWS
from threadlens.operators.taxonomy import (
    Taxonomy,
    assign_category,
    filter_scope,
    restrict_to_taxonomy,
)


@pytest.fixture(scope="module", params=[BROADCAST_ROWS, 1], ids=["broadcast", "joined"])
def taxonomy(spark, request) -> Taxonomy:
    return Taxonomy(table(spark, "taxonomy"), broadcast_limit=request.param)


@pytest.fixture(scope="module")
def posts(spark):
    subreddit_categories = [
        ("knitting", None),
        ("CHESS", "Games"),
        ("chess ", "Games"),
        (None, None),
        ("pottery", "Games"),
    ]
    return table(
        spark,
        "raw_posts",
        [
            make_post(str(n), subreddit=s, category=c)
            for n, (s, c) in enumerate(subreddit_categories)
        ],
    )


def test_assign_category_uses_first_taxonomy_match_and_falls_back_to_existing_value(
    posts, taxonomy
):
    def get_assigned_categories(df, **options) -> list[str]:
        return [
            category
            for _, category in rows(
                assign_category(df, taxonomy, **options), "id", "category"
            )
        ]

    assert get_assigned_categories(posts) == [
        "Arts & Crafts",
        "Games",
        "Games",
        "Unknown",
        "Arts & Crafts",
    ]
    case_sensitive_categories = get_assigned_categories(
        posts.drop("category"), case_sensitive=True
    )
    assert case_sensitive_categories == [
        "Games",
        "Unknown",
        "Unknown",
        "Unknown",
        "Arts & Crafts",
    ]


@pytest.mark.parametrize(
    ("on", "ids"), [("category", "124"), ("subreddit", "014"), ("pair", "1")]
)
def test_restrict_to_taxonomy_does_not_duplicate_posts(posts, taxonomy, on, ids):
    restricted_df = restrict_to_taxonomy(posts, taxonomy, on)
    assert restricted_df.columns == posts.columns
    assert rows(restricted_df, "id") == [(post_id,) for post_id in ids]


def test_filter_scope_requires_exact_match(posts):
    assert rows(filter_scope(posts, category="Games", subreddit="CHESS"), "id") == [
        ("1",)
    ]
    assert rows(filter_scope(posts, subreddit="chess")) == []
    assert filter_scope(posts).count() == 5


def test_taxonomy_has_broadcast_hint_only_within_limit(spark):
    def has_broadcast_hint(limit: int) -> bool:
        communities_df = Taxonomy(table(spark, "taxonomy"), limit).communities()
        return "broadcast" in communities_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(5) and not has_broadcast_hint(4)
