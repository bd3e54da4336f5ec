"""Assign categories to subreddits and filter posts by the taxonomy."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.operators.joins import BROADCAST_ROWS, is_small

UNKNOWN = "Unknown"


def subreddit_join_key(case_sensitive: bool = False) -> Column:
    """Return the join key for subreddit names. Reddit's casing often differs from the configured casing."""
    return col("subreddit") if case_sensitive else lower("subreddit")


class Taxonomy:
    """Lookup table of configured subreddits: `category`, `subreddit`, `category_ord` and `subreddit_ord`.

    Its views get a broadcast hint if the table has at most `broadcast_limit` rows, and use a
    regular join otherwise.
    """

    def __init__(self, entries: DataFrame, broadcast_limit: int = BROADCAST_ROWS):
        self.entries = entries
        self._broadcast_limit = broadcast_limit

    @cached_property
    def _is_small(self) -> bool:
        return is_small(self.entries, self._broadcast_limit)

    def _for_join(self, view: DataFrame) -> DataFrame:
        return broadcast(view) if self._is_small else view

    def categories(self) -> DataFrame:
        """Return one row per `category`, with its `category_ord`."""
        return self._for_join(
            self.entries.groupBy("category").agg(
                F.min("category_ord").alias("category_ord")
            )
        )

    def communities(self, case_sensitive: bool = False) -> DataFrame:
        """Return one row per `community`, with its first taxonomy entry as the struct `listed`."""
        first = F.min(
            struct("category_ord", "subreddit_ord", "category", "subreddit")
        ).alias("listed")
        return self._for_join(
            self.entries.groupBy(
                subreddit_join_key(case_sensitive).alias("community")
            ).agg(first)
        )

    def pairs(self) -> DataFrame:
        """Return one row per (`category`, `community`) pair, with its `subreddit_ord`."""
        by_pair = self.entries.groupBy(
            "category", subreddit_join_key().alias("community")
        )
        return self._for_join(
            by_pair.agg(F.min("subreddit_ord").alias("subreddit_ord"))
        )


def assign_category(
    df: DataFrame,
    taxonomy: Taxonomy,
    case_sensitive: bool = False,
    into: str = "category",
) -> DataFrame:
    """Assign the subreddit's first configured category, falling back to the existing category, then 'Unknown'."""
    existing_category = col("category") if "category" in df.columns else lit(None)
    category_lookup = taxonomy.communities(case_sensitive).toDF("_community", "_listed")
    return (
        df.join(
            category_lookup,
            subreddit_join_key(case_sensitive) == col("_community"),
            "left",
        )
        .withColumn(into, coalesce("_listed.category", existing_category, lit(UNKNOWN)))
        .drop("_community", "_listed")
    )


def restrict_to_taxonomy(df: DataFrame, taxonomy: Taxonomy, on: str) -> DataFrame:
    """Keep rows that match the taxonomy on 'category', 'subreddit' or 'pair' (both)."""
    match on:
        case "category":
            return df.join(taxonomy.categories(), "category", "left_semi").select(
                *df.columns
            )
        case "subreddit":
            lookup = taxonomy.communities()
            join_keys = ["community"]
        case "pair":
            lookup = taxonomy.pairs()
            join_keys = ["category", "community"]
        case _:
            raise ValueError(
                f"cannot restrict on {on!r}; choose category, subreddit or pair"
            )
    return (
        df.withColumn("community", subreddit_join_key())
        .join(lookup, join_keys, "left_semi")
        .select(*df.columns)
    )


def in_scope(category: str | None = None, subreddit: str | None = None) -> Column:
    """Build an exact-match predicate on category and subreddit, ignoring arguments that are None."""
    condition = lit(True)
    if category is not None:
        condition &= col("category") == category
    if subreddit is not None:
        condition &= col("subreddit") == subreddit
    return condition


def filter_scope(
    posts: DataFrame, category: str | None = None, subreddit: str | None = None
) -> DataFrame:
    """Filter posts by category, subreddit or both."""
    return posts.filter(in_scope(category, subreddit))


def expand_category_scopes(df: DataFrame) -> DataFrame:
    """Emit each row with `scope` 'all' and category '', and again with scope 'category' if it has a category.

    Grouping by scope and category then aggregates both levels in one pass.
    """
    scoped = df.withColumn("scope", explode(lit(["all", "category"])))
    return scoped.withColumn(
        "category", when(col("scope") == "all", "").otherwise(col("category"))
    ).dropna(subset="category")


def taxonomy_coverage(posts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count matching posts per taxonomy entry under four match rules. `position` gives the configured order."""
    category = col("category")
    subreddit = col("subreddit")
    match_rules = {
        "category_posts": [category],
        "subreddit_posts": [subreddit_join_key()],
        "pair_posts": [category, subreddit_join_key()],
        "exact_case_posts": [subreddit],
    }
    match_keys = explode_non_null(
        *(make_struct(way=rule, key=array(*key)) for rule, key in match_rules.items())
    )
    match_counts = (
        posts.groupBy("category", "subreddit")
        .count()
        .select("count", match_keys)
        .groupBy("way", "key")
        .agg(F.sum("count").alias("posts"))
    )
    position = row_number().over(Window.orderBy("category_ord", "subreddit_ord"))
    return (
        taxonomy.entries.withColumn("position", position)
        .select("position", "category", "subreddit", match_keys)
        .join(match_counts, ["way", "key"], "left")
        .groupBy("position", "category", "subreddit")
        .pivot("way", list(match_rules))
        .sum("posts")
        .fillna(0)
    )
