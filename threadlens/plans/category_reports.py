"""Reports for each configured category, covering sentiment, subreddits, keywords, top posts and time patterns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from threadlens.functions.aggregates import peak_hour
from threadlens.functions.arrays import concat_arrays, make_struct
from threadlens.functions.sentiment import LABELS
from threadlens.functions.text import category_slug
from threadlens.functions.times import WEEKDAYS
from threadlens.operators.engagement import group_stats
from threadlens.operators.keywords import top_keywords
from threadlens.operators.ranking import top_posts
from threadlens.operators.taxonomy import (
    Taxonomy,
    subreddit_join_key,
    restrict_to_taxonomy,
)
from threadlens.plans import report_parts as parts
from threadlens.plans.report_parts import (
    collect_sorted,
    format_line,
    join_lines,
    nonzero_counts,
    join_paragraphs,
    format_sublist,
)
from threadlens.scratch import materialize
from threadlens.sources.sinks import write_reports


def write_category_reports(
    posts: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write a report for each non-empty category to `<output>/category_reports`, and return the metrics.

    Each returned row has `category`, `subreddit`, `metric`, `item`, `rank` and `value`. Posts must have
    `REPORT_COLUMNS` and `top_keywords`, and are scanned four times regardless of the number of categories.
    """
    categories = parts.build_profiles(
        restrict_to_taxonomy(posts, taxonomy, on="category"), ["category"]
    )
    profiles = materialize(
        categories.join(_build_community_profiles(posts, taxonomy), "category", "left"),
        "category-profiles",
    )
    write_reports(_render_reports(profiles, generated_at), f"{output}/category_reports")
    return _facts(profiles)


def _build_community_profiles(posts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Build a `communities` array per category with each configured subreddit's stats, keywords and top posts."""
    keys = ["category", "subreddit_ord", "community"]
    matched = posts.withColumn("community", subreddit_join_key()).join(
        taxonomy.pairs(), ["category", "community"]
    )

    def collect_structs(
        df: DataFrame, group_by: list[str], alias: str, *fields: str
    ) -> DataFrame:
        return df.groupBy(*group_by).agg(
            sort_array(collect_list(struct(*fields))).alias(alias)
        )

    keywords = collect_structs(
        top_keywords(matched, keys),
        keys,
        "keywords",
        "rank",
        "keyword",
        "safe_keyword",
        "post_count",
    )
    ranked_posts = collect_structs(
        top_posts(matched, keys),
        keys,
        "best",
        "rank",
        "id",
        "safe_title",
        "score",
        "num_comments",
    )
    communities = (
        group_stats(matched, keys).join(ranked_posts, keys).join(keywords, keys, "left")
    )
    return collect_structs(
        communities, ["category"], "communities", *communities.columns[1:]
    )


def _facts(profiles: DataFrame) -> DataFrame:
    def make_fact(
        subreddit: Column | str,
        metric: str,
        value: Column,
        item: Column | str = "",
        rank: Column | None = None,
    ) -> Column:
        rank = lit(rank).cast("int")
        return make_struct(
            subreddit=subreddit,
            metric=metric,
            item=item,
            rank=rank,
            value=value.cast("double"),
        )

    def make_engagement_facts(subreddit: Column | str, stats: Column) -> Column:
        return array(
            make_fact(subreddit, "posts", stats["post_count"]),
            make_fact(subreddit, "avg_score", stats["avg_score"]),
            make_fact(subreddit, "avg_comments", stats["avg_comments"]),
        )

    def make_community_facts(stats: Column) -> Column:
        name = stats["community"]
        keywords = stats["keywords"]
        ranked_posts = stats["best"]
        return concat_arrays(
            make_engagement_facts(name, stats),
            transform(
                keywords,
                lambda kw: make_fact(
                    name, "keyword", kw["post_count"], kw["keyword"], kw["rank"]
                ),
            ),
            transform(
                ranked_posts,
                lambda post: make_fact(
                    name, "top_post", post["score"], post["id"], post["rank"]
                ),
            ),
        )

    labels = nonzero_counts("labels", LABELS)
    weekdays = nonzero_counts("weekdays", WEEKDAYS)
    facts = concat_arrays(
        make_engagement_facts("", struct("post_count", "avg_score", "avg_comments")),
        array(make_fact("", "peak_hour", peak_hour(col("hours")))),
        transform(
            labels,
            lambda label: make_fact("", "sentiment", label["percent"], label["name"]),
        ),
        transform(
            weekdays, lambda day: make_fact("", "weekday", day["posts"], day["name"])
        ),
        flatten(transform("communities", make_community_facts)),
    )
    return profiles.select("category", inline(facts))


def _render_reports(profiles: DataFrame, generated_at: datetime | None) -> DataFrame:
    def format_keyword(keyword: Column) -> Column:
        return format_line(
            "%s: %s posts", keyword["safe_keyword"], keyword["post_count"]
        )

    def format_post(post: Column) -> Column:
        return format_line(
            '"%s" (score %s, %s comments)',
            post["safe_title"],
            post["score"],
            post["num_comments"],
        )

    def format_community(stats: Column) -> Column:
        return join_paragraphs(
            format_line("### %s", stats["community"]),
            join_lines(
                parts.response_lines(stats),
                format_sublist("Common keywords", stats["keywords"], format_keyword),
                format_sublist("Top posts", stats["best"], format_post),
            ),
        )

    text = join_paragraphs(
        format_line("# %s", "category"),
        parts.format_generated_at(generated_at),
        "## Overview",
        parts.response_lines(),
        "## Sentiment",
        parts.label_lines(),
        "## Subreddits",
        transform("communities", format_community),
        "## Time patterns",
        join_lines(
            parts.peak_hour_line(),
            parts.weekday_lines(nonzero_counts("weekdays", WEEKDAYS)),
        ),
    )
    # Categories with the same slug are written to the same file.
    by_file = profiles.groupBy(category_slug(col("category")).alias("report"))
    return by_file.agg(join_paragraphs(collect_sorted(text, "category")).alias("text"))
