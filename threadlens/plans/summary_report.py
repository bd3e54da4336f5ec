"""The corpus-wide report on volume, sentiment, categories, communities and posting times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from threadlens.functions.aggregates import most_active_day, peak_hour
from threadlens.functions.arrays import concat_arrays, make_struct, explode_non_null
from threadlens.functions.sentiment import LABELS
from threadlens.functions.times import WEEKDAYS
from threadlens.operators.activity import corpus_overview
from threadlens.operators.ranking import top_post
from threadlens.operators.taxonomy import Taxonomy, subreddit_join_key
from threadlens.plans import report_parts as parts
from threadlens.plans.report_parts import (
    collect_sorted,
    format_line,
    join_lines,
    nonzero_counts,
    join_paragraphs,
)
from threadlens.scratch import materialize
from threadlens.sources.sinks import write_reports

_GROUP_KEYS = ["section", "name"]


def write_summary_report(
    posts: DataFrame,
    comments: DataFrame | None,
    taxonomy: Taxonomy,
    output: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write the report to `<output>/summary_report` and return its facts.

    Each fact row has a `section`, `name` and `metric`, with a numeric `value`, a string `detail` or both.
    `posts` must contain `REPORT_COLUMNS` and is scanned three times.
    """
    profiles = materialize(
        _build_summary_profiles(posts, comments, taxonomy), "summary-profiles"
    )
    write_reports(_render_summary(profiles, generated_at), f"{output}/summary_report")
    return _facts(profiles)


def _build_summary_profiles(
    posts: DataFrame, comments: DataFrame | None, taxonomy: Taxonomy
) -> DataFrame:
    """Build one profile row for the corpus and one for each configured category and subreddit that has posts."""
    group_keys = explode_non_null(
        make_struct(section="overall", name=""),
        make_struct(section="category", name=col("category")),
        make_struct(section="subreddit", name=subreddit_join_key()),
    )
    keyed_df = posts.select(*parts.REPORT_COLUMNS, group_keys)
    top_posts = top_post(keyed_df, _GROUP_KEYS).select(
        *_GROUP_KEYS, struct("safe_title", "subreddit", "score").alias("best")
    )

    first_entry = F.min(
        struct("category_ord", "subreddit_ord", "category", "subreddit")
    ).alias("listed")
    taxonomy_df = (
        taxonomy.entries.select("*", group_keys)
        .filter(~_is("overall"))
        .groupBy(*_GROUP_KEYS)
        .agg(first_entry)
    )
    corpus_df = corpus_overview(posts, comments).drop("post_count")
    corpus_df = corpus_df.withColumns({"section": lit("overall"), "name": lit("")})
    return (
        taxonomy_df.unionByName(corpus_df, allowMissingColumns=True)
        .join(
            parts.build_profiles(keyed_df, _GROUP_KEYS).join(
                top_posts, _GROUP_KEYS, "left"
            ),
            _GROUP_KEYS,
            "left",
        )
        .filter(_is("overall") | col("post_count").isNotNull())
        .fillna({"post_count": 0})
        .withColumn("hours", coalesce("hours", array_repeat(lit(0), 24)))
    )


def _is(*sections: str) -> Column:
    return col("section").isin(*sections)


def _facts(profiles: DataFrame) -> DataFrame:
    def make_fact(
        metric: Column | str,
        value: Column | None = None,
        detail: Column | None = None,
        **keys,
    ) -> Column:
        keys = {"section": col("section"), "name": col("name")} | keys
        return make_struct(
            **keys,
            metric=metric,
            value=lit(value).cast("double"),
            detail=lit(detail).cast("string"),
        )

    labels = nonzero_counts("labels", LABELS)
    weekdays = nonzero_counts("weekdays", WEEKDAYS)
    top_post_col = col("best")
    corpus_facts = concat_arrays(
        array(
            make_fact("comments", col("comment_count")),
            make_fact("first_date", detail=col("first_date")),
            make_fact("last_date", detail=col("last_date")),
        ),
        transform(
            labels,
            lambda label: make_fact(
                "posts", label["posts"], section="sentiment", name=label["name"]
            ),
        ),
        transform(
            labels,
            lambda label: make_fact(
                "percent", label["percent"], section="sentiment", name=label["name"]
            ),
        ),
        transform(
            weekdays,
            lambda day: make_fact(
                "posts", day["posts"], section="weekday", name=day["name"]
            ),
        ),
    )
    category_facts = array_append(
        transform(
            labels,
            lambda label: make_fact(
                concat(label["name"], lit("_percent")), label["percent"]
            ),
        ),
        make_fact("most_active_day", detail=most_active_day(col("weekdays"))),
    )
    common_facts = array(
        make_fact("posts", col("post_count")),
        when(~_is("subreddit"), make_fact("peak_hour", peak_hour(col("hours")))),
        when(~_is("overall"), make_fact("avg_score", col("avg_score"))),
        when(~_is("overall"), make_fact("avg_comments", col("avg_comments"))),
        when(
            ~_is("overall") & top_post_col.isNotNull(),
            make_fact("top_post", top_post_col["score"], top_post_col["safe_title"]),
        ),
    )
    section_facts = when(_is("overall"), corpus_facts).when(
        _is("category"), category_facts
    )
    return profiles.select(
        inline(concat_arrays(array_compact(common_facts), section_facts))
    )


def _render_summary(profiles: DataFrame, generated_at: datetime | None) -> DataFrame:
    top_post_text = format_line(
        '- Top post: "%s" in %s (score %s)',
        "best.safe_title",
        "best.subreddit",
        "best.score",
    )
    top_post_line = when(col("best").isNotNull(), top_post_text)
    overall_lines = join_lines(
        format_line("- Posts: %s", "post_count"),
        format_line("- Comments: %s", "comment_count"),
        format_line("- Subreddits: %s", array_join("subreddits", ", ")),
        format_line("- Dates: %s to %s", "first_date", "last_date"),
    )
    weekday_lines = parts.weekday_lines(
        nonzero_counts("weekdays", WEEKDAYS, commonest_first=True)
    )
    most_active_day_line = format_line(
        "- Most active day: %s", most_active_day(col("weekdays"))
    )
    heading = format_line("### %s", "name")

    def render_section(section: str, *blocks: Column) -> Column:
        return collect_sorted(when(_is(section), join_paragraphs(*blocks)), "listed")

    text = join_paragraphs(
        "# Discussion summary",
        parts.format_generated_at(generated_at),
        "## Overall",
        render_section("overall", overall_lines),
        "## Sentiment",
        render_section("overall", parts.label_lines()),
        "## Categories",
        render_section(
            "category",
            heading,
            join_lines(parts.response_lines(), parts.label_lines(), top_post_line),
        ),
        "## Subreddits",
        render_section(
            "subreddit",
            format_line("### %s (%s)", "listed.subreddit", "listed.category"),
            join_lines(parts.response_lines(), top_post_line),
        ),
        "## Time patterns",
        render_section("overall", join_lines(parts.peak_hour_line(), weekday_lines)),
        render_section(
            "category",
            heading,
            join_lines(parts.peak_hour_line(), most_active_day_line),
        ),
    )
    return profiles.agg(lit("summary").alias("report"), text.alias("text"))
