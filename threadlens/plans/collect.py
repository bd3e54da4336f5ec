"""Collection job: sample listings of the latest and top posts from an archive, then enrich and write them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.operators.features import (
    EnrichmentResources,
    enrich_comments,
    enrich_posts,
    score_posts,
    word_counts,
)
from threadlens.operators.joins import reduce_matching
from threadlens.operators.ranking import (
    COMMENTS_PER_POST,
    created_within,
    top_comments,
    top_k,
)
from threadlens.operators.sample_bias import sample_bias
from threadlens.operators.scoring import SentimentModel
from threadlens.operators.snapshots import (
    drop_redeliveries,
    get_first_snapshots,
    parse_created_epoch,
)
from threadlens.operators.taxonomy import (
    Taxonomy,
    assign_category,
    subreddit_join_key,
    restrict_to_taxonomy,
)
from threadlens.scratch import materialize
from threadlens.sources.listing_files import COMMENTS, POSTS, ListingLayout
from threadlens.sources.sinks import run_concurrently, write_listings

LATEST = "latest"
TOP_LISTINGS = {"this_week": "week", "this_month": "month", "all_time": "all"}
AUDITED_MEASURES = ("score", "num_comments", "total_length", "sentiment_compound")


@dataclass(frozen=True)
class CollectionSettings:
    """Sampling settings applied to each configured subreddit.

    Attributes:
        as_of: Collection cutoff time. Records created later are ignored.
        budget: Posts per subreddit. Half go to the latest posts; the rest are split evenly across the periods.
        periods: Mapping from each top-post listing name to the period it covers.
    """

    as_of: datetime
    budget: int = 1000
    periods: Mapping[str, str] = field(default_factory=TOP_LISTINGS.copy)
    comments_per_post: int = COMMENTS_PER_POST
    prefix: str = ListingLayout.prefix

    @property
    def layout(self) -> ListingLayout:
        return ListingLayout(self.prefix, (LATEST, *self.periods))


def collect(
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    resources: EnrichmentResources,
    settings: CollectionSettings,
    output: str,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the post and comment listings in `output`, then read them back and return both.

    Sampling uses only keys and scores. Text is then fetched and enriched only for the sampled rows,
    once per row even if it appears in several listings.
    """
    post_keys = sample_post_keys(raw_posts, resources.taxonomy, settings)
    comment_keys = sample_comment_keys(raw_comments, post_keys, settings)
    posts, comments = run_concurrently(
        raw_posts.sparkSession,
        lambda: write_post_listings(
            raw_posts, post_keys, comment_keys, resources, settings, output
        ),
        lambda: write_comment_listings(
            raw_comments, post_keys, comment_keys, resources.sentiment, settings, output
        ),
    )
    return posts, comments


def sample_listings(
    posts: DataFrame, taxonomy: Taxonomy, settings: CollectionSettings
) -> DataFrame:
    """Sample posts from each configured subreddit, returning one row per post and `listing` with its `rank`."""
    latest_quota = settings.budget // 2
    top_quota = (
        settings.budget // (2 * len(settings.periods)) if settings.periods else 0
    )
    listings = explode_non_null(
        make_struct(listing=LATEST, quota=latest_quota),
        *(
            when(
                created_within(period, settings.as_of),
                make_struct(listing=name, quota=top_quota),
            )
            for name, period in settings.periods.items()
        ),
    )
    candidates = (
        restrict_to_taxonomy(
            posts.filter(created_within("all", settings.as_of)),
            taxonomy,
            on="subreddit",
        )
        .drop("listing")
        .select("*", subreddit_join_key().alias("community"), listings)
    )
    is_latest = col("listing") == LATEST
    order_by = [
        when(is_latest, col("created_utc")).desc(),
        when(~is_latest, col("score")).desc(),
        "id",
    ]
    ranked = top_k(candidates, ["listing", "community"], order_by, latest_quota)
    return ranked.filter(col("rank") <= col("quota")).drop("community", "quota")


def audit_listings(
    posts: DataFrame,
    taxonomy: Taxonomy,
    model: SentimentModel,
    settings: CollectionSettings,
) -> DataFrame:
    """Compute `sample_bias` for each listing and all 'combined', against the subreddit's posts up to `as_of`."""
    population = restrict_to_taxonomy(
        posts.filter(created_within("all", settings.as_of)), taxonomy, on="subreddit"
    )
    metrics = word_counts(score_posts(population, model)).withColumn(
        "subreddit", subreddit_join_key()
    )
    metrics = materialize(
        metrics.select("id", "subreddit", "created_utc", *AUDITED_MEASURES),
        "population",
    )
    sampled = materialize(sample_listings(metrics, taxonomy, settings), "samples")
    combined = sampled.dropDuplicates(["id"]).withColumn("listing", lit("combined"))
    return sample_bias(
        metrics, sampled.unionByName(combined), "subreddit", "listing", AUDITED_MEASURES
    )


def sample_post_keys(
    raw_posts: DataFrame, taxonomy: Taxonomy, settings: CollectionSettings
) -> DataFrame:
    """Return the keys of the sampled posts with their listing, rank, subreddit and category."""
    sampled = assign_category(
        sample_listings(get_first_snapshots(raw_posts), taxonomy, settings), taxonomy
    )
    return materialize(
        sampled.select("listing", "id", "row_no", "rank", "subreddit", "category"),
        "post-draws",
    )


def sample_comment_keys(
    raw_comments: DataFrame, post_keys: DataFrame, settings: CollectionSettings
) -> DataFrame:
    """Return the keys of the highest-ranked top-level comments on each sampled post."""
    comments = get_first_snapshots(raw_comments).filter(
        created_within("all", settings.as_of)
    )
    post_ids = post_keys.select(col("id").alias("post_id"))
    sampled = reduce_matching(
        comments, post_ids, partial(top_comments, k=settings.comments_per_post)
    )
    return materialize(sampled.select("row_no", "post_id", "rank"), "comment-draws")


def write_post_listings(
    raw_posts: DataFrame,
    post_keys: DataFrame,
    comment_keys: DataFrame,
    resources: EnrichmentResources,
    settings: CollectionSettings,
    output: str,
) -> DataFrame:
    """Write the sampled posts with all features, their rank and their sampled comment count."""
    posts = enrich_posts(_fetch_full_rows(raw_posts, post_keys), resources)
    counts = comment_keys.groupBy(col("post_id").alias("id")).agg(
        count("*").cast("int").alias("comment_count")
    )
    rankings = (
        post_keys.select("id", "listing", "rank")
        .join(counts, "id", "left")
        .fillna({"comment_count": 0})
    )
    return write_listings(
        posts.drop("row_no").join(rankings, "id"),
        settings.layout.dataset(output, POSTS),
    )


def write_comment_listings(
    raw_comments: DataFrame,
    post_keys: DataFrame,
    comment_keys: DataFrame,
    model: SentimentModel,
    settings: CollectionSettings,
    output: str,
) -> DataFrame:
    """Write the sampled comments, with features and post context, to every listing that contains their post."""
    comments = enrich_comments(
        _fetch_full_rows(raw_comments, comment_keys).drop(
            "post_id", "subreddit", "category"
        ),
        model,
    )
    context = post_keys.select(
        col("id").alias("post_id"), "subreddit", "category", "listing"
    )
    comment_listings = comments.join(
        comment_keys.join(context, "post_id"), "row_no"
    ).drop("row_no")
    return write_listings(comment_listings, settings.layout.dataset(output, COMMENTS))


def _fetch_full_rows(raw: DataFrame, sampled_keys: DataFrame) -> DataFrame:
    """Return one full row for each `row_no` in `sampled_keys`."""
    return parse_created_epoch(
        reduce_matching(raw, sampled_keys.select("row_no"), drop_redeliveries)
    ).drop("listing")
