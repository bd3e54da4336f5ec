"""Analysis job: read listing files and write all exports, time series, reports and chart tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import cached_property, partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    substring_index,
)

from threadlens import schemas
from threadlens.operators.features import (
    EnrichmentResources,
    backfill_features,
    preprocess,
)
from threadlens.operators.snapshots import COMMENT_SUFFIX, dedupe_by_id, union_listings
from threadlens.plans import exports
from threadlens.plans.category_reports import write_category_reports
from threadlens.plans.charts import write_chart_tables
from threadlens.plans.summary_report import write_summary_report
from threadlens.scratch import materialize
from threadlens.sources.file_tree import FileTree
from threadlens.sources.listing_files import (
    ANY_LISTINGS,
    COMMENTS,
    POSTS,
    ListingFiles,
    ListingLayout,
    file_has,
    is_record,
)
from threadlens.sources.sinks import read_table, run_concurrently, write_table

log = logging.getLogger(__name__)

MANIFEST_DDL = "dataset string, row_count bigint"

# All output directories written by the job.
OUTPUTS = """
    combined_posts clean_posts combined_comments clean_comments categories sentiment_data daily_by_subreddit
    daily_by_category posts_per_category summary_report category_reports charts dropped_records skipped_files manifest
""".split()


class _LoadedListings(NamedTuple):
    """Combined posts or comments, with per-listing counts of `files`, `records` and `dropped` (invalid epoch)."""

    combined: DataFrame
    tally: DataFrame


def analyze(
    spark: SparkSession,
    source: str,
    output: str,
    resources: EnrichmentResources,
    layout: ListingLayout = ANY_LISTINGS,
    file_format: str = "csv",
) -> DataFrame:
    """Analyze the listings under `source`, and return the manifest of written datasets and their row counts."""
    return Analysis(spark, source, output, resources, layout).write(file_format)


class Analysis:
    """A single run of the analysis job. Listings are discovered by file name unless the layout specifies them.

    File parsing and text processing run once; all outputs read the results materialized as Parquet.
    Every output is overwritten and none matches a listing name, so `output` may equal `source`
    and an interrupted job is safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        resources: EnrichmentResources,
        layout: ListingLayout = ANY_LISTINGS,
    ):
        self._spark = spark
        self._output = output
        self._resources = resources
        self._tree = FileTree(spark, source)
        self._files = ListingFiles(self._tree, layout)

    def write(self, file_format: str = "csv") -> DataFrame:
        """Write all outputs and return the manifest. Nothing is written if there are no post listings."""
        spark = self._spark
        output = self._output
        taxonomy = self._resources.taxonomy
        if not self._files.has_files(POSTS):
            log.warning("%s holds no post listings", self._tree.root)
            return spark.createDataFrame([], MANIFEST_DDL)

        posts = self._loaded[POSTS].combined
        comments = (
            self._loaded[COMMENTS].combined if self._files.has_files(COMMENTS) else None
        )
        datasets = exports.post_datasets(posts) | exports.analysis_datasets(posts)
        if comments is not None:
            datasets |= exports.comment_datasets(comments)
        counts = union_listings(
            loaded.tally.withColumn("kind", lit(kind))
            for kind, loaded in self._loaded.items()
        )
        audit_tables = {
            "dropped_records": counts.select(
                "kind", "listing", col("dropped").alias("bad_times")
            ),
            "skipped_files": self._skipped_files(),
            "posts_per_category": self._posts_per_category().orderBy(
                desc("post_count"), "category"
            ),
        }
        configured_posts = exports.filter_configured_posts(posts, taxonomy)
        run_concurrently(
            spark,
            partial(write_summary_report, posts, comments, taxonomy, output),
            partial(write_category_reports, posts, taxonomy, output),
            partial(write_chart_tables, posts, output, file_format),
            partial(
                exports.write_datasets, datasets | audit_tables, output, file_format
            ),
            partial(exports.write_by_category, configured_posts, output, file_format),
        )

        manifest = _build_manifest(datasets, configured_posts)
        write_table(manifest.repartition(1), f"{output}/manifest", file_format)
        return read_table(spark, f"{output}/manifest", manifest.schema, file_format)

    def account(self) -> DataFrame:
        """Return audit counts for the run, as `section`, `name` and `n`.

        'files', 'records', 'dropped' and 'kept' are per listing; comment listing names end in '_comments'.
        'skipped' counts other files by name, 'category' kept posts by category, and 'total' kept rows by kind.
        """

        def build_section(title: str, counts: DataFrame) -> DataFrame:
            return counts.toDF("name", "n").select(lit(title).alias("section"), "*")

        sections = [
            build_section(
                "skipped",
                self._skipped_files().groupBy(substring_index("path", "/", -1)).count(),
            ),
            build_section("category", self._posts_per_category()),
        ]
        for kind, (combined, load_counts) in self._loaded.items():
            kept_counts = combined.groupBy("listing").agg(count("*").alias("kept"))
            name = concat("listing", lit(COMMENT_SUFFIX if kind == COMMENTS else ""))
            counts = (
                load_counts.join(kept_counts, "listing", "left")
                .fillna({"kept": 0})
                .withColumn("name", name)
            )
            sections.append(
                counts.unpivot(
                    "name", ["files", "records", "dropped", "kept"], "section", "n"
                )
            )
            sections.append(build_section("total", combined.agg(lit(kind), count("*"))))
        return union_listings(sections)

    @cached_property
    def _loaded(self) -> dict[str, _LoadedListings]:
        kinds = (POSTS, COMMENTS)
        return dict(
            zip(
                kinds,
                run_concurrently(
                    self._spark, *(partial(self._load, kind) for kind in kinds)
                ),
            )
        )

    def _load(self, kind: str) -> _LoadedListings:
        observation = Observation()
        rows = self._files.scan(kind, with_features=True)
        rows = rows.observe(
            observation,
            *(bool_or(file_has([name])).alias(name) for name in schemas.REPLY_LINKS),
        )
        # Each CSV file is read by a single task, so materialize as Parquet, which is splittable.
        rows = materialize(rows, f"{kind}-records")
        load_counts = rows.groupBy("listing").agg(
            count_if(~is_record()).alias("files"),
            count_if(is_record()).alias("records"),
            count_if(is_record() & _has_bad_epoch()).alias("dropped"),
        )
        combined = (
            dedupe_by_id(
                rows.filter(is_record() & ~_has_bad_epoch()), ["path", "position"]
            )
            .drop(
                "position",
                "time_source",
                *(
                    name
                    for name, is_present in observation.get.items()
                    if not is_present
                ),
            )
            .transform(preprocess, self._resources.vocabulary)
        )
        if kind == POSTS:
            combined = backfill_features(
                combined, self._resources.sentiment, is_stored=file_has
            )
        return _LoadedListings(
            materialize(combined.drop("header"), f"combined-{kind}"), load_counts
        )

    def _skipped_files(self) -> DataFrame:
        """Return the paths of files that are neither listings nor outputs of this job."""
        full_path = concat(lit(f"{self._tree.root}/"), "path")
        output = FileTree(self._spark, self._output).root
        is_output = reduce(
            or_, (full_path.startswith(f"{output}/{name}/") for name in OUTPUTS)
        )
        return self._files.files.filter(col("kind").isNull() & ~is_output).select(
            "path"
        )

    def _posts_per_category(self) -> DataFrame:
        posts = self._loaded[POSTS].combined
        return (
            posts.dropna(subset="category")
            .groupBy("category")
            .agg(count("*").alias("post_count"))
        )


def _has_bad_epoch() -> Column:
    """Flag invalid epochs. Records from legacy files have no epoch and are kept even without a timestamp."""
    return (col("time_source") == "created_utc") & col("created_datetime").isNull()


def _build_manifest(
    datasets: Mapping[str, DataFrame], configured_posts: DataFrame
) -> DataFrame:
    row_counts = [df.agg(lit(name), count("*")) for name, df in datasets.items()]
    names = array(
        *(
            format_string(f"categories/%s{suffix}", "category_slug")
            for suffix in ("", "_clean")
        )
    )
    row_counts.append(
        configured_posts.groupBy("category_slug")
        .count()
        .select(explode(names), "count")
    )
    return union_listings(counts.toDF("dataset", "row_count") for counts in row_counts)
