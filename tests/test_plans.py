"""Tests for physical plan structure and for task balance when one skewed key holds a third of the rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from tests.support import physical_plan, rows, session_settings
from threadlens.operators.joins import SaltedFacts, prefilter, reduce_matching
from threadlens.operators.snapshots import drop_redeliveries
from threadlens.queries import (
    authors,
    communities,
    keywords,
    models,
    rankings,
    sentiment,
    statistics,
    text,
)
from threadlens.queries.catalog import all_queries

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LAZY_MODULES = {
    module.__name__ for module in (keywords, rankings, sentiment, statistics, text)
}
SINGLE_PLAN_QUERIES = [
    *(query for query in all_queries().values() if query.__module__ in LAZY_MODULES),
    *(
        authors.author_engagement,
        authors.audience_overlap,
        authors.approx_active_authors,
    ),
    *(
        communities.assign_category,
        communities.taxonomy_coverage,
        communities.attach_post_context,
    ),
    *(models.label_accuracy, models.compare_sentiment_scorers),
]


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES, ids=lambda query: query.__name__)
def test_plans_avoid_python_udfs_and_scan_and_clean_text_columns_once(
    spark, data_root, query
):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = physical_plan(query(spark, str(data_root / "sf0.001")))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin|from_json", plan)
    for column in ("title", "selftext", "body"):
        assert len(re.findall(rf"ReadSchema: .*\b{column}:", plan)) <= 1
        assert plan.count(f"lower(coalesce({column}#") <= 1


def test_deduplication_prunes_columns_pushes_down_filters_and_limits_before_shuffle(
    spark, data_root
):
    plan = physical_plan(sentiment.score_sentiment(spark, str(data_root / "sf0.001")))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 1, Partial", plan)
    assert (
        "PushedFilters: [IsNotNull(created_utc), GreaterThanOrEqual(created_utc" in plan
    )
    assert (
        "struct<row_no:bigint,id:string,title:string,selftext:string,created_utc:double>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (sentiment.score_sentiment, "sentiment_category = 'negative'"),
        (text.post_keywords, "top_keywords IS NULL"),
    ],
)
def test_filter_on_derived_column_duplicates_lookups_only_once(
    spark, data_root, query, condition
):
    result = query(spark, str(data_root / "sf0.001"))
    assert physical_plan(result.filter(condition)).count(
        "hash(lambda"
    ) == 2 * physical_plan(result).count("hash(lambda")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_reduces_join_skew_without_changing_results(spark, how):
    id_col = col("id")
    facts = spark.range(60_000).withColumn(
        "key", when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col)
    )
    lookup = spark.range(30_000).select(
        id_col.cast("int").alias("key"), (-id_col).alias("value")
    )
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        unsalted = facts.join(lookup, "key", how)
        salted = SaltedFacts(facts, "key", ["id"], rows_per_shard=200).join(lookup, how)
        assert rows(salted) == rows(unsalted)
        assert largest_task_share(salted) < 0.1 < 1 / 3 < largest_task_share(unsalted)


@pytest.mark.parametrize(
    ("max_rows", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_row_limit(spark, max_rows, join):
    facts = spark.range(900).select(greatest("id", lit(299)).alias("key"))
    keys = spark.createDataFrame([(299,), (299,), (500,)], "key bigint")
    with session_settings(spark, LARGE_DATA_CONF):
        counts = reduce_matching(
            facts, keys, lambda matched_df: matched_df.groupBy("key").count(), max_rows
        )
        assert join in physical_plan(counts)
        assert rows(counts) == [(299, 300), (500, 1)]


def test_unmatched_rows_are_filtered_before_text_shuffle_even_above_broadcast_limit(
    spark,
):
    raw_df = spark.range(50_000).select(
        col("id").alias("row_no"), sha2(col("id").cast("string"), 256).alias("body")
    )
    keys = raw_df.filter("row_no % 100 = 0").select("row_no")
    shuffle_metrics = Observation()

    def deduplicate(matched_df: DataFrame) -> DataFrame:
        assert not re.search(
            r"Exchange hashpartitioning\(row_no", physical_plan(matched_df)
        )
        return drop_redeliveries(
            matched_df.observe(shuffle_metrics, count("*").alias("rows"))
        )

    with session_settings(spark, LARGE_DATA_CONF):
        assert rows(reduce_matching(raw_df, keys, deduplicate, max_rows=10)) == rows(
            raw_df.filter("row_no % 100 = 0")
        )
    assert shuffle_metrics.get["rows"] < 510


def test_saturated_prefilter_has_no_false_negatives(spark):
    keys = spark.range(0, 3000, 3).select(col("id").cast("int"))
    assert set(rows(keys)) < set(rows(prefilter(spark.range(3000), keys, words=32)))
