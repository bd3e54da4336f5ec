"""Unsupervised topic discovery from post text."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    size,
    sort_array,
    struct,
)

from threadlens.learning.text_classifier import HASHED_FEATURES
from threadlens.operators.ranking import top_k
from threadlens.scratch import materialize

# Minimum term weight. Prevents a zero vector when all of a post's terms occur in every post.
_EPSILON = 1e-6


def discover_topics(
    posts: DataFrame,
    num_topics: int = 12,
    num_terms: int = 10,
    seed: int = 1,
    num_features: int = HASHED_FEATURES,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> DataFrame:
    """Cluster posts, replacing `processed_tokens` with `token_count`, `topic` and its top terms in `topic_terms`.

    Most posts are short and cover one subject, so topics are k-means clusters of term vectors by cosine distance.
    Terms are weighted by squared inverse document frequency (IDF); with plain IDF, clusters form around
    single common words. Posts without tokens are dropped.

    Terms are hashed into `num_features` features. Clustering stops when no centroid moves by more than
    `tolerance`; `max_iterations` is only a safeguard against non-convergence.
    """
    texts = materialize(posts, "topic-texts").withColumn(
        "token_count", size("processed_tokens")
    )
    texts = texts.filter(col("token_count") > 0)
    output_cols = texts.drop("processed_tokens").columns
    post_count = texts.count()
    if not post_count:
        return texts.select(
            *output_cols,
            lit(0).alias("topic"),
            array().cast("array<string>").alias("topic_terms"),
        )

    hashing_tf = HashingTF(
        inputCol="processed_tokens",
        outputCol="_terms",
        numFeatures=num_features,
        binary=True,
    )
    vectors = hashing_tf.transform(texts)
    idf = IDF(inputCol="_terms").fit(vectors).idf.toArray()
    idf_scaler = ElementwiseProduct(
        scalingVec=idf**2 + _EPSILON, inputCol="_terms", outputCol="features"
    )
    vectors = idf_scaler.transform(vectors)
    kmeans = KMeans(
        k=num_topics,
        seed=seed,
        tol=tolerance,
        maxIter=max_iterations,
        distanceMeasure="cosine",
    )
    clustered = kmeans.setPredictionCol("topic").fit(vectors).transform(vectors)
    clustered = materialize(clustered.select(*texts.columns, "topic"), "post-topics")
    with_top_terms = clustered.join(
        broadcast(_get_top_terms(clustered, post_count, num_terms)), "topic"
    )
    return with_top_terms.select(*output_cols, "topic", "topic_terms")


def _get_top_terms(posts: DataFrame, post_count: int, num_terms: int) -> DataFrame:
    """Return one row per topic with its top terms, ranked by term weight summed over the topic's posts."""
    post_terms = posts.select(
        "topic", explode(array_distinct("processed_tokens")).alias("term")
    )
    doc_freq = F.sum("count").over(Window.partitionBy("term"))
    score = col("count") * (log((post_count + 1) / (doc_freq + 1)) ** 2 + _EPSILON)
    scored_terms = (
        post_terms.groupBy("topic", "term").count().withColumn("strength", score)
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"].alias(
        "topic_terms"
    )
    return (
        top_k(scored_terms, ["topic"], [desc("strength"), "term"], num_terms)
        .groupBy("topic")
        .agg(sorted_terms)
    )
