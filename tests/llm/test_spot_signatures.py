from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from functools import reduce

import pytest
import regex
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from threadlens.llm.spot_signatures import (
    SpotSignatureConfig,
    compare_signatures,
    fingerprint,
    jaccard_similarity,
    cluster_by_signatures,
    spot_signatures,
)


def spark_xxhash64(words: tuple[str, ...]) -> int:
    """Compute Spark's `xxhash64` of multiple strings, using each hash as the seed for the next."""
    return reduce(
        lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), words, 42
    )


def reference_spot_signatures(
    text: str | None, config: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple[str, ...]]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    if not words:
        return {(text,)} if text else set()
    stopwords = {*config.anchors, *config.skipped}
    chain_span = config.distance * config.chain_length
    signatures = {
        tuple(words[: config.chain_length + 1]),
        tuple(words[-config.chain_length - 1 :]),
    }
    for i, word in enumerate(words):
        following = [token for token in words[i + 1 : i + 99] if token not in stopwords]
        signature = (
            word,
            *following[config.distance - 1 : chain_span : config.distance],
        )
        if (
            len(signature) > 1
            and word in config.anchors
            or word not in stopwords
            and spark_xxhash64(signature) % config.content_anchors == 0
        ):
            signatures.add(signature)
    return signatures


def reference_similarity(
    left: str | None, right: str | None, threshold: float = 0.05
) -> float:
    a = reference_spot_signatures(left)
    b = reference_spot_signatures(right)
    similarity = len(a & b) / len(a | b) if a | b else 1.0
    return similarity if similarity >= threshold else 0.0


def create_signature_pairs_df(spark, pairs: list[tuple]):
    pairs_df = with_clashing_columns(
        spark.createDataFrame(pairs, "old string, new string")
    )
    return pairs_df.withColumns(
        {name: spot_signatures(col(name)) for name in ("old", "new")}
    )


def generate_article(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    prefixes = ["", "", "the ", "of ", "is a ", "and the "]
    return " ".join(
        rng.choice(prefixes) + word for word in generate_text(seed, word_count).split()
    )


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(distance=2, chain_length=3)]
)
def test_signature_jaccard_similarity_matches_reference(spark, spots):
    article = generate_article(1, 4000)
    partial_duplicate = article[: len(article) // 2] + generate_article(2, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "the of",
        "the end",
        "?!",
        "?",
        article,
        partial_duplicate,
        article.upper(),
    ]
    pairs = [
        (left, right)
        for i, left in enumerate(texts)
        for right in texts[max(0, i - 2) : i + 1]
    ]
    signatures_df = spark.createDataFrame(pairs, "one string, other string").select(
        *(spot_signatures(col(name), spots).alias(name) for name in ("one", "other"))
    )
    result_df = signatures_df.select(
        jaccard_similarity(signatures_df.one, signatures_df.other),
        fingerprint(signatures_df.one) == fingerprint(signatures_df.other),
    )
    signature_sets = {text: reference_spot_signatures(text, spots) for text in texts}
    for (left, right), (similarity, fingerprints_match) in zip(
        pairs, result_df.collect()
    ):
        a, b = signature_sets[left], signature_sets[right]
        assert similarity == pytest.approx(
            len(a & b) / len(a | b) if a | b else 1
        ) and fingerprints_match == (a == b)


@pytest.mark.parametrize("at_least", [0.05, 0.6])
def test_partitioning_and_pruning_preserve_similarities_meeting_threshold(
    spark, at_least
):
    texts = [
        *EDGE_CASE_TEXTS[:4],
        *(
            generate_article(1, 400)[start:end]
            for start in (0, 300)
            for end in (320, 400, 900, 1400, 4000)
        ),
    ]
    pairs = [(left, right) for left in texts for right in texts] * 2
    pairs_df = create_signature_pairs_df(spark, pairs)
    actual = compare_signatures(
        pairs_df.withColumn("near_new", lit("mine")), "old", ["new"], at_least
    ).collect()
    assert [row.near_new for row in actual] == [
        reference_similarity(*pair, at_least) for pair in pairs
    ]
    assert all(
        (row.old == row.new) == (row.near_new == 1) and row.id == "my id"
        for row in actual
    )
    assert compare_signatures(pairs_df.limit(0), "old", ["new"]).collect() == []


def test_similarity_discounts_boilerplate_but_reflects_gap_content_regardless_of_length(
    spark,
):
    def generate_text_with_gaps(seed: int, gap_length: int) -> str:
        return " ".join(
            f"the spot{i} chain{i} {generate_text(1000 * seed + i, gap_length)}"
            for i in range(40)
        )

    pairs = [
        (
            generate_article(1, 300),
            f"Home | News | Login {generate_article(1, 300)} Contact",
        )
    ]
    pairs += [
        (generate_text_with_gaps(1, gap_length), generate_text_with_gaps(2, gap_length))
        for gap_length in (31, 32)
    ]
    actual = compare_signatures(
        create_signature_pairs_df(spark, pairs), "old", ["new"], 0
    ).collect()
    menu_score, short_gap_score, long_gap_score = (row.near_new for row in actual)
    assert (
        menu_score > 0.95
        and short_gap_score < 0.1
        and long_gap_score == pytest.approx(short_gap_score, rel=0.1)
    )


@pytest.mark.parametrize("words", [10, 200])
def test_single_anchor_does_not_dominate_similarity(spark, words):
    text_a, text_b, text_c, text_d = (generate_text(seed, words) for seed in range(4))
    pairs = [
        (f"{text_a} the stray anchor {text_b}", f"{text_c} the stray anchor {text_d}"),
        (f"{text_a} the stray anchor {text_b}", f"{text_a} the stray anchor {text_c}"),
        (f"{text_a} {text_b}", f"{text_a} the stray anchor {text_c}"),
    ]
    similarity_col = jaccard_similarity(
        spot_signatures(col("one")), spot_signatures(col("other"))
    ).alias("alike")
    actual = (
        spark.createDataFrame(pairs, "one string, other string")
        .select(similarity_col)
        .collect()
    )
    unrelated_score, half_replaced_score, one_sided_anchor_score = (
        row.alike for row in actual
    )
    assert (
        unrelated_score < 0.05
        and 0.2 < half_replaced_score < 0.5
        and 0.2 < one_sided_anchor_score < 0.5
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        generate_article(seed, 90)[rng.randint(0, 300) :][: rng.randint(400, 900)]
        for seed in [1, 2, 3] * 40
    ]
    texts += [
        f"{generate_article(9, 20)} {generate_article(seed, 15)}"
        for seed in range(20, 60)
    ]
    texts += [generate_article(4, 30)] * 150 + EDGE_CASE_TEXTS * 2
    signature_sets = {
        doc_id: reference_spot_signatures(text) for doc_id, text in enumerate(texts)
    }
    cluster_ids = brute_force_components(signature_sets, Fraction(4, 5))
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    result_df = cluster_by_signatures(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    expected = [
        (doc_id, len(reference_spot_signatures(text)), cluster_ids.get(doc_id))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert cluster_by_signatures(create_documents_df(spark, [])).collect() == []
