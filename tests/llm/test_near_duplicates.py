from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from threadlens.llm import prefix_filter
from threadlens.llm.components import connected_components
from threadlens.llm.linking import filter_shared_buckets, find_similarity_components
from threadlens.llm.minmax_hash import Banding, find_near_duplicates, shingle_sets
from threadlens.llm.prefix_filter import candidate_pairs, build_prefixes


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_hashing_preserves_set_and_intersection_sizes(width):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        "a  B\n",
        "a b a b a b a",
        "b a",
        "É",
        "é",
        "x" * 200 + "a",
        "x" * 200 + "b",
    ]
    items, offsets = shingle_sets(pa.array(texts), width)
    hashed = [set(items[start:end]) for start, end in pairwise(offsets)]
    reference = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in reference]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    rng, banding = np.random.default_rng(0), Banding()
    universe = rng.integers(0, 1 << 63, (3000, 4), np.uint64)
    items = np.hstack([universe[:, :3], universe[:, 1:]]).ravel()
    signatures = banding.signatures(items, np.arange(0, len(items), 3))
    estimates = (signatures[..., 0::2] == signatures[..., 1::2]).mean(axis=(0, 1))
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.25 / signatures[..., 0].size


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, width):
    rng, texts = random.Random(width), []
    for group in range(6):
        words = generate_text(group, 120).split()
        for variant in range(40):
            # Even groups accumulate edits; odd groups derive each variant from the original text.
            words = words if group % 2 == 0 else generate_text(group, 120).split()
            for _ in range(rng.randint(0, 18 // width)):
                words[rng.randrange(120)] = f"edit{variant}"
            texts.append(" ".join(words))
    texts += [
        f"{generate_text(99, 60)} {generate_text(seed, 12)}" for seed in range(100, 160)
    ] + [generate_text(98, 30)] * 200
    rng.shuffle(texts)
    sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    expected = brute_force_components(sets, Fraction(4, 5))
    actual = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), width
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, len(sets[doc_id]), expected[doc_id], doc_id == expected[doc_id])
        for doc_id in sets
    ]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = generate_text(5, 40_000)
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One"),
        (6, "one"),
        (6, "one"),
        (None, "one"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} more"),
        (9, long_text[:100_000] + generate_text(6, 30_000)),
    ]
    rows += [
        (10, ten_words),
        (11, ten_words.replace("j", "z")),
        (12, ten_words.replace("a", "y") + " x"),
        (-1, "lone"),
        (-1, "lone"),
    ]
    actual = find_near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows)), shingle_words=2
    ).collect()
    duplicate_of = {6: 5, 8: 7, 11: 10}
    expected = [
        (
            doc_id,
            len(shingles(text, 2)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_handles_empty_input_and_rejects_threshold_too_low_for_banding(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="more bands"):
        find_near_duplicates(create_documents_df(spark, []), threshold=0.5)


def test_finds_similar_pairs_when_first_bucket_member_has_no_match(spark):
    shared_items = list(range(20))
    sets = {
        key: shared_items + list(range(100 * key + 100, 100 * key + 110))
        for key in range(300)
    }
    sets |= {400: sets[7] + [-1], 401: sets[250][1:], 402: sets[250][:-1]}
    sets_df = spark.createDataFrame(list(sets.items()), "id long, items array<long>")
    components = find_similarity_components(
        filter_shared_buckets(sets_df.selectExpr("1L AS bucket", "id")), sets_df, 0.8
    )
    assert dict(components.collect()) == {400: 7, 401: 250, 402: 250}


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (2000, 2000),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "id long, other long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def collect_candidate_pairs(
    spark, sets: list[list[int]], component_expr: str = "id"
) -> set[frozenset[int]]:
    sets_df = spark.createDataFrame(pa.table({"id": range(len(sets)), "items": sets}))
    pairs = candidate_pairs(
        build_prefixes(sets_df, 0.8).selectExpr("*", f"{component_expr} AS component"),
        0.8,
    ).collect()
    assert len(pairs) == len(set(map(frozenset, pairs)))
    return set(map(frozenset, pairs))


def test_filters_retain_all_similar_pairs_across_components(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_TILE", 16)
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(200)]
    sets += [
        set(rng.sample(range(100, 3100), rng.randint(2550, 2750))) | {-key}
        for key in range(1, 20)
    ]
    cross_component_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if min(a % 9, 4) != min(b % 9, 4)
    ]
    similar_pairs = [
        (a, b)
        for a, b in cross_component_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    candidates = collect_candidate_pairs(
        spark, list(map(sorted, sets)), "least(id % 9, 4)"
    )
    assert (
        set(map(frozenset, similar_pairs))
        <= candidates
        <= set(map(frozenset, cross_component_pairs))
    )


def test_filters_prune_pairs_that_only_share_a_template(spark):
    rng = random.Random(0)
    template = generate_text(0, 300).split()

    def fill_template() -> list[str]:
        return [
            f"slot{i}-{rng.randrange(30)}" if i % 12 == 5 else word
            for i, word in enumerate(template)
        ]

    pages = [fill_template() for _ in range(2000)]
    pages.append(pages[7][:150] + pages[1500][150:])
    items, offsets = shingle_sets(pa.array(map(" ".join, pages)), 2)
    candidates = collect_candidate_pairs(
        spark, [items[start:end].view(np.int64) for start, end in pairwise(offsets)]
    )
    assert {frozenset((7, 2000)), frozenset((1500, 2000))} <= candidates and len(
        candidates
    ) < len(pages) / 4
