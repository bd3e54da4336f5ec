"""Test collocations against brute-force n-gram counts. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns, words_of
from threadlens.llm import collocations, queries
from threadlens.llm.collocations import count_phrases, find_collocations
from threadlens.llm.key_blocks import KeyCounts, pack_ascending, unpack_ascending
from threadlens.llm.misra_gries import MisraGriesSummary
from threadlens.llm.words import _GOLDEN_RATIO, splitmix64_mix, span_hashes


def corpus(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def reference_phrase_counts(rows, max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(
    rows, min_count: int, max_words: int, nested_percent: int, top_k: int
) -> list[tuple]:
    counts = reference_phrase_counts(rows, max_words)
    scored = []
    candidates = [
        (lang, words)
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    ]
    nested = {
        (lang, words[start:end])
        for lang, words in candidates
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * counts[lang, words] >= nested_percent * counts[lang, words[start:end]]
    }
    for lang, words in set(candidates) - nested:
        count, total = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * count * total // (pair[0] * pair[1])
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return sorted(ranked)


def generate_phrase_text(seed: int, num_parts: int) -> str:
    rng = random.Random(seed)
    common = [
        "New York",
        "new\tyork  Times",
        "as a matter of fact too",
        "the",
        "of",
        "É",
        "é",
        "ha ha ha",
        ".",
        "\v",
    ]
    return " ".join(
        rng.choice(common + [f"w{rng.randrange(400)}"] * 6) for _ in range(num_parts)
    )


ROWS = [
    *(
        (["en", "de", None, "und", ""][seed % 5], generate_phrase_text(seed, 80))
        for seed in range(100)
    ),
    *(("odd", text) for text in EDGE_CASE_TEXTS * 9),
    ("en", generate_phrase_text(999, 20_000)),
    *[("split", "ends here"), ("split", "and,never;joins")] * 20,
]


@given(
    st.lists(st.lists(st.integers(0, 30), min_size=1), min_size=1),
    st.integers(1, 8),
    st.randoms(),
)
def test_summaries_retain_frequent_keys_in_any_merge_order(streams, capacity, rng):
    summaries = [
        MisraGriesSummary.merged(
            [MisraGriesSummary(KeyCounts.of(np.array(stream, np.uint64)))], capacity
        )
        for stream in streams
    ]
    while len(summaries) > 1:
        rng.shuffle(summaries)
        summaries.append(
            MisraGriesSummary.merged([summaries.pop(), summaries.pop()], capacity)
        )
    (summary,), exact_counts = summaries, Counter(
        key for stream in streams for key in stream
    )
    counters = dict(zip(*summary.counters[:2]))
    threshold = exact_counts.total() // capacity + 1
    assert len(counters) <= capacity and summary.error < threshold
    assert all(
        0 <= count - counters.get(key, 0) <= summary.error
        for key, count in exact_counts.items()
    )
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        summary.survivors(threshold)
    )


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_key_packing_round_trips(keys):
    assert unpack_ascending(
        pack_ascending(np.array(sorted(keys), np.uint64)), len(keys)
    ).tolist() == sorted(keys)


@pytest.mark.parametrize(
    "settings", [(9, 5, 100, 2000), (40, 3, 60, 7), (1, 2, 100, 50)]
)
def test_collocations_match_brute_force(spark, settings):
    actual = find_collocations(corpus(spark, ROWS), *settings).collect()
    assert sorted(map(tuple, actual)) == reference_collocations(ROWS, *settings)


def test_counts_phrase_at_threshold_exactly_across_noisy_partitions(spark):
    noise = (" ".join(f"u{row}x{i}" for i in range(300)) for row in range(100))
    rows = [
        ("en", f"{rare_words} just enough times. {'one short' * (row > 0)}")
        for row, rare_words in enumerate(noise)
    ]
    expected = {
        " ".join(words): count
        for (_, words), count in reference_phrase_counts(rows, 5).items()
        if count >= 100
    }
    actual = (
        count_phrases(corpus(spark, rows).repartition(25))
        .select("phrase", "count")
        .collect()
    )
    assert (
        dict(actual) == expected
        and expected["just enough times"] == 100
        and "one short" not in expected
    )


def find_hash_collision() -> tuple[str, str]:
    """Return two colliding 16-byte words whose suffixes cancel the hash state difference between their prefixes."""
    alphabet = np.array(
        [
            byte
            for byte in range(33, 127)
            if chr(byte) not in ".,;:!?" and not chr(byte).isupper()
        ]
    )
    pairs_by_xor = {a ^ b: (a, b) for a in alphabet for b in alphabet}
    prefixes = np.random.default_rng(0).choice(alphabet, (20_000, 8)).astype(np.uint8)
    states = splitmix64_mix(
        np.full(len(prefixes), 16, np.uint64) * _GOLDEN_RATIO
        ^ prefixes.view("<u8")[:, 0]
    )
    differences = (states ^ states[0]).view(np.uint8).reshape(-1, 8)
    match_index = np.flatnonzero(np.isin(differences, list(pairs_by_xor)).all(axis=1))[
        1
    ]
    suffixes = zip(
        *(pairs_by_xor[difference] for difference in differences[match_index])
    )
    return tuple(
        bytes([*prefix, *suffix]).decode()
        for prefix, suffix in zip(prefixes[[0, match_index]], suffixes)
    )


def test_counts_phrases_with_colliding_hashes_separately(spark):
    word_a, word_b = find_hash_collision()
    hashes = span_hashes(
        np.frombuffer((word_a + word_b).encode(), np.uint8),
        np.array([0, 16]),
        np.array([16, 32]),
    )
    assert word_a != word_b and hashes[0] == hashes[1]
    rows = [
        (
            "en",
            f"the {word_a} end. " * 7
            + f"the {word_b} end. " * 5
            + f"a {word_a}. a {word_b}. " * 3,
        )
    ]
    expected = {
        " ".join(words): count
        for (_, words), count in reference_phrase_counts(rows, 5).items()
        if count >= 5
    }
    assert (
        dict(
            count_phrases(corpus(spark, rows), min_count=5)
            .select("phrase", "count")
            .collect()
        )
        == expected
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 10**14 + 3
    total = 9 * 10**16 + 1
    counts = [("en", "one", left), ("en", "two", right), ("en", "", total)]
    counts = spark.createDataFrame(counts, "lang string, phrase string, count long")
    phrases = spark.createDataFrame(
        [("en", "one two", count)], "lang string, phrase string, a long"
    )
    assert collocations._find_weakest_splits(
        phrases, counts
    ).first().score == 1000 * count * total // (left * right)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert find_collocations(corpus(spark, rows), min_count=1).collect() == []


def test_top_collocations_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(queries.TOP_COLLOCATIONS_SQL).fetchall()
    actual = queries.top_collocations(spark, f"{data_root}/sf0.01").collect()
    assert expected and sorted(map(tuple, actual)) == sorted(expected)
