"""Check spelling variants against brute-force pairwise comparison. All words are synthetic or deliberately misspelt."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)
from threadlens.llm import spelling_variants
from threadlens.llm.frequency_trie import FrequencyTrie
from threadlens.llm.spelling_variants import find_words, group_variants


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def extract_alphabetic_tokens(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", " ".join(words_of(text)))


def reference_variant_groups(occurrences: list[str], min_length: int = 7) -> set[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= 2
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return {
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    }


def create_occurrences_df(spark, words):
    return with_clashing_columns(
        spark.createDataFrame([(word,) for word in words], "word string")
    )


@given(
    st.sets(st.tuples(st.integers(0, 1), st.text("abcé🙂", max_size=5)), min_size=1),
    st.integers(1, 6),
)
def test_trie_finds_each_single_edit_pair_once(entries, letter_groups):
    roots, strings = map(list, zip(*entries))
    trie = FrequencyTrie(strings, np.array(roots), letter_groups)
    actual = [
        tuple(sorted(pair))
        for left_ids, right_ids, _ in trie.near_pairs()
        for pair in zip(left_ids, right_ids)
    ]
    pairs = combinations(range(len(strings)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if roots[a] == roots[b] and is_one_edit_apart(strings[a], strings[b])
    ]


def test_trie_prunes_most_candidate_pairs():
    words = sorted(set(generate_text(0, 8000).split()))
    candidate_count = sum(
        len(left_ids)
        for left_ids, _ in FrequencyTrie(words, np.zeros(len(words), int)).candidates()
    )
    assert candidate_count < 0.01 * len(words) ** 2 / 2


@pytest.mark.parametrize("trie_words", [1, 30, 20_000])
def test_groups_match_brute_force_regardless_of_trie_partitioning(spark, trie_words):
    rng = random.Random(0)
    similar_words = [
        "".join(rng.choices("abÉ", k=rng.randint(2, 7))) for _ in range(700)
    ]
    words = [
        word
        for word in similar_words
        for _ in range(rng.choice([1, 2, 2, 2, 3, 20, 30]))
    ]
    actual = group_variants(
        create_occurrences_df(spark, [*words, None, None, ""]), 3, trie_words=trie_words
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_variant_groups(words, 3))


def test_preferred_forms_require_tenfold_frequency_and_resolve_to_root(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperet": 2,
        "desperate": 1,
    }
    counts |= {"colours": 19, "colourz": 2, "bathing": 20, "batting": 20, "batxing": 2}
    actual = group_variants(
        create_occurrences_df(spark, Counter(counts).elements())
    ).collect()
    assert {
        row.word: (row.form, row.root)
        for row in actual
        if row.form or row.root != row.word
    } == {
        "seperate": ("separate", "separate"),
        "seperat": ("seperate", "separate"),
        "seperet": ("seperat", "separate"),
        "batxing": ("bathing", "bathing"),
    }


def test_words_with_common_prefix_are_partitioned_across_tries(spark):
    words = [
        ("internationalis" + "".join(suffix), 2)
        for suffix in product("abcdef", repeat=4)
    ]
    entries_df = spelling_variants._assign_tries(
        spark.createDataFrame(words, "word string, n long"), 7, trie_words=100
    )
    assert max(size for _, size in entries_df.groupBy("trie").count().collect()) <= 100


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 3000
    rows = [
        *make_edge_case_rows()[:-4],
        (1, f"{long_word} {long_word[1:]} ÉCOLIÈRE écolière-ÉcoliÈre"),
        (None, "A" * 9),
    ] * 2
    rows += [(2, "Wordings, wordinga " * 30_000 + "wordingz wordingz")]
    actual = group_variants(
        find_words(with_clashing_columns(create_documents_df(spark, rows)))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_variant_groups(
            [token for _, text in rows for token in extract_alphabetic_tokens(text)]
        )
    )
    assert group_variants(find_words(create_documents_df(spark, []))).collect() == []
