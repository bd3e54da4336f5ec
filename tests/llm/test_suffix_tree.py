from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    words_of,
)
from threadlens.llm import key_tables
from threadlens.llm.suffix_tree import fit_suffix_tree, score_texts

END = None


class ReferenceSuffixTree:
    """Dictionary-based reference model that predicts from the longest retained suffix."""

    def __init__(
        self,
        texts: list[str | None],
        depth: int = 3,
        min_count: int = 8,
        min_divergence: float = 1.0,
    ):
        self.depth = depth
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        frequent = [
            state
            for state, counts in self.followers.items()
            if state and counts.total() >= min_count
        ]
        diverging = [
            state for state in frequent if self.divergence(state) >= min_divergence
        ]
        self.states = {
            state[start:] for state in diverging for start in range(len(state))
        } | {()}

    def steps(self, text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = (END, *words_of(text), END)
        return [
            (tokens[max(0, i - self.depth) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, state: tuple, token: str | None, discount: int = 1) -> float:
        counts = self.followers[state]
        if not state:
            return (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        return (
            max(counts[token] - discount, 0)
            + len(counts) * self.probability(state[1:], token)
        ) / counts.total()

    def divergence(self, state: tuple) -> float:
        return sum(
            count
            * math.log10(
                self.probability(state, token, discount=2)
                / self.probability(state[1:], token)
            )
            for token, count in self.followers[state].items()
        )

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        steps = self.steps(text)
        longest_suffixes = [
            next(
                history[i:] for i in range(self.depth + 1) if history[i:] in self.states
            )
            for history, _ in steps
        ]
        return (
            len(steps),
            sum(token in self.followers[()] for _, token in steps),
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(longest_suffixes, steps)
            ),
        )


def generate_contextual_text(seed: int, num_phrases: int = 12) -> str:
    """Generate synthetic text in which the word after "of the" depends on the word before it."""
    rng = random.Random(seed)
    choices = [
        "King of the hill",
        "end of the road",
        "top of the list",
        *(f"noise{i}" for i in range(3)),
    ]
    return " ".join(
        rng.choice(choices + [f"rare{rng.randrange(60)}"]) for _ in range(num_phrases)
    )


TRAINING_TEXTS = [generate_contextual_text(seed) for seed in range(150)] + [
    None,
    "",
    generate_contextual_text(0),
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(
        with_clashing_columns(create_documents_df(spark, enumerate(TRAINING_TEXTS)))
    )


@pytest.mark.parametrize("broadcast_keys", [0, 40, 1_000_000])
def test_scores_match_reference_for_any_broadcast_size(spark, tree, broadcast_keys):
    rows = (
        make_edge_case_rows()
        + [(100 + seed, generate_contextual_text(140 + seed)) for seed in range(20)]
        + [(200, generate_contextual_text(999, 3000))]
    )
    actual = score_texts(
        with_clashing_columns(create_documents_df(spark, rows)), tree, broadcast_keys
    ).collect()
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = dict(rows)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert tree.tokens == reference.followers[()].total()
    for doc_id, *scores in actual:
        assert scores == pytest.approx(reference.scores(texts[doc_id]), rel=1e-9)


def test_retains_long_contexts_only_when_predictive(tree):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert ("king", "of", "the") in reference.states and (
        "noise0",
        "noise1",
    ) not in reference.states
    assert Counter(row.depth for row in tree.states.collect()) == Counter(
        map(len, reference.states - {()})
    )
    vocabulary = [*reference.followers[()], "unknown"]
    for state in reference.states:
        assert sum(
            reference.probability(state, token) for token in vocabulary
        ) == pytest.approx(1)


def test_retains_rare_context_in_large_corpus(spark):
    rare_text = "once in a blue moon"
    texts = [rare_text] * 8 + ["filler " * 1000] * 900
    (actual,) = score_texts(
        create_documents_df(spark, [(1, rare_text)]),
        fit_suffix_tree(create_documents_df(spark, enumerate(texts))),
    ).collect()
    assert actual[1:] == pytest.approx(
        ReferenceSuffixTree(texts).scores(rare_text), rel=1e-9
    )


def test_saturated_filters_do_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr(key_tables, "_FILTER_WORDS", 1)
    saturated_tree = fit_suffix_tree(
        create_documents_df(spark, enumerate(TRAINING_TEXTS))
    )
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = [generate_contextual_text(seed) for seed in range(140, 160)] + [
        "",
        "never seen of the road",
    ]
    actual = (
        score_texts(
            create_documents_df(spark, enumerate(texts)),
            saturated_tree,
            broadcast_keys=10,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(reference.scores(text), rel=1e-9) for text in texts
    ]


def test_unseen_text_scores_above_baseline_and_shuffled_text(spark, tree):
    words = generate_contextual_text(5000, 100).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = (
        score_texts(create_documents_df(spark, rows), tree).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < original.score


def test_empty_tables(spark, tree):
    untrained = fit_suffix_tree(create_documents_df(spark, []))
    assert score_texts(
        create_documents_df(spark, [(1, "two words")]), untrained
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert score_texts(create_documents_df(spark, []), tree).collect() == []


def test_scores_are_independent_of_lookup_partitioning(spark, tree, monkeypatch):
    monkeypatch.setattr(key_tables, "_MOST_WEIGHTS", 30)
    monkeypatch.setattr(key_tables, "_TEXT_BYTES_PER_CELL", 100)
    texts = [generate_contextual_text(seed) for seed in range(130, 170)]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    actual = (
        score_texts(
            create_documents_df(spark, enumerate(texts)), tree, broadcast_keys=5
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(reference.scores(text), rel=1e-9) for text in texts
    ]
