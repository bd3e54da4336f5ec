from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from threadlens.llm.token_counts import TokenCounter, count_merges, count_tokens
from threadlens.llm.word_memo import WordMemo, resolve_tokenizer_path

FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.sampled_from([*" \n\t.'s<|>É", "the", "'ll", "<|endoftext|>", "\u0301"]),
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    counter = TokenCounter(resolve_tokenizer_path(name))

    def assert_counts_match(texts: list[str]) -> None:
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert counter.count(pa.array(texts, pa.string())).tolist() == expected

    assert_counts_match(EDGE_CASE_TEXTS[1:])
    texts_strategy = st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=8
    )
    settings(deadline=None, max_examples=200)(
        given(texts_strategy)(assert_counts_match)
    )()


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert (
        count_merges(list("abc"), {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_cache_eviction_does_not_change_results():
    memo = WordMemo(pa.int32(), max_bytes=200)
    words = generate_text(0, 300).split()
    for _ in range(3):
        assert memo.values(pa.array(words), len).to_pylist() == [
            len(word) for word in words
        ]


def test_counts_every_row_without_truncation(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs_df = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(map(tuple, count_tokens(docs_df, path).collect())) == Counter(
        expected
    )
    assert count_tokens(docs_df.limit(0), path).collect() == []
