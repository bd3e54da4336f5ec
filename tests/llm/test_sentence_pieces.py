from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from threadlens.llm.sentence_pieces import (
    PieceCodec,
    PrefixTable,
    decode_ids,
    encode_texts,
)
from threadlens.llm.word_memo import resolve_tokenizer_path

FRAGMENTS = st.one_of(
    st.text(max_size=5),
    st.sampled_from([*" \n▁.-=e", "     ", "the", "ing", "<s>", "----"]),
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path) -> PieceCodec:
    return PieceCodec(path)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENTS, max_size=14).map("".join), min_size=1, max_size=8))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_encode_matches_sentencepiece_on_vocabulary_pieces_and_repeated_spaces(
    path, library
):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(259, len(library)), k=6)) for _ in range(4000)
    ]
    texts += [
        f"a{' ' * count}{suffix}" for count in range(70) for suffix in ("", "the", "1")
    ]
    assert PieceCodec(path).encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(120, 275), st.integers(0, 31_999)),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [library.decode(ids)]


def test_prefix_table_matches_greedy_bpe_for_random_scores():
    rng = random.Random(1)
    for _ in range(200):
        pieces = ["".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(14)]
        scores = {piece: float(rng.randint(0, 3)) for piece in pieces}
        symbols = rng.choices("ab", k=30)
        word = "".join(symbols)
        while merge_candidates := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            i = min(merge_candidates)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        assert PrefixTable(scores).split(word) == symbols


def test_encodes_and_decodes_all_rows_without_truncation(spark, path, library):
    docs = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    encoded_df = encode_texts(docs, path, with_decoded=True)
    expected = [
        (doc_id, tuple(ids := library.encode(text or "")), library.decode(ids))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
    ) == Counter(expected)
    assert Counter(map(tuple, decode_ids(encoded_df, path).collect())) == Counter(
        row[::2] for row in expected
    )
    assert encode_texts(docs.limit(0), path).collect() == []


def test_decode_ignores_null_ids(spark, path):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 1, 272, 2])], "doc_id long, ids array<int>"
    )
    assert dict(decode_ids(encoded_df, path).collect()) == {1: "", 2: "the"}
