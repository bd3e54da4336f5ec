"""Check the corpus queries against independently computed results on a sample corpus."""

from __future__ import annotations

import html
import re
import zlib
from fractions import Fraction
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import brute_force_components
from tests.llm.test_near_duplicates import shingles
from tests.llm.test_suffix_tree import ReferenceSuffixTree
from threadlens.llm import queries


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def test_near_duplicates_match_brute_force(spark, folder, docs):
    expected = brute_force_components(
        {doc_id: shingles(doc["text"], 2) for doc_id, doc in docs.items()},
        Fraction(4, 5),
    )
    assert (
        dict(
            queries.near_duplicate_documents(spark, folder)
            .select("doc_id", "component_id")
            .collect()
        )
        == expected
    )


def test_scoring_fits_on_training_split_and_beats_baseline_on_holdout(
    spark, folder, docs
):
    baseline = ReferenceSuffixTree(
        [
            doc["text"]
            for doc_id, doc in docs.items()
            if zlib.crc32(b"%d" % doc_id) % 5 != 1
        ],
        depth=0,
    )
    original_conf = spark.conf.getAll
    scores_df = queries.document_scores(spark, folder)
    actual = scores_df.collect()
    assert scores_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert len(actual) == len(docs) and {row.train_tokens for row in actual} == {
        baseline.followers[()].total()
    }
    for row in actual[:3]:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            baseline.scores(docs[row.doc_id]["text"])[:3]
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_language_identification_is_accurate_on_holdout(spark, folder, docs):
    held_out = queries.document_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert fmean(row.lang_pred == docs[row.doc_id]["lang"] for row in held_out) > 0.95


def test_page_texts_match_article_elements(spark, folder):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in pq.read_table(f"{folder}/pages.parquet").to_pylist()
    }
    assert (
        dict(queries.page_texts(spark, folder).select("page_id", "text").collect())
        == expected
    )


def test_packing_uses_minimum_sequences_for_token_count(spark, folder):
    total_tokens = sum(
        row.n_tokens + 1
        for row in queries.document_token_counts(spark, folder).collect()
    )
    pieces = queries.packed_documents(spark, folder).collect()
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) == -(-total_tokens // 4096)


def test_sentence_piece_encoding_round_trips(spark, folder):
    expected_df = queries.read_table(spark, folder, "documents").selectExpr(
        "doc_id", "sha2(text, 256)"
    )
    decoded_df = queries.piece_round_trips(spark, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert dict(decoded_df.collect()) == dict(expected_df.collect())


def test_similar_embeddings_recall_exact_nearest_neighbours(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 9 * np.eye(len(ids))
    expected = {
        (ids[i], neighbour_id)
        for i in np.flatnonzero(ids % 50 == 0)
        for neighbour_id in ids[np.argsort(-cosines[i])[:5]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.similar_embeddings(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
