from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import CLASHING_COLUMNS, generate_text, with_clashing_columns
from threadlens.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER
from threadlens.llm.word_memo import resolve_tokenizer_path
from threadlens.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_documents_and_preserves_columns(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 9000)
    retained = {
        1: f"{generate_text(3, 100)} {passage}",
        5: long_text,
        7: generate_text(5, 8),
        9: generate_text(7, 200),
        None: generate_text(6, 8),
    }
    texts = retained | {
        2: f"{retained[1]} more",
        3: None,
        4: "12 345",
        6: f"{passage} {generate_text(4, 90)}",
        8: passage,
        10: "",
    }
    texts[11] = "Это выдуманное предложение на незнакомом языке."
    rows = [
        (doc_id, text, None if doc_id in (5, 11) else "xx", None, None)
        for doc_id, text in [*texts.items(), (7, retained[7])]
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), "stage")
        results.append(docs.collect())
    language_filtered, doc_deduped, passage_deduped, packed = results

    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*retained, 2, 6, 7, 8]
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter([*retained, 6, 8])
    assert {row.doc_id: row.text for row in passage_deduped} == retained | {
        6: generate_text(4, 90)
    }
    assert all(row.n_chars == len(row.text) for row in passage_deduped)
    for row in (*language_filtered, *doc_deduped, *passage_deduped):
        assert list(row.asDict()) == columns and all(
            row[name] == f"my {name}" for name in CLASHING_COLUMNS
        )
    assert {row.doc_id for row in packed} == {*retained, 6} and max(
        row.offset + row.length for row in packed
    ) == 4096


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    texts = [generate_text(1, 20), None, "12 345", "日本語", ""]
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 3]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_output_sequences_match_tokenized_output_documents(spark, data_root, tmp_path):
    pieces = (
        corpus_pipeline.run(spark, str(data_root / "sf0.001"), str(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    )
    sequence_rows = pq.read_table(tmp_path / "sequences.parquet").to_pylist()
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequence_rows
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    restored = {}
    for piece in pieces:
        restored.setdefault(piece.doc_id, []).extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
    output_docs = pq.read_table(tmp_path / "documents.parquet").to_pylist()
    encoded = {
        doc["doc_id"]: tokenizer.encode(doc["text"], add_special_tokens=False).ids
        for doc in output_docs
    }
    assert (
        restored == {doc_id: [*ids, END_OF_DOCUMENT] for doc_id, ids in encoded.items()}
        and len(output_docs) > 100
    )
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))
    assert max(map(len, sequences.values())) <= 4096
