from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    with_clashing_columns,
)
from threadlens.llm.gru import PADDING, ByteGru
from threadlens.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)

# Synthetic languages. The first two have the same letter frequencies and differ only in letter order.
SYLLABLES = {
    "forth": ["kal", "mit", "rus"],
    "back": ["lak", "tim", "sur"],
    "greek": ["λα", "μο", "ρι"],
}


def generate_language_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [
        (None, "forth"),
        ("", "back"),
        ("123", "digits"),
        (generate_language_text("greek", 0), None),
        rows[0],
    ]
    labelled_docs = with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    return fit_language_model(labelled_docs, max_examples=90)


def test_gradients_match_finite_differences():
    network = ByteGru(classes=3, hidden=4, dtype=np.float64)
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    windows[4:, :2] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(5)][windows != PADDING]
        ).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_gru_ignores_padding_and_is_bidirectional():
    network = ByteGru(classes=2, hidden=4)
    window = np.array([[1], [2], [3]])
    baseline = network.probabilities(window)
    assert np.allclose(
        network.probabilities(np.vstack([window, [[PADDING]] * 3]))[:3],
        baseline,
        atol=1e-6,
    )
    for modified_window in ([[9], [2], [3]], [[1], [2], [9]]):
        assert not np.allclose(
            network.probabilities(np.array(modified_window))[1], baseline[1]
        )


def test_classifies_unseen_texts_by_byte_sequence(spark, model):
    expected = dict(enumerate(list(SYLLABLES) * 20))
    docs = create_documents_df(
        spark,
        [
            (doc_id, generate_language_text(language, 1000 + doc_id, 8).upper())
            for doc_id, language in expected.items()
        ],
    )
    predictions = identify_languages(docs, model).collect()
    assert model.languages == tuple(sorted(SYLLABLES))
    assert {row.doc_id: row.lang_pred for row in predictions} == expected and all(
        0.5 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, model):
    long_text = f"{generate_language_text('greek', 1, 5_000)} {generate_language_text('back', 2, 40_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "42 + 7 = ?! 🙂"),
        (4, long_text),
        *[(5, "λαμο")] * 2,
        (None, generate_language_text("forth", 3)),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "back",
        "greek",
        "greek",
        "forth",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    filtered_docs = filter_identified_languages(docs, model)
    assert filtered_docs.columns == ["doc_id", "text", *CLASHING_COLUMNS] and [
        row.doc_id for row in filtered_docs.collect()
    ] == [4, 5, 5, None]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_tie_resolves_to_first_language():
    network = ByteGru(classes=2, hidden=2)
    network.outputs[:] = 0
    languages, scores = LanguageModel(("aa", "bb"), network).predict(pa.array(["word"]))
    assert (languages.to_pylist(), scores.tolist()) == (["aa"], [0.5])


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(
        create_documents_df(spark, [(1, "word")]), model
    ).collect() == [(1, "und", 0.0)]


def reference_probabilities(network: ByteGru, window: bytes) -> np.ndarray:
    """Compute class probabilities with the standard bidirectional GRU recurrence, one byte at a time."""
    logits = np.tile(network.bias.T.astype(float), (len(window), 1))
    for direction, positions in enumerate(
        (range(len(window)), reversed(range(len(window))))
    ):
        state = np.zeros(network.recurrent.shape[-1])
        for position in positions:
            input_proj = network.inputs[direction, :, window[position]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_score_is_mean_probability_over_all_bytes(spark, model):
    texts = [
        f"{generate_language_text('forth', seed, seed)} {generate_language_text('greek', seed, 9)}".upper()
        for seed in range(1, 30, 4)
    ]
    for text, row in zip(
        texts,
        identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).collect(),
        strict=True,
    ):
        data = text.lower().encode()
        byte_probs = [
            reference_probabilities(model.network, data[start : start + WINDOW_BYTES])
            for start in range(0, len(data), WINDOW_BYTES)
        ]
        mean_probs = np.concatenate(byte_probs).mean(axis=0)
        assert (row.lang_pred, row.score) == (
            model.languages[mean_probs.argmax()],
            pytest.approx(mean_probs.max(), abs=1e-4),
        )


def test_training_covers_all_parts_of_labelled_text(spark):
    parts_by_label = {"one": ["forth", "greek"], "two": ["back"]}
    rows = [
        (" ".join(generate_language_text(part, 0, 400) for part in parts), label)
        for label, parts in parts_by_label.items()
    ]
    fitted_model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    languages, scores = fitted_model.predict(
        pa.array(
            [generate_language_text(part, 9) for part in ("forth", "greek", "back")]
        )
    )
    assert languages.to_pylist() == ["one", "one", "two"] and min(scores) > 0.9


def test_filter_drops_unknown_scripts_and_noise_but_keeps_known_languages(
    spark, data_root
):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rng = random.Random(0)
    fitted_model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    # Synthetic sentences and noise.
    out_of_distribution_texts = [
        "ذهب الولد إلى المدرسة في الصباح الباكر ثم عاد إلى البيت",
        "Вчера мы долго гуляли по городу и говорили о книгах.",
        "今天天气很好，我们一起去公园散步吧。",
        rng.randbytes(200).hex(" "),
        rng.randbytes(200).hex(),
        base64.b64encode(rng.randbytes(200)).decode(),
        "asdf jkl; qwer uiop zxcv bnm, sdfg hjkl " * 5,
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=400)),
    ]
    assert (
        filter_identified_languages(
            create_documents_df(spark, enumerate(out_of_distribution_texts)),
            fitted_model,
        ).collect()
        == []
    )
    holdout_docs = docs.filter("doc_id % 2 = 1").filter(col("text").rlike(r"\p{L}"))
    assert (
        filter_identified_languages(holdout_docs, fitted_model).count()
        >= 0.99 * holdout_docs.count()
    )
