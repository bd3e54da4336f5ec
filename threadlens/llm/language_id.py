"""Language identification using a recurrent network that classifies each byte of a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_distinct,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from threadlens.llm.familiarity import Familiarity
from threadlens.llm.gru import PADDING, ByteGru
from threadlens.llm.tasks import (
    Columns,
    byte_view,
    select_ids_and_texts,
    map_slices,
    lengths_to_offsets,
    broadcast_with_code,
    iter_slices,
    text_or_empty,
)
from threadlens.llm.words import splitmix64_mix
from threadlens.scratch import materialize

UNDETERMINED = "und"

# Sequence length for both training and prediction. The hidden state is reset for each window.
WINDOW_BYTES = 64

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 1024
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru | None
    familiarity: Familiarity | None = None

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the language with the highest mean per-byte probability for each text, along with that mean."""
        if self.network is None:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        data, offsets = byte_view(pc.utf8_lower(texts))
        text_indices, starts = _window_starts(offsets)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(
                _extract_windows(data, starts[batch], offsets[text_indices[batch] + 1])
            )
            np.add.at(prob_sums, text_indices[batch], byte_probs.sum(axis=0).T)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        scores = np.divide(
            prob_sums.max(axis=1),
            prob_sums.sum(axis=1),
            out=np.zeros(len(texts)),
            where=has_letter,
        )
        return (
            pc.if_else(
                has_letter,
                pa.array(self.languages).take(prob_sums.argmax(axis=1)),
                UNDETERMINED,
            ),
            scores,
        )

    def recognizes(self, texts: pa.Array, min_score: float) -> np.ndarray:
        """Return a mask of texts that score at least `min_score` and pass the predicted language's familiarity check."""
        languages, scores = self.predict(texts)
        labels = (
            pc.index_in(languages, pa.array(self.languages)).fill_null(0).to_numpy()
        )
        return (
            (scores > 0)
            & (scores >= min_score)
            & self.familiarity.accepts(*byte_view(pc.utf8_lower(texts)), labels)
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 40_000,
    max_windows: int = 32_768,
    hidden_size: int = 8,
    epochs: int = 1,
) -> LanguageModel:
    """Train a model on a bounded sample of the `text` and `lang` columns, balanced across languages.

    Up to roughly `max_examples` rows are sampled by hash, and their full texts are split into windows as in
    prediction. If there are more than `max_windows` windows, they are sampled uniformly, regardless of their position
    in the text. Each of the `epochs` is a full pass over the sampled windows. `hidden_size` is the hidden state size
    per direction. Increase all of these parameters when training on more than a few languages.

    Rows with a null language or no letters are skipped, and a model with no training examples always predicts `und`.
    Duplicate texts count once. More than 1,000 languages suggests the wrong column was used and raises `ValueError`.
    """
    valid_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty("text")
    ).withColumn("lot", xxhash64("text"))
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    hashes_df = materialize(
        valid_df.select(
            "lang", "lot", ceil(octet_length("text") / WINDOW_BYTES).alias("windows")
        ),
        "lots",
    )
    text_counts = dict(
        hashes_df.groupBy("lang").agg(count_distinct("lot")).take(_MAX_LANGUAGES + 1)
    )
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {_MAX_LANGUAGES} different values")
    if not text_counts:
        return LanguageModel((), None)
    languages = tuple(sorted(text_counts))

    is_sampled = pmod("lot", lit(1 << 52)) / (1 << 52) < _sampling_fraction(
        text_counts, max_examples
    )
    window_counts = dict(
        hashes_df.filter(is_sampled).distinct().groupBy("lang").sum("windows").collect()
    )
    window_fraction = _sampling_fraction(
        text_counts | window_counts, max_windows
    ).alias("chance")
    sampled_df = valid_df.filter(is_sampled).select(
        "lang", "lot", window_fraction, "text"
    )
    windows_df = map_slices(
        sampled_df, _sample_windows, "lot long, lang string, window binary"
    )
    examples = windows_df.distinct().orderBy("lot", "lang").limit(max_windows).toArrow()
    if not examples.num_rows:
        return LanguageModel((), None)

    data, offsets = byte_view(examples["window"].combine_chunks())
    labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
    network = ByteGru(len(languages), hidden_size)
    network.train(_extract_windows(data, offsets[:-1], offsets[1:]), labels, epochs)
    return LanguageModel(
        languages, network, Familiarity(data, offsets, labels, len(languages))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` between 0 and 1 for each row, predicted from the text alone.

    Text that is null, empty or has no letters is labelled `und` with score 0. Texts are processed in windows without
    truncation, and ties go to the language that sorts first. Rows are scored independently, so null or duplicate
    ids pass through and empty input produces empty output. No shuffle is required.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def predict_batch(rows: pa.RecordBatch) -> Columns:
        return rows["doc_id"], *broadcast_model.value.predict(rows["text"])

    return map_slices(
        select_ids_and_texts(docs),
        predict_batch,
        "doc_id long, lang_pred string, score double",
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose text scores at least `min_score` for one of the model's languages, preserving all columns.

    Unknown scripts and noise are dropped regardless of the network's confidence, as is text that is null, empty or has
    no letters. Long texts are scored in full, and duplicate rows get the same result. A model with no languages
    keeps every text that contains a letter, since it has no basis for rejecting one.
    """
    if not model.languages:
        return docs.filter(text_or_empty("text").rlike(_LETTER))
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        batches = iter_slices([pa.record_batch({"text": texts})])
        masks = (
            broadcast_model.value.recognizes(rows["text"], min_score)
            for rows in batches
        )
        return pa.array(np.concatenate([np.zeros(0, bool), *masks]))

    return docs.filter(is_identified(text_or_empty("text")))


def _sampling_fraction(counts_by_lang: dict[str, int], sample_size: int) -> Column:
    """Return the sampling fraction per `lang` that targets a balanced sample of `sample_size` items in total."""
    fractions = {
        lang: sample_size / len(counts_by_lang) / count
        for lang, count in counts_by_lang.items()
    }
    return create_map(*(lit(entry) for pair in fractions.items() for entry in pair))[
        col("lang")
    ]


def _sample_windows(rows: pa.RecordBatch) -> Columns:
    """Sample each text's windows using a per-window hash, with the probability in the row's `chance` column."""
    data, offsets = byte_view(pc.utf8_lower(rows["text"]))
    text_indices, starts = _window_starts(offsets)
    hashes = splitmix64_mix(
        rows["lot"].to_numpy().view(np.uint64)[text_indices]
        + (starts - offsets[text_indices]).astype(np.uint64)
    )
    sampled_indices = np.flatnonzero(
        hashes / 2.0**64 < rows["chance"].to_numpy()[text_indices]
    )
    ends = np.minimum(starts + WINDOW_BYTES, offsets[text_indices + 1])
    windows = [data[starts[i] : ends[i]].tobytes() for i in sampled_indices]
    return (
        splitmix64_mix(hashes[sampled_indices]).view(np.int64),
        rows["lang"].take(text_indices[sampled_indices]),
        windows,
    )


def _window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into consecutive windows and return each window's text index and start offset in the byte buffer."""
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return text_indices, offsets[text_indices] + WINDOW_BYTES * (
        np.arange(len(text_indices)) - lengths_to_offsets(counts)[text_indices]
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract `WINDOW_BYTES` bytes from each start offset, padding positions at or beyond the matching end offset."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
