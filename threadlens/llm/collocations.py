"""Collocation extraction: find phrases whose parts co-occur far more often than expected by chance.

Nearly all n-grams in a corpus are rare. Misra-Gries summaries of their hashes identify the few that may be frequent,
and a second pass counts only those candidates, exactly and by text. Hash collisions can only add extra candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from threadlens.llm.key_tables import KeyBloomFilter
from threadlens.llm.misra_gries import find_frequent_keys
from threadlens.llm.tasks import (
    SLICE_SIZE,
    Columns,
    map_slices,
    lengths_to_offsets,
    broadcast_with_code,
    text_or_empty,
)
from threadlens.llm.words import (
    splitmix64_mix,
    padded_byte_view,
    span_hashes,
    word_spans,
)
from threadlens.operators.joins import join_lookup
from threadlens.operators.ranking import top_k
from threadlens.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Lookup table of delimiter bytes that a phrase cannot span: punctuation and line breaks.
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_SPACE, _TAB = b" \t"


def find_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    top_n: int = 2000,
) -> DataFrame:
    """Return the `top_n` phrases per `lang` that have 2 to `max_words` words and at least `min_count` occurrences.

    Output columns are `lang`, `rank`, `phrase`, its count `a`, the counts `l` and `r` of its left and right parts, the
    language's word count `n` and `score`, computed exactly as floor(1000 a n / (l r)). Each phrase is split where the
    score is lowest, taking the earliest split on ties. A phrase is dropped if it is nested in a longer one with at
    least `nested_percent` percent of its count. Ranking is by descending score, descending count, then phrase bytes.

    See `count_phrases` for the definition of a phrase and the handling of null, long and duplicate rows.
    Empty input returns no rows.
    """
    counts = materialize(count_phrases(docs, min_count, max_words), "phrase-counts")
    candidates = counts.withColumns(
        {"words": split("phrase", " "), "a": col("count")}
    ).filter(size("words") > 1)
    scored = _find_weakest_splits(
        materialize(_drop_nested_phrases(candidates, nested_percent), "phrases"), counts
    )
    ranked = top_k(scored, ["lang"], [desc("score"), desc("a"), "phrase"], top_n)
    return ranked.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Return the exact `count` per `lang` of each `phrase` of up to `max_words` words seen at least `min_count` times.

    Texts are lowercased (ASCII only) and split into segments at `.,;:!?` and line breaks. A phrase is a space-joined
    n-gram within a segment; overlapping occurrences all count. The empty phrase holds the language's total word count.

    Null text is treated as empty and a null language as `und`. Rows are not deduplicated.
    Texts are never truncated, and no other columns are read.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "phrases need a count of at least 1 and room for at least 2 words"
        )
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), xxhash64(lang).alias("lang_key"), text_or_empty("text")
    )
    max_total_words = (
        texts.agg(F.sum(shiftright(octet_length("text"), 1) + 1)).first()[0] or 0
    )

    # Every bigram in a frequent phrase is also frequent, so summarizing bigrams first prunes most longer n-grams.
    bloom_filters: list[Broadcast] = []
    for max_n in sorted({2, max_words}):
        keys = _find_candidate_keys(
            texts, tuple(bloom_filters), max_n, max_total_words, min_count
        )
        bloom_filters += [
            broadcast_with_code(docs.sparkSession, KeyBloomFilter(keys))
        ] * (max_n - len(bloom_filters))

    def count_in_slice(batch: pa.RecordBatch) -> Columns:
        tokenized = _TokenizedBatch(batch)
        row_indices = [np.arange(len(batch))]
        phrases = [pa.repeat("", len(batch))]
        counts = [tokenized.per_text]
        for length, sample_starts, occurrences in tokenized.counted(
            max_words, bloom_filters
        ):
            row_indices.append(tokenized.owners[sample_starts])
            phrases.append(tokenized.spelled(sample_starts, length))
            counts.append(occurrences)
        return (
            batch["lang"].take(np.concatenate(row_indices)),
            pa.concat_arrays(phrases),
            np.concatenate(counts),
        )

    partial = map_slices(
        texts, count_in_slice, "lang string, phrase string, count long", 2 * SLICE_SIZE
    )
    return (
        partial.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def _find_candidate_keys(
    texts: DataFrame,
    bloom_filters: Sequence[Broadcast],
    max_n: int,
    max_total_words: int,
    min_count: int,
) -> DataFrame:
    """Return the keys of all potentially frequent n-grams, for lengths up to `max_n` with no Bloom filter yet."""

    def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
        ngrams = _TokenizedBatch(batch).phrases(max_n, bloom_filters)
        return np.concatenate(
            [keys for length, _, keys in ngrams if length > len(bloom_filters)]
        )

    return find_frequent_keys(
        texts, extract_keys, max_total_words * (max_n - len(bloom_filters)), min_count
    )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases nested in a longer phrase that has at least `nested_percent` percent of their count.

    The most frequent containing phrase is just one word longer, so only those are checked.
    """
    subphrases = array(
        *(
            array_join(F.slice("words", start, size("words") - 1), " ")
            for start in (1, 2)
        )
    )
    nested = candidates.filter(size("words") > 2).select(
        "lang", explode(subphrases).alias("phrase"), "a"
    )
    parent_counts = nested.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    is_standalone = col("around").isNull() | (
        100 * col("around") < nested_percent * col("a")
    )
    return (
        candidates.join(parent_counts, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .select("lang", "phrase", "a")
    )


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each phrase.

    The join is salted to handle skew: common words occur in many phrases, and every phrase needs its language total.
    """
    words = split("phrase", " ")
    split_pos = col("cut")
    left_words = F.slice(words, 1, split_pos)
    right_words = F.slice(words, split_pos + 1, size(words))
    parts = {
        "l": array_join(left_words, " "),
        "r": array_join(right_words, " "),
        "n": lit(""),
    }
    splits = phrases.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
    exploded = splits.select(
        "*",
        posexplode(array(*map(_language_phrase_key, parts.values()))).alias(
            "side", "part"
        ),
    )
    count_lookup = counts.select(
        _language_phrase_key(col("phrase")).alias("part"), "count"
    )
    by_split = join_lookup(exploded, count_lookup, "part", ["phrase"]).groupBy(
        "lang", "phrase", "a", "cut"
    )
    part_counts = (
        F.max(when(col("side") == i, col("count"))).alias(name)
        for i, name in enumerate(parts)
    )

    a, left, right, n = (col(name).cast("decimal(19,0)") for name in ("a", *parts))
    score = call_function("div", 1000 * a * n, left * right).alias("score")
    weakest = F.min(struct(score, "cut", *parts)).alias("weakest")
    return (
        by_split.agg(*part_counts)
        .groupBy("lang", "phrase", "a")
        .agg(weakest)
        .select(*phrases.columns, "weakest.*")
    )


def _language_phrase_key(phrase: Column) -> Column:
    return struct("lang", phrase.alias("phrase"))


class _TokenizedBatch:
    """A tokenized record batch. `owners` holds each word's row index, and `per_text` each row's word count."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = padded_byte_view(pc.ascii_lower(batch["text"]))
        is_delimiter = _IS_SEGMENT_DELIMITER[data]
        self._data = np.where(is_delimiter | (data == _TAB), np.uint8(_SPACE), data)
        starts, ends = word_spans(self._data)
        row_bounds = np.searchsorted(starts, offsets)
        self.per_text = np.diff(row_bounds)
        self.owners = np.repeat(np.arange(len(batch)), self.per_text)
        self._lengths = ends - starts
        self._hashes = span_hashes(self._data, starts, ends)
        self._languages = batch["lang"]
        self._language_keys = batch["lang_key"].to_numpy().view(np.uint64)
        self._opens_piece = np.zeros(len(starts) + 1, bool)
        self._opens_piece[row_bounds] = self._opens_piece[
            np.searchsorted(starts, np.flatnonzero(is_delimiter))
        ] = True

    def phrases(
        self, max_n: int, bloom_filters: Sequence[Broadcast]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, first-word indices, hash keys) for each n-gram length up to `max_n`.

        An n-gram is included only if it and all its subphrases pass the Bloom filter for their length, if any.
        """
        starts = np.arange(len(self.owners))
        keys = self._language_keys[self.owners]
        for length in range(1, max_n + 1):
            if length > 1:
                can_extend = (np.diff(starts) == 1) & ~self._opens_piece[starts[1:]]
                starts = starts[:-1][can_extend]
                keys = keys[:-1][can_extend]
            keys = splitmix64_mix(keys ^ self._hashes[starts + length - 1])
            if length <= len(bloom_filters):
                is_candidate = bloom_filters[length - 1].value.might_have(keys)
                starts = starts[is_candidate]
                keys = keys[is_candidate]
            yield length, starts, keys

    def counted(
        self, max_n: int, bloom_filters: Sequence[Broadcast]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, with one sample first-word index and the count of each distinct candidate n-gram.

        N-grams are dictionary-encoded by (prefix ID, last word ID), so distinct n-grams never collide.
        """
        word_ids = self._spellings.dictionary_encode().indices.to_numpy()
        prefix_ids = (
            self._languages.dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)[self.owners]
        )
        for length, starts, _ in self.phrases(max_n, bloom_filters):
            pairs = pa.array(
                prefix_ids[starts] * len(word_ids) + word_ids[starts + length - 1]
            ).dictionary_encode()
            phrase_ids = pairs.indices.to_numpy()
            sample_starts = np.empty(len(pairs.dictionary), np.int64)
            prefix_ids[starts], sample_starts[phrase_ids] = phrase_ids, starts
            yield length, sample_starts, np.bincount(phrase_ids)

    def spelled(self, starts: np.ndarray, length: int) -> pa.Array:
        return pc.binary_join_element_wise(
            *(self._spellings.take(starts + offset) for offset in range(length)), " "
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        buffers = (
            lengths_to_offsets(self._lengths).astype(np.int32),
            self._data[self._data != _SPACE],
        )
        return pa.StringArray.from_buffers(
            len(self._lengths), *map(pa.py_buffer, buffers)
        )
