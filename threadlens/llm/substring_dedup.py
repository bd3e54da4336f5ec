"""Substring deduplication using content-defined chunking.

Texts are split at local minima of a gear rolling hash (Xia et al. 2014). Boundaries depend only on the
surrounding bytes, so a passage yields the same chunks at any position, and an insertion affects only nearby
chunks. A chunk with a duplicate digest is linked to its first occurrence. A byte-by-byte comparison of the two
locations then rules out hash collisions and finds the exact boundaries of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    struct,
    substring,
)

from threadlens.llm.components import salted_join
from threadlens.llm.tasks import (
    Columns,
    select_ids_and_texts,
    map_slices,
    lengths_to_offsets,
    text_or_empty,
)
from threadlens.llm.words import (
    deterministic_random,
    padded_byte_view,
    span_hashes,
    word_spans,
)
from threadlens.operators.joins import might_match, prefilter
from threadlens.scratch import materialize

_GEAR_TABLE = deterministic_random(256).astype(np.uint16)

# A byte is shifted out of a 16-bit gear hash after this many further bytes.
_GEAR_WINDOW_BYTES = 16

# A boundary requires the minimum hash within this many words on either side, so chunks average seven words.
_RADIUS = 3
_MAX_CHUNK_WORDS = 20

# Number of context words to compare beyond the matching chunks, as a multiple of `min_words`.
_REACH_PER_WORD = 2

# Matches shorter than `min_words` divided by this value are common phrases, not evidence of a duplicate passage.
_PHRASES_PER_PASSAGE = 4

_RESULT_DDL = (
    "text string, removed array<struct<start: long, end: long, source_id: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, spans: str | None = "removed"
) -> DataFrame:
    """Remove duplicate passages of at least `min_words` words from `text`, preserving all rows and columns.

    The first occurrence is kept, ordered by `doc_id` and then by position within the document. Passages must
    match byte for byte, and words are separated by ASCII whitespace.
    A text is compared only with the first occurrences of its chunks. Among near-duplicates these are spread over
    several documents, so overlapping matches from different sources are merged into one passage, and a few words
    at its ends may remain. A periodic run (a few words repeated many times) matches itself, so only its first
    period is kept if at least `min_words` words follow that period. A shorter run may be kept in full, even if an
    earlier document contains the same run.
    The column named by `spans` replaces any existing column of that name and lists the removed spans: `start` and
    `end` in code points of the original text, and the `source_id` of the earliest document each was found in.

    Null and empty texts, texts without duplicate passages and rows with a null id pass through unchanged. Texts
    are searched in full regardless of length. Rows with the same id and text count as one occurrence and get the
    same result. Different texts that share an id are compared with all other documents, but not with each other.
    Empty input gives empty output. Only rows that may contain a duplicate passage are shuffled.
    """
    context_words = _REACH_PER_WORD * min_words
    texts = select_ids_and_texts(docs).dropna(subset="doc_id")
    matches = materialize(
        _merge_chunk_matches(
            _find_duplicate_chunks(texts, context_words), min_words, context_words
        ),
        "chunk-matches",
    )

    @arrow_udf(_RESULT_DDL)
    def remove_passages(text_batch: pa.Array, evidence_batch: pa.Array) -> pa.Array:
        span_type = pa.struct(
            [(name, pa.int64()) for name in ("start", "end", "source_id")]
        )
        results = [
            _remove_confirmed_passages(text.as_py(), evidence.as_py() or [], min_words)
            for text, evidence in zip(text_batch, evidence_batch)
        ]
        return pa.array(
            results,
            pa.struct([("text", pa.string()), ("removed", pa.list_(span_type))]),
        )

    # Pack the input columns into a struct to avoid name collisions.
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    rows = might_match(matches.select("doc_id"), rows, "suspect")
    candidates = rows.filter("suspect").join(
        _attach_source_excerpts(matches, texts), "doc_id", "left"
    )
    # Stop a downstream filter on the text from duplicating the UDF call, which would add a second worker per task.
    remove_udf = remove_passages.asNondeterministic()
    candidates = candidates.select(
        "row", remove_udf(text_or_empty("row.text"), "evidence").alias("result")
    )
    unchanged = rows.filter(~col("suspect")).select(
        "row", lit(None).cast(candidates.schema["result"].dataType)
    )
    row = col("row").withField("text", coalesce("result.text", "row.text"))
    if spans:
        row = row.withField(spans, coalesce("result.removed", array()))
    return candidates.union(unchanged).select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class Chunks:
    """Parallel arrays of each chunk's text index, `start` and `end` byte offsets in that text, word count and digest.

    `period` is the period in bytes if the chunk ends in a periodic run, otherwise 0. `position` is the index of its
    first word in the text. `before` and `after` are the byte lengths of the context on either side.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    digest: np.ndarray
    period: np.ndarray
    position: np.ndarray
    before: np.ndarray
    after: np.ndarray


def split_content_defined_chunks(texts: pa.Array, context_words: int = 0) -> Chunks:
    """Split texts into content-defined chunks at word boundaries, excluding the whitespace between chunks."""
    data, offsets = padded_byte_view(texts, _GEAR_WINDOW_BYTES)
    starts, ends = word_spans(data)
    word_offsets = np.searchsorted(starts, offsets)
    word_to_text = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    hashes = gear_hashes(data)[ends - 1]
    # The gear hash covers only the end of a long word, so URLs with a common suffix would have no local minimum.
    long_words = np.flatnonzero(ends - starts > _GEAR_WINDOW_BYTES)
    hashes[long_words] = span_hashes(data, starts[long_words], ends[long_words]).astype(
        hashes.dtype
    )
    is_boundary = np.ones(len(starts), bool)
    for step in range(1, _RADIUS + 1):
        same_text = word_to_text[step:] == word_to_text[:-step]
        is_boundary[step:] &= same_text & (hashes[step:] < hashes[:-step])
        is_boundary[:-step] &= same_text & (hashes[:-step] <= hashes[step:])
    is_boundary[:_RADIUS] = is_boundary[-_RADIUS:] = False
    is_boundary |= np.diff(word_to_text, append=-1) != 0

    # Periodic runs have no local minimum, so force a boundary at the maximum chunk size.
    word_numbers = np.arange(1, len(starts) + 1)
    words_since_boundary = word_numbers - np.maximum.accumulate(
        word_numbers * is_boundary
    )
    last_words = np.flatnonzero(words_since_boundary % _MAX_CHUNK_WORDS == 0)
    word_counts = np.diff(last_words, prepend=-1)
    first_words = last_words - word_counts + 1
    start = starts[first_words]
    end = ends[last_words]
    text_index = word_to_text[last_words]
    raw_bytes = data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(raw_bytes[lo:hi])
        for lo, hi in zip(start.tolist(), end.tolist())
    ]
    text_start = offsets[text_index] + _GEAR_WINDOW_BYTES
    period = np.zeros_like(last_words)
    is_forced = word_counts == _MAX_CHUNK_WORDS
    period[is_forced] = _find_repeat_periods(hashes, ends, last_words[is_forced])
    before = (
        start
        - starts[np.maximum(first_words - context_words, word_offsets[text_index])]
    )
    after = (
        ends[np.minimum(last_words + context_words, word_offsets[text_index + 1] - 1)]
        - end
    )
    digest = np.array(digests, np.uint64).view(np.int64)
    position = first_words - word_offsets[text_index]
    return Chunks(
        text_index,
        start - text_start,
        end - text_start,
        word_counts,
        digest,
        period,
        position,
        before,
        after,
    )


def _find_repeat_periods(
    hashes: np.ndarray, ends: np.ndarray, last_words: np.ndarray
) -> np.ndarray:
    """Return the shortest period in bytes of the word hashes ending at each index in `last_words`, or 0 if none."""
    windows = last_words[:, None] - np.arange(_RADIUS)
    periods = np.zeros_like(last_words)
    for lag in range(_RADIUS, 0, -1):
        is_periodic = (hashes[windows] == hashes[windows - lag]).all(axis=1)
        periods = np.where(
            is_periodic, ends[last_words] - ends[last_words - lag], periods
        )
    return periods


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte, doubling the window size on each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _find_duplicate_chunks(texts: DataFrame, context_words: int) -> DataFrame:
    """Return each duplicate chunk with the `source_id` and relative byte offset (`shift`) of its first occurrence.

    Forced boundaries in a periodic run may not align with any others, so its chunks are also matched against the
    previous period.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        chunked = split_content_defined_chunks(batch["text"], context_words)
        ids = batch["doc_id"].take(chunked.text)
        context = chunked.position, chunked.before, chunked.after
        return (
            ids,
            chunked.start,
            chunked.end - chunked.start,
            chunked.words,
            chunked.digest,
            chunked.period,
            *context,
        )

    schema = (
        "doc_id long, start int, length int, words tinyint, digest long, period int"
    )
    chunks = materialize(
        map_slices(
            texts, chunk_batch, f"{schema}, position int, before int, after int"
        ),
        "chunks",
    )
    previous_period_cols = {"source_id": col("doc_id"), "shift": -col("period")}
    periodic_chunks = (
        chunks.filter(col("period") > 0)
        .withColumns(previous_period_cols)
        .drop("digest", "period")
    )
    duplicate_digests = (
        chunks.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    chunks = materialize(
        prefilter(chunks.drop("period"), duplicate_digests), "repeated-chunks"
    )
    first_occurrences = chunks.groupBy("digest").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    duplicates = salted_join(chunks, first_occurrences, "digest", ["doc_id", "start"])
    duplicates = duplicates.filter(struct("doc_id", "start") != col("first"))
    source_cols = {
        "source_id": col("first.doc_id"),
        "shift": col("first.start") - col("start"),
    }
    return (
        duplicates.withColumns(source_cols)
        .drop("digest", "first")
        .unionByName(periodic_chunks)
    )


def _merge_chunk_matches(
    chunks: DataFrame, min_words: int, context_words: int
) -> DataFrame:
    """Merge chunks with the same source and shift, dropping those with too few matches within `context_words` words.

    `start` and `end` are extended by that many words on either side.
    """
    window = (
        Window.partitionBy("doc_id")
        .orderBy("position")
        .rangeBetween(-context_words, context_words)
    )
    dense_chunks = chunks.withColumn("nearby", F.sum("words").over(window))
    dense_chunks = dense_chunks.filter(
        col("nearby") >= min_words // _PHRASES_PER_PASSAGE
    )
    start = col("start") - col("before")
    end = col("start") + col("length") + col("after")
    return dense_chunks.groupBy("doc_id", "source_id", "shift").agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )


def _attach_source_excerpts(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect the candidate spans of each document, adding the source `excerpt` for cross-document matches."""
    start = greatest(col("start"), -col("shift"))
    spans = matches.withColumns({"start": start, "length": col("end") - start}).drop(
        "end"
    )
    is_same_doc = col("source_id") == col("doc_id")
    cross_doc = spans.filter(~is_same_doc)
    sources = texts.select(
        col("doc_id").alias("source_id"), col("text").cast("binary").alias("source")
    )
    with_excerpts = salted_join(
        cross_doc,
        prefilter(sources, cross_doc.select("source_id")),
        "source_id",
        ["doc_id"],
    )
    excerpt = substring("source", col("start") + col("shift") + 1, col("length"))
    with_excerpts = with_excerpts.withColumn("excerpt", excerpt).drop("source")
    all_spans = with_excerpts.unionByName(
        spans.filter(is_same_doc), allowMissingColumns=True
    )
    evidence = collect_list(
        struct("source_id", "shift", "start", "length", "excerpt")
    ).alias("evidence")
    return all_spans.repartition("doc_id").groupBy("doc_id").agg(evidence)


def _remove_confirmed_passages(
    text: str, evidence: list[dict], min_words: int
) -> dict | None:
    """Remove confirmed duplicate passages and their trailing whitespace.

    Returns the remaining text and the removed spans, or None if nothing was removed.
    """
    encoded = text.encode()
    data = np.frombuffer(encoded, np.uint8)
    starts, ends = map(np.ascontiguousarray, word_spans(data))
    passages: list[list[int]] = []
    for start_word, end_word, source_id in sorted(
        _find_matching_word_runs(
            data, starts, ends, evidence, min_words // _PHRASES_PER_PASSAGE
        )
    ):
        if passages and start_word < passages[-1][1]:
            passages[-1][1:] = max(passages[-1][1], end_word), min(
                passages[-1][2], source_id
            )
        else:
            passages.append([start_word, end_word, source_id])
    starts = np.append(starts, len(data))
    byte_spans = [
        (starts[start_word], starts[end_word], source_id)
        for start_word, end_word, source_id in passages
        if end_word - start_word >= min_words
    ]
    if not byte_spans:
        return None
    boundaries = [
        0,
        *(offset for start, end, _ in byte_spans for offset in (start, end)),
        len(data),
    ]
    remaining = b"".join(
        encoded[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    code_point_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    removed = [
        (code_point_offsets[start], code_point_offsets[end], source_id)
        for start, end, source_id in byte_spans
    ]
    return {
        "text": (
            remaining.rstrip() if boundaries[-2] == len(data) else remaining
        ).decode(),
        "removed": removed,
    }


def _find_matching_word_runs(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    evidence: list[dict],
    min_run_words: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield each run of at least `min_run_words` whole words that matches its source.

    Runs are `(start_word, end_word, source_id)` tuples, with `end_word` exclusive.
    """
    for match in evidence:
        start, excerpt = match["start"], match["excerpt"]
        target = data[start : start + match["length"]]
        source = (
            data[start + match["shift"] :]
            if excerpt is None
            else np.frombuffer(excerpt, np.uint8)
        )
        length = min(len(target), len(source))
        mismatches = start + np.concatenate(
            [[-1], np.flatnonzero(target[:length] != source[:length]), [length]]
        )
        for run in np.flatnonzero(np.diff(mismatches) >= 2 * min_run_words):
            start_word = starts.searchsorted(mismatches[run], "right")
            end_word = ends.searchsorted(mismatches[run + 1], "right")
            if end_word - start_word >= max(min_run_words, 1):
                yield int(start_word), int(end_word), match["source_id"]
