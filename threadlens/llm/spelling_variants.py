"""Group rare spelling variants under much more frequent words at edit distance 1.

Neighbours are found with frequency-vector tries. No single trie needs the full vocabulary: two neighbours differ
only at the edit position, so each trie holds only the words that match outside a window of positions and handles
the edits inside it. The window starts as the whole word and is halved wherever a trie would hold too many words.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    substring,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from threadlens.functions.arrays import make_struct, explode_non_null
from threadlens.llm.frequency_trie import FrequencyTrie
from threadlens.llm.tasks import select_ids_and_texts
from threadlens.operators.joins import join_lookup, might_match
from threadlens.scratch import IterationCheckpoint, materialize

# Regex character class ranges for ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = "A-Za-zÀ-ÿ"

_WORDS_PER_TASK = 100_000
_NEIGHBOURS_DDL = "word string, n long, n_near long, nearest string, nearest_n long"


def find_words(
    docs: DataFrame, min_length: int = 7, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Null and empty texts produce no rows, and texts are never truncated. Rows are processed independently, so null
    or duplicate ids pass through and empty input produces empty output.
    """
    matches = explode(
        regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    )
    words = select_ids_and_texts(docs).select("doc_id", matches.alias("word"))
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    trie_words: int = 20_000,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per distinct `word` with at least `min_length` code points and `min_count` rows in `occurrences`.
    `n` is that row count, and `n_near` is the number of neighbours at edit distance 1 (one code point inserted,
    deleted or substituted). The most frequent neighbour, with ties broken lexicographically, is the word's `form`
    if its count `form_n` is at least `min_ratio` times `n`; otherwise both are null. `root` is the last word in
    the chain of forms.

    The result is exact and independent of `trie_words`, the size threshold for splitting a trie. Null words are
    ignored, word length is unlimited, duplicate rows are all counted, and empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so the ratio must exceed 1"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(word_counts.filter(col("n") >= min_count), "vocabulary")
    neighbour_stats = _search_tries(
        _assign_tries(vocabulary, min_length, trie_words)
    ).unionByName(vocabulary, allowMissingColumns=True)

    meets_min_ratio = col("nearest_n") >= min_ratio * col("n")
    best_form = F.min(
        when(meets_min_ratio, make_struct(fewer=-col("nearest_n"), form=col("nearest")))
    ).alias("best")
    words = neighbour_stats.groupBy("word", "n").agg(
        zeroifnull(F.sum("n_near")).alias("n_near"), best_form
    )
    form_n = (-col("best.fewer")).alias("form_n")
    words = materialize(
        words.select("word", "best.form", "n", "n_near", form_n), "forms"
    )
    words_with_roots = words.join(_resolve_roots(words), "word", "left")
    return words_with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _assign_tries(vocabulary: DataFrame, min_length: int, trie_words: int) -> DataFrame:
    """Assign words to tries, returning one row per word and `trie`.

    A trie handles the pairs whose shorter word has its `length` and whose first difference is in [`low`, `high`).
    It holds words of size `length` and `length + 1`, so with a single-position window its word count is bounded by
    the square of the alphabet size.
    """
    length = col("length")
    low = col("low")
    high = col("high")
    trie_key = xxhash64(
        length, low, high, F.left("word", low), F.right("word", length - high)
    )
    entries = vocabulary.withColumn(
        "length", explode(array(F.length("word"), F.length("word") - 1))
    )
    entries = entries.filter(length >= min_length).withColumns(
        {"low": lit(0), "high": length + 1}
    )
    entries_checkpoint, oversized_checkpoint = (
        IterationCheckpoint(vocabulary.sparkSession, name)
        for name in ("trie-words", "crowded-tries")
    )
    while True:
        entries = entries_checkpoint.save(entries.withColumn("trie", trie_key))
        trie_sizes = entries.filter(high - low > 1).groupBy("trie").count()
        oversized_tries = oversized_checkpoint.save(
            trie_sizes.filter(col("count") > trie_words).select("trie")
        )
        if oversized_tries.isEmpty():
            return entries
        mid = when(
            col("crowded") & (high - low > 1), shiftright(low + high, 1)
        ).otherwise(high)
        split_windows = explode_non_null(
            make_struct(low=low, high=mid),
            when(mid < high, make_struct(low=mid, high=high)),
        )
        entries = might_match(oversized_tries, entries, "crowded").select(
            "word", "n", "length", split_windows
        )


def _search_tries(entries: DataFrame) -> DataFrame:
    """Return the neighbour count and most frequent neighbour per word and trie.

    Word pairs are aggregated within each task and never shuffled.
    """
    length = col("length")
    low = col("low")
    high = col("high")
    width = least(high, length) - low
    suffix = F.right("word", length - high)
    num_partitions = max(1, math.ceil(entries.count() / _WORDS_PER_TASK))
    windows = entries.select(
        pmod("trie", lit(num_partitions)).alias("task"),
        concat(concat_ws(" ", length, low, high, F.left("word", low)), suffix).alias(
            "frame"
        ),
        substring("word", low + 1, width + F.length("word") - length).alias("window"),
        width.alias("width"),
        (high - low).alias("reach"),
        "word",
        "n",
    )
    # Set the partition count explicitly because the rows are small but expensive to process.
    return (
        windows.repartition(num_partitions, "task")
        .groupBy("task", "width")
        .applyInArrow(_find_neighbours, _NEIGHBOURS_DDL)
    )


def _find_neighbours(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by(
        [("n", "descending"), ("word", "ascending")]
    ).combine_chunks()
    width = entries["width"][0].as_py()
    window_sizes = entries["reach"].to_numpy()
    frame_ids = entries["frame"].chunk(0).dictionary_encode().indices.to_numpy()
    trie = FrequencyTrie(entries["window"].to_pylist(), frame_ids)
    neighbour_counts = np.zeros(len(entries), np.int64)
    best_indices = np.full(len(entries), len(entries))
    for left, right, first_difference in trie.near_pairs():
        in_window = (first_difference < window_sizes[left]) & (
            np.minimum(trie.lengths[left], trie.lengths[right]) == width
        )
        for word_indices, neighbour_indices in (
            (left[in_window], right[in_window]),
            (right[in_window], left[in_window]),
        ):
            np.add.at(neighbour_counts, word_indices, 1)
            np.minimum.at(best_indices, word_indices, neighbour_indices)
    matched_indices = np.flatnonzero(neighbour_counts)
    words, best_neighbours = (
        entries.select(["word", "n"]).take(indices)
        for indices in (matched_indices, best_indices[matched_indices])
    )
    return pa.table(
        [*words.columns, neighbour_counts[matched_indices], *best_neighbours.columns],
        ["word", "n", "n_near", "nearest", "nearest_n"],
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, using pointer jumping.

    Chains are short because counts grow geometrically along them, and each iteration halves their length.
    """
    checkpoint = IterationCheckpoint(words.sparkSession, "roots")
    roots = words.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        next_hops = checkpoint.save(
            join_lookup(roots, roots.toDF("root", "further"), "root", ["word"], "left")
        )
        roots = next_hops.select("word", coalesce("further", "root").alias("root"))
        if next_hops.dropna(subset="further").isEmpty():
            return roots
