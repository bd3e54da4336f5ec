"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

A state is a context of preceding words, and its parent is that context without the oldest word. A state is
retained only if its next-word distribution diverges from its parent's, so long contexts are used only where they
improve the prediction. Each word is predicted from the longest retained suffix of its history:

    P(w | root)  = (count(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | state) = (count(state, w) - 1) / count(state) + escape(state) P(w | parent)

The first term is zero for words never seen in that state, and the escape probability normalizes the distribution.
In log space, a state adds its escape weight to its parent's prediction, plus a boost for the words in its table.
A text's score is therefore a sum of n-gram weights, and the model does not have to fit on one machine.

Words and n-grams are identified by 64-bit keys: `key(state, w) = key(state) ^ hash(w)`. A state's key is its
n-gram's key mixed with SplitMix64, or 0 for the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log10,
    octet_length,
    shiftright,
    zeroifnull,
)

from threadlens.llm.components import NARROW_ROWS_PER_SHARD, salted_join
from threadlens.llm.key_tables import KeyBloomFilter, count_keys, sum_weights
from threadlens.llm.tasks import map_batches, broadcast_with_code, text_or_empty
from threadlens.llm.words import splitmix64_mix, word_hashes
from threadlens.scratch import IterationCheckpoint, materialize

# End-of-text token, which also serves as the context for the first word of the next text.
_BOUNDARY = np.uint64(xxhash.xxh3_64_intdigest(b"end of text"))

_PRIOR = 0.5


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model, stored as three DataFrames of n-gram `key`, `count` and log10 `weight`.

    `words` holds the vocabulary, `states` the escape weight and `depth` of every retained state, and `followers`
    the next-word boosts of those states.
    """

    tokens: int
    distinct_tokens: int
    max_depth: int
    words: DataFrame
    states: DataFrame
    followers: DataFrame


def fit_suffix_tree(
    docs: DataFrame, max_depth: int = 3, min_count: int = 8, min_divergence: float = 1.0
) -> SuffixTree:
    """Fit a model on the full `text` of all rows. Tokens are ASCII-lowercased words, plus one end token per text.

    Every context of up to `max_depth` words that precedes at least `min_count` tokens is a candidate state. There
    is no cap on the states, vocabulary or next-word tables. A state is retained, along with its ancestors, if its
    count times its Kullback-Leibler divergence from its parent (base 10) is at least `min_divergence`. This uses a
    leave-one-out estimate, as sparse counts would otherwise always appear to diverge.

    Null texts are treated as empty, duplicate rows are counted each time, and empty input gives an empty model.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty("text"))
    max_tokens = (
        texts.agg(F.sum(shiftright(octet_length("text"), 1) + 2)).first()[0] or 0
    )
    words = materialize(_count_ngrams(texts, [], max_tokens), "word-counts")
    token_count, vocab_size = words.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    ngrams = words = words.withColumns(
        {
            "parent": lit(0).cast("long"),
            "probability": (col("count") + _PRIOR)
            / _smoothed_root_total(token_count, vocab_size),
            "weight": log10((col("count") + _PRIOR) / _PRIOR),
        }
    )
    bloom_filters = []
    levels = []
    ngram_tables = []
    checkpoints = []
    for depth in range(1, max_depth + 1):
        state_checkpoint = IterationCheckpoint(spark, "candidate-states")
        ngram_checkpoint = IterationCheckpoint(spark, "n-grams")
        checkpoints += state_checkpoint, ngram_checkpoint
        candidates = state_checkpoint.save(
            _as_states(ngrams.filter(col("count") >= min_count), depth)
        )
        total_occurrences = candidates.agg(F.sum("total")).first()[0]
        if not total_occurrences:
            break
        bloom_filters.append(
            broadcast_with_code(
                spark, KeyBloomFilter(candidates.select(col("state").alias("key")))
            )
        )
        ngram_counts = ngram_checkpoint.save(
            _count_ngrams(texts, bloom_filters, total_occurrences)
        )
        candidates = state_checkpoint.save(_with_escapes(candidates, ngram_counts))
        ngrams = ngram_checkpoint.save(
            _estimate_probabilities(ngram_counts, candidates, ngrams)
        )
        levels.append(_flag_divergent_states(candidates, ngrams, min_divergence))
        ngram_tables.append(ngrams.select("key", "count", "weight", "state"))
    for bloom_filter in bloom_filters:
        bloom_filter.destroy()

    words = words.select("key", "count", "weight")
    states = words.limit(0).withColumn("depth", lit(0))
    followers = words.limit(0)
    if levels:
        retained = _prune_states(levels)
        states = retained.select("gram", "total", log10("escape"), "depth").toDF(
            *states.columns
        )
        retained_ngrams = _join_grams(
            reduce(DataFrame.union, ngram_tables),
            retained.select("state", "listed"),
            "state",
            "listed",
        )
        followers = materialize(
            retained_ngrams.select(*words.columns), "n-gram-weights"
        )
    for checkpoint in checkpoints:
        checkpoint.discard()
    return SuffixTree(token_count, vocab_size, len(levels), words, states, followers)


def score_texts(
    docs: DataFrame, tree: SuffixTree, broadcast_keys: int = 300_000
) -> DataFrame:
    """Score each text, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `base_score` is the log10 probability under the root (unigram) model, and `score` under the full model.

    Up to `broadcast_keys` frequent weights are broadcast, and the rest use a distributed lookup; this setting does
    not affect the result. A null or empty text is scored as a single end token, and texts are never truncated.
    There is one output row per input row, even for null or duplicate ids, and empty input gives empty output.
    """
    max_depth = tree.max_depth
    weight = col("weight")

    def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        tokens, lengths = _tokenize(texts)
        keys_by_depth = accumulate(
            range(max_depth),
            lambda keys, _: _get_context_states(keys) ^ tokens,
            initial=tokens,
        )
        return np.repeat(np.arange(len(texts)), lengths), keys_by_depth

    def select_weights(df: DataFrame, **values: Column | float) -> DataFrame:
        weight_cols = (
            lit(values.get(name, 0.0)).alias(name)
            for name in ("known", "root", "deeper")
        )
        return df.select("key", "count", *weight_cols)

    # Every occurrence of a state is followed by one token, so its escape weight applies wherever its n-gram occurs.
    weights = select_weights(
        tree.states.drop("depth").union(tree.followers), deeper=weight
    )
    sums = sum_weights(
        docs,
        weights.union(select_weights(tree.words, known=1.0, root=weight)),
        extract_ngrams,
        broadcast_keys,
    )
    oov_log_prob = math.log10(
        _PRIOR / _smoothed_root_total(tree.tokens, tree.distinct_tokens)
    )
    base_score = col("n_tokens") * oov_log_prob + col("root")
    scores = base_score.alias("base_score"), (base_score + col("deeper")).alias("score")
    return sums.select(
        "doc_id", "n_tokens", col("known").cast("long").alias("n_known"), *scores
    )


def _smoothed_root_total(token_count: int, vocab_size: int) -> float:
    return token_count + _PRIOR * (vocab_size + 1)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and the token count of each text."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], _BOUNDARY), np.diff(offsets) + 1


def _get_context_states(ngrams: np.ndarray) -> np.ndarray:
    """Return the state preceding each token. The end of the last text wraps around as the first text's context."""
    return splitmix64_mix(np.roll(ngrams, 1))


def _as_states(ngrams: DataFrame, depth: int) -> DataFrame:
    """Convert each n-gram to a `state` with its `parent` and `total`, excluding those that cross a text boundary."""
    if depth > 1:
        ngrams = ngrams.filter(
            col("key").bitwiseXOR(col("state")) != int(_BOUNDARY.view(np.int64))
        )

    def compute_state_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (
                splitmix64_mix(batch[name].to_numpy().view(np.uint64)).view(np.int64)
                for name in ("key", "parent")
            )
            yield pa.record_batch(
                [*keys, batch["key"], batch["count"]],
                ["state", "parent", "gram", "total"],
            )

    schema = "state long, parent long, gram long, total long"
    return map_batches(
        ngrams.select("key", "parent", "count"), compute_state_keys, schema
    ).withColumn("depth", lit(depth))


def _count_ngrams(
    texts: DataFrame, bloom_filters: list[Broadcast], max_ngrams: int
) -> DataFrame:
    """Return the `key`, `state` and `count` of the n-grams whose states pass the `KeyBloomFilter` at every depth.

    Singletons get no probability mass of their own, except at the root. The filters are only an optimization:
    false positives are dropped by the later join with the states.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        tokens = _tokenize(batch["text"])[0]
        positions, ngrams = np.arange(len(tokens)), tokens
        for bloom_filter in bloom_filters:
            states = splitmix64_mix(ngrams)
            is_candidate = bloom_filter.value.might_have(states)
            positions = (positions[is_candidate] + 1) % len(tokens)
            ngrams = states[is_candidate] ^ tokens[positions]
        return (ngrams, tokens[positions]) if bloom_filters else (ngrams,)

    ngram_counts = count_keys(
        texts, extract_ngrams, max_ngrams, min_count=2 if bloom_filters else 1
    )
    return ngram_counts.select(
        "key", "count", col("key").bitwiseXOR(col("tag")).alias("state")
    )


def _with_escapes(states: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Add each state's `escape` probability, next-word table size (`listed`) and uncovered token count (`unlisted`)."""
    state_totals = ngram_counts.groupBy("state").agg(
        F.count("*").alias("listed"), F.sum("count").alias("mass")
    )
    listed = zeroifnull("listed")
    unlisted = col("total") - zeroifnull("mass")
    escape_cols = {
        "escape": (listed + unlisted) / col("total"),
        "listed": listed,
        "unlisted": unlisted,
    }
    return (
        states.join(state_totals, "state", "left").withColumns(escape_cols).drop("mass")
    )


def _join_grams(
    ngrams: DataFrame, lookup: DataFrame, join_key: str, max_count_col: str
) -> DataFrame:
    """Run a salted join. `max_count_col` in `lookup` bounds the n-grams per key, so no counting pass is needed."""
    return salted_join(
        ngrams,
        lookup,
        join_key,
        ["key"],
        rows_per_shard=4 * NARROW_ROWS_PER_SHARD,
        counted_in=max_count_col,
    )


def _estimate_probabilities(
    ngram_counts: DataFrame, states: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Estimate the `probability`, `weight` and `divergence` term of each n-gram, backing off to `lower_order`."""
    ngrams = _join_grams(
        ngram_counts,
        states.select("state", "parent", "total", "escape", "listed"),
        "state",
        "listed",
    )
    ngrams = ngrams.withColumn(
        "parent", col("parent").bitwiseXOR(col("key").bitwiseXOR(col("state")))
    )
    parent_probs = lower_order.filter(col("count") > 1).select(
        "key", "probability", "count"
    )
    ngrams = _join_grams(
        ngrams,
        parent_probs.toDF("parent", "inherited", "occurrences"),
        "parent",
        "occurrences",
    )
    count = col("count")
    backoff = col("escape") * col("inherited")
    probability, leave_one_out = (
        (count - discount) / col("total") + backoff for discount in (1, 2)
    )
    estimates = {
        "probability": probability,
        "weight": log10(probability / backoff),
        "divergence": count * log10(leave_one_out / col("inherited")),
    }
    return ngrams.withColumns(estimates).select(
        "key", "state", "parent", "count", *estimates
    )


def _flag_divergent_states(
    states: DataFrame, ngrams: DataFrame, min_divergence: float
) -> DataFrame:
    """Add a `diverges` flag marking states that diverge from their parent by at least `min_divergence`."""
    divergences = ngrams.groupBy("state").agg(F.sum("divergence").alias("divergence"))
    diverges = (
        zeroifnull("divergence") + col("unlisted") * log10("escape") >= min_divergence
    )
    return (
        states.join(divergences, "state", "left")
        .withColumn("diverges", diverges)
        .drop("divergence", "unlisted")
    )


def _prune_states(levels: list[DataFrame]) -> DataFrame:
    """Keep only the divergent states and their ancestors, across all depths."""
    retained = [materialize(levels[-1].filter("diverges"), "states")]
    for level in levels[-2::-1]:
        parents = (
            retained[-1]
            .select(col("parent").alias("state"), lit(True).alias("needed"))
            .distinct()
        )
        pruned_level = level.join(parents, "state", "left").filter(
            col("diverges") | col("needed")
        )
        retained.append(materialize(pruned_level.drop("needed"), "states"))
    return reduce(DataFrame.unionByName, retained)
