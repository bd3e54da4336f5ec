"""Join strategies for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

BROADCAST_ROWS = 200_000

ROWS_PER_SHARD = 5_000
MAX_SHARDS = 10_000

# Limits how much data is collected and broadcast. A key outside the 10,000 most frequent accounts for
# under 0.01% of the rows, so it can be joined without salting.
MAX_HOT_KEYS = 10_000

# Bloom filter size in 64-bit words. Gives a 3% false positive rate at four million keys.
BLOOM_FILTER_WORDS = 1 << 19


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Return whether a narrow table is small enough to broadcast. Counting stops at the row limit."""
    return df.offset(max_rows).isEmpty()


def might_match(
    keys: DataFrame, df: DataFrame, flag_col: str, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Add `flag_col`, which is true for every row whose key is in `keys` and false for most other rows.

    Uses a blocked Bloom filter to avoid shuffling `df`. At most `words` (index, bitmask) pairs are broadcast
    regardless of the number of keys; more keys only raise the false positive rate.
    """
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(shiftright(key_hash, 24), lit(words))
    mask = lit(0)
    for shift in (0, 6, 12, 18):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom = keys.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    probed = df.join(broadcast(bloom), word_index == bloom["_filter_word"], "left")
    flagged = probed.withColumn(
        flag_col, bloom["_filter_bits"].bitwiseAND(mask).eqNullSafe(mask)
    )
    return flagged.drop(bloom["_filter_word"], bloom["_filter_bits"])


def prefilter(
    df: DataFrame, keys: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows whose key is in `keys`, plus Bloom filter false positives, without shuffling `df`."""
    return (
        might_match(keys, df, "_might_match", words)
        .filter("_might_match")
        .drop("_might_match")
    )


def reduce_matching(
    df: DataFrame,
    keys: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Apply `reduce_fn`, which must leave few rows per key, and return the results for `keys` only.

    A small key set is broadcast so that only matching rows are shuffled. For a large one, a Bloom filter drops
    most unmatched rows before the shuffle, and the exact join runs after the reduction has removed the skew.
    """
    if is_small(keys, max_rows):
        return reduce_fn(df.join(broadcast(keys), keys.columns, "left_semi"))
    return reduce_fn(prefilter(df, keys)).join(keys.distinct(), keys.columns)


class SaltedFacts:
    """A large fact table prepared for salted joins to lookup tables with few rows per `key`.

    Key frequencies are computed once. Keys with more than `rows_per_shard` rows are salted with a hash of
    the `spread_by` columns, and only their lookup rows are replicated. Unlike a random salt, the hash is
    deterministic, so a row goes to the same shard when a task is retried.
    """

    def __init__(
        self,
        facts: DataFrame,
        key: str,
        spread_by: Sequence[str],
        rows_per_shard: int = ROWS_PER_SHARD,
    ):
        self._facts = facts
        self._key = key
        self._spread_by = spread_by
        num_shards = least(ceil(col("count") / rows_per_shard), lit(MAX_SHARDS))
        hot_keys = (
            facts.groupBy(xxhash64(key).alias("_key"))
            .count()
            .filter(col("count") > rows_per_shard)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .select("_key", num_shards.alias("_shards"))
            .toArrow()
        )
        self._hot_keys = (
            facts.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        if how not in ("inner", "left"):
            raise ValueError(f"only inner and left joins can be salted, not {how!r}")
        if self._hot_keys is None:
            return self._facts.join(lookup, self._key, how)
        num_shards = col("_shards")
        salted = self._counted(self._facts).withColumn(
            "_shard", pmod(xxhash64(*self._spread_by), num_shards)
        )
        replicated = self._counted(lookup).withColumn(
            "_shard", explode(sequence(lit(0), num_shards - 1))
        )
        return salted.join(replicated, [self._key, "_shard"], how).drop(
            "_key", "_shards", "_shard"
        )

    def _counted(self, df: DataFrame) -> DataFrame:
        """Add `_shards`, the shard count for each row's join key."""
        key_hash = xxhash64(col(self._key).cast(self._facts.schema[self._key].dataType))
        with_shards = df.withColumn("_key", key_hash).join(
            broadcast(self._hot_keys), "_key", "left"
        )
        return with_shards.fillna({"_shards": 1})


def broadcast_or_salt(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow `lookup` if it is small, to avoid shuffling `facts`; otherwise use `join_lookup`."""
    if is_small(lookup):
        return facts.join(broadcast(lookup), key, how)
    return join_lookup(facts, lookup, key, spread_by, how)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `facts` to a lookup table with few rows per key, salting the hot keys."""
    return SaltedFacts(facts, key, spread_by).join(lookup, how)
