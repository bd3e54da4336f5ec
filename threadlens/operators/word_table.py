"""Per-token lookups against a reference table, such as a lexicon or lemma list."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from threadlens.operators.joins import join_lookup

INLINE_LIMIT = 100_000

# Maps a word and its index, as passed by `transform` and `filter`, to its entry or null.
Lookup = Callable[[Column, Column], Column]


class WordTable:
    """Lookup table that maps each `word` to one JSON-serializable `entry`. Duplicate rows are allowed.

    A table of up to `inline_limit` words is inlined in the query plan. Lookups are then column expressions:
    they need no shuffle, are pruned when unused, and work on streaming DataFrames. A larger table is
    joined to the exploded words instead, with the same result.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._entries = entries.select("word", "entry").filter(col("word").isNotNull())
        self._inline_limit = inline_limit

    def apply(
        self,
        df: DataFrame,
        words: Column,
        compute: Callable[[Column, Lookup], Column],
        into: str,
    ) -> DataFrame:
        """Add the column `into` as `compute(words, lookup)`."""
        if self._inline_lookup is None:
            return self._apply_by_join(df, words, compute, into)
        return df.withColumn(into, compute(words, self._inline_lookup))

    @cached_property
    def _inline_lookup(self) -> Lookup | None:
        """A lookup backed by a literal, or None if the table is too large to inline.

        Spark map lookups are linear scans, so the words are hash-bucketed into many small maps.
        """
        table = (
            self._entries.select("word", "entry", F.hash("word"))
            .limit(self._inline_limit + 1)
            .toArrow()
        )
        if table.num_rows > self._inline_limit:
            return None
        mask = (1 << table.num_rows.bit_length()) - 1
        buckets: list[dict] = [{} for _ in range(mask + 1)]
        for word, entry, word_hash in zip(*table.to_pydict().values()):
            buckets[word_hash & mask][word] = entry
        schema = ArrayType(
            MapType(StringType(), self._entries.schema["entry"].dataType)
        )
        bucket_maps = from_json(
            lit(json.dumps([bucket or None for bucket in buckets])), schema
        )
        return lambda word, _: bucket_maps[F.hash(word).bitwiseAND(mask)][word]

    def _apply_by_join(
        self,
        df: DataFrame,
        words: Column,
        compute: Callable[[Column, Lookup], Column],
        into: str,
    ) -> DataFrame:
        """Look up each distinct token array once. Its hash is the join key, so rows need no unique id."""
        hashed = df.withColumn("_words", words).withColumn(
            "_digest", sha2(to_json("_words"), 256)
        )
        exploded_words = hashed.dropDuplicates(["_digest"]).select(
            "_digest", posexplode_outer("_words").alias("position", "word")
        )
        entries = (
            join_lookup(
                exploded_words,
                self._entries.distinct(),
                "word",
                spread_by=["_digest"],
                how="left",
            )
            .groupBy("_digest")
            .agg(
                sort_array(collect_list(struct("position", "entry")))["entry"].alias(
                    "_entries"
                )
            )
        )
        return (
            join_lookup(hashed, entries, "_digest", spread_by=df.columns, how="left")
            .withColumn(
                into,
                compute(col("_words"), lambda _, position: col("_entries")[position]),
            )
            .select(*dict.fromkeys([*df.columns, into]))
        )
