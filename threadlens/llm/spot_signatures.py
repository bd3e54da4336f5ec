"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke 2008), in built-in functions only.

Common words such as articles occur all over running text but hardly in menus and adverts. A signature is
one such anchor with the chain of content words after it, so a fingerprint describes the prose of a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    arrays_overlap,
    ceil,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    sequence,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from threadlens.functions.arrays import let
from threadlens.llm.linking import (
    filter_shared_buckets,
    find_similarity_components,
    with_components,
    with_representatives,
)
from threadlens.llm.prefix_filter import build_prefixes
from threadlens.operators.joins import prefilter
from threadlens.scratch import materialize

# Articles and common auxiliary verbs of English, German, French and Spanish, a line for each.
ANCHORS = """
    a an the is are was were be been has have had can will
    der die das den dem ein eine ist sind war hat wird
    le la les un une des du est sont
    el los las una unos es son
""".split()

# The other function words of those languages: conjunctions, prepositions and pronouns. Chains skip them.
FUNCTION_WORDS = """
    and as at but by for from he i in it not of on or she that they this to we with you
    als auch auf aus bei er für im mit nicht sich sie und von zu
    au avec ce dans de elle en et il ne ou par pas pour que qui sur
    al con del lo no o para por se su y
""".split()

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """A chain takes every `distance`-th content word after an anchor, `chain_length` times.

    Lists, code and other languages have none of the `anchors`. So one content word in `content_anchors` is an
    anchor too, wherever it stands; the hash of its signature decides which.
    """

    anchors: tuple[str, ...] = tuple(ANCHORS)
    skipped: tuple[str, ...] = tuple(FUNCTION_WORDS)
    distance: int = 1
    chain_length: int = 2
    content_anchors: int = 2


def spot_signatures(
    text: Column, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """The sorted, distinct 64-bit signatures of a whole text, in time linear in its words but for the sorting.

    One rule holds at every length. Case and punctuation do not count, and a chain is cut short where the text
    ends. The opening and the closing words are a spot each, and a text without words is its own signature, so
    only null and empty texts have none.
    """

    def is_common(word: Column) -> Column:
        return word.isin(*spots.anchors, *spots.skipped)

    def signature(anchor: Column, words: Column, first: Column) -> Column:
        chain = (
            get(words, first + link * spots.distance - 1)
            for link in range(1, spots.chain_length + 1)
        )
        return xxhash64(anchor, *chain)

    def at_common_words(words: Column, content: Column) -> Column:
        def spot(position: Column, common_before: Column) -> Column:
            next_content = position - common_before
            has_chain = words[position].isin(*spots.anchors) & (
                next_content + spots.distance <= F.size(content)
            )
            return when(has_chain, signature(words[position], content, next_content))

        common_positions = F.filter(
            sequence(lit(0), F.size(words) - 1), lambda at: is_common(words[at])
        )
        return array_compact(transform(common_positions, spot))

    def at_content_words(content: Column) -> Column:
        everywhere = transform(
            content, lambda word, at: signature(word, content, at + 1)
        )
        return F.filter(everywhere, lambda one: one % spots.content_anchors == 0)

    def at_ends(words: Column) -> Column:
        length = least(F.size(words), lit(spots.chain_length + 1))
        return array(
            xxhash64(F.slice(words, 1, length)),
            xxhash64(F.slice(words, -length, length)),
        )

    def of_words(words: Column) -> Column:
        def at_spots(content: Column) -> Column:
            return concat(
                at_common_words(words, content),
                at_content_words(content),
                at_ends(words),
            )

        found = let(F.filter(words, lambda word: ~is_common(word)), at_spots)
        return (
            when(F.size(words) > 0, found)
            .when(text != "", array(xxhash64(text)))
            .otherwise(array())
        )

    return sort_array(
        array_distinct(
            let(array_remove(split(lower(text), _NON_WORD_PATTERN), ""), of_words)
        )
    )


def fingerprint(signatures: Column) -> Column:
    """Signatures as text, in hexadecimal and separated by spaces. Equal texts have equal fingerprints."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def jaccard_similarity(
    signatures: Column, others: Column, at_least: float = 0.0
) -> Column:
    """The Jaccard similarity of two columns of signatures, or 0 if it is below `at_least`. Two empty sets have 1.

    Given a threshold, sets are intersected only if their length partitions adjoin and their prefixes meet.
    """
    sizes = F.size(signatures), F.size(others)

    def from_overlap(overlap: Column) -> Column:
        similarity = overlap / (sum(sizes) - overlap)
        return when(similarity >= at_least, similarity).otherwise(0.0)

    def prefix(ordered: Column) -> Column:
        return F.slice(
            ordered, 1, F.size(ordered) - ceil(F.size(ordered) * at_least - 1e-9) + 1
        )

    may_match = least(*sizes) > 0
    if at_least:
        one, other = (_length_partition(size, at_least) for size in sizes)
        may_match &= (F.abs(one - other) <= 1) & arrays_overlap(
            prefix(signatures), prefix(others)
        )
    exact = let(F.size(array_intersect(signatures, others)), from_overlap)
    return when(greatest(*sizes) == 0, 1.0).when(may_match, exact).otherwise(0.0)


def compare_signatures(
    rows: DataFrame, own: str, others: Sequence[str], at_least: float = 0.05
) -> DataFrame:
    """Adds `near_<other>`, the `likeness` of the `own` column of `spot_signatures` to each of the `others`.

    Below `at_least` texts share only stock phrases, and it is 0. All these columns become their `fingerprint`.

    Null and empty texts have the empty fingerprint. Rows are independent, so repeated ones pass through and an
    empty table gives an empty one. Other columns stay, unless they have one of the new names.
    """
    near = {
        f"near_{other}": jaccard_similarity(col(own), col(other), at_least)
        for other in others
    }
    return rows.withColumns(near).withColumns(
        {name: fingerprint(col(name)) for name in (own, *others)}
    )


def cluster_by_signatures(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """`doc_id`, `n_signatures` and `class_id`: the smallest id reached through likenesses of at least `threshold`.

    The result is exact. Sets are partitioned by length, since only those in the same or neighbouring
    partitions can match, and indexed under their rarest signatures, of which a match must share one.

    Null and empty texts match nothing, and texts of any length are read whole. Every row gives one row:
    repeated rows get the same class, and rows with a null id a null one. An empty table gives an empty one.
    """
    signed = docs.select(
        col("doc_id").cast("long"), spot_signatures(col("text"), spots).alias("items")
    )
    signed = materialize(signed, "spot-signatures")
    takes_part = col("doc_id").isNotNull() & (F.size("items") > 0)
    digest = when(takes_part, unhex(md5(col("items").cast("string"))))
    described = signed.select(
        "doc_id",
        F.size("items").cast("long").alias("n_signatures"),
        digest.alias("digest"),
    )
    represented = materialize(
        with_representatives(materialize(described, "set-digests")), "represented"
    )
    copies = represented.filter(col("doc_id") != col("id")).select("doc_id")
    sets = materialize(
        signed.filter(takes_part)
        .join(copies, "doc_id", "left_anti")
        .toDF("id", "items"),
        "spot-sets",
    )
    members = filter_shared_buckets(
        materialize(_build_postings(sets, threshold), "spot-postings")
    )
    classes = find_similarity_components(
        members,
        materialize(prefilter(sets, members.select("id")), "suspect-sets"),
        threshold,
    )
    return with_components(represented, classes).select(
        "doc_id", "n_signatures", col("component").alias("class_id")
    )


def _build_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """The pruned inverted index: a `bucket` is a signature within a length partition."""
    indexed = build_prefixes(sets, threshold).select(
        "id", "size", explode("prefix").alias("item")
    )
    partition = _length_partition(col("size"), threshold)
    buckets = array(xxhash64("item", partition), xxhash64("item", partition + 1))
    return indexed.select(explode(buckets).alias("bucket"), "id")


def _length_partition(size: Column, threshold: float) -> Column:
    """Similarity cannot exceed the ratio of two lengths, so only equal or neighbouring partitions can match."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    return floor(log(size) / (1e-9 - math.log(threshold)))
