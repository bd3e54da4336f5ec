"""Removing personal data, and the words that would give it away (Sánchez and Batet 2016), in built-in functions only.

Masking an address helps little while the text still names the one street or surname that always goes with it.
Knowing an entity c is worth IC(c) = -log p(c), and a term t tells PMI(c; t) = log p(c | t) / p(c) of that. Both are
estimated from the documents of the whole corpus. A term whose share of the entity's information reaches a
threshold is replaced by its nearest generalisation that tells less, or removed if there is none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substring,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
)

from threadlens.functions.arrays import let, make_struct
from threadlens.llm.components import NARROW_ROWS_PER_SHARD, salted_join
from threadlens.llm.identifiers import (
    DETECTORS,
    WORD_CHARACTERS,
    Detector,
    find_identifiers,
)
from threadlens.llm.tasks import select_ids_and_texts
from threadlens.llm.text_spans import (
    slice_chunks,
    find_matches,
    split_into_chunks,
    outermost_spans,
    replace_spans,
)
from threadlens.operators.joins import might_match, prefilter
from threadlens.scratch import materialize

TERM = "term"
REMOVED = "[removed]"

_TERM = f"[{WORD_CHARACTERS}]++"
_BETWEEN_TERMS = f"[^{WORD_CHARACTERS}]++"


def first_letters(term: Column, kept: int = 3) -> Column:
    """Generalises a name or a postcode to all that begin alike. A short term has no such form."""
    return when(length(term) > kept, concat(substring(term, 1, kept), lit("*")))


def make_term_generaliser(parents: Mapping[str, str]) -> Callable[[Column], Column]:
    """Generalises by a taxonomy that gives terms their next broader one. It travels with the plan."""
    lowered = {term.lower(): parent.lower() for term, parent in parents.items()}

    def generalise(term: Column) -> Column:
        sides = (
            lit(list(side)).cast("array<string>")
            for side in (lowered, lowered.values())
        )
        return try_element_at(map_from_arrays(*sides), term)

    return generalise


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and how much a term may tell about it.

    Attributes:
        threshold: The share of an entity's information at which a term discloses it. At 1 the term has to
            determine the entity; lower values remove more.
        window: A term occurs with an entity if it lies within so many code points of a mention.
        min_contexts: In how many different surroundings the two must occur together. Any rare word seems to
            determine what it once stood beside, and copies of that passage are no further evidence.
        generalise: Gives a lower-case term's broader term, or null. See `broader_terms` for a taxonomy.
        levels: How often a term may be generalised. A broader term counts as occurring wherever one up to so many
            levels below it does. With 0, disclosing terms are always removed.
        everywhere: Whether a disclosing term also goes from texts that do not mention its entity. That suits a
            secret such as a diagnosis, which its drug gives away in any text.
    """

    detectors: tuple[Detector, ...] = DETECTORS
    threshold: float = 0.8
    window: int = 200
    min_contexts: int = 2
    generalise: Callable[[Column], Column] = first_letters
    levels: int = 1
    everywhere: bool = False


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """`doc_id`, the sanitised `text`, and the `spans` of the original that it lacks, for every row.

    A span has a `kind`, a `start` and `end` in code points, and its `replacement`. All mentions of entities come
    first, by detector and then by start. Those of kind 'term' follow: each occurrence outside the mentions of a
    term that discloses one of this text's entities. Its replacement discloses none of them. A text that mentions no
    entity is left as it is, unless the policy applies `everywhere`.

    A null text counts as an empty one, and texts of any length are read whole. Where spans coincide, the first one
    gives the replacement. Every row gives one row, also with a null or repeated id, and an empty table an empty
    one. Only texts with a disclosing term are shuffled.
    """
    texts = _with_digests(docs)
    surroundings = _extract_entity_contexts(texts, policy)
    replacements = _build_replacements(
        texts, surroundings, _compute_disclosures(texts, surroundings, policy), policy
    )
    texts = might_match(replacements.select("digest"), texts, "suspect")
    suspects = salted_join(
        texts.filter("suspect"), replacements, "digest", ["doc_id"], "left"
    )
    texts = suspects.unionByName(
        texts.filter(~col("suspect")), allowMissingColumns=True
    )

    def replaced(span: Column, kind: Column | str, replacement: Column) -> Column:
        return make_struct(
            kind=kind, start=span["start"], end=span["end"], replacement=replacement
        )

    def masked(mention: Column) -> Column:
        return replaced(
            mention, mention["kind"], concat(lit("["), mention["kind"], lit("]"))
        )

    def generalised(term: Column) -> Column:
        return replaced(
            term, TERM, try_element_at("replacements", lower(term["value"]))
        )

    text = col("text")
    terms = F.filter(
        transform(find_matches(text, _TERM), generalised),
        lambda span: span["replacement"].isNotNull(),
    )
    terms = when(col("replacements").isNotNull(), terms).otherwise(array())
    found = texts.withColumn(
        "mentions", transform(find_identifiers(text, policy.detectors), masked)
    )
    found = found.withColumn("outermost", outermost_spans(concat("mentions", terms)))
    spans = concat("mentions", F.filter("outermost", lambda span: span["kind"] == TERM))
    return found.select(
        "doc_id",
        replace_spans(text, col("outermost")).alias("text"),
        spans.alias("spans"),
    )


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """The evidence behind `sanitise`: each `term` with the hashed `entity` that it discloses.

    `disclosure` is the share of the entity's information, and `broader` the term's nearest generalisation that
    does not disclose this entity, if any.
    """
    texts = _with_digests(docs)
    risky = _compute_disclosures(texts, _extract_entity_contexts(texts, policy), policy)
    above = risky.select(
        "entity",
        "term",
        posexplode(_get_ancestors(col("term"), policy)).alias("level", "broader"),
    )
    safe = above.join(
        risky.select("entity", col("term").alias("broader")),
        ["entity", "broader"],
        "left_anti",
    )
    nearest = safe.groupBy("entity", "term").agg(
        min_by("broader", "level").alias("broader")
    )
    return risky.join(nearest, ["entity", "term"], "left")


def _with_digests(docs: DataFrame) -> DataFrame:
    return select_ids_and_texts(docs).withColumn("digest", unhex(md5("text")))


def _lowercase_distinct(terms: Column) -> Column:
    return array_distinct(transform(terms, lambda term: lower(term)))


def _extract_terms(text: Column) -> Column:
    return _lowercase_distinct(regexp_extract_all(text, lit(_TERM), 0))


def _with_broader_terms(terms: Column, policy: SanitisationPolicy) -> Column:
    def extended(own: Column) -> Column:
        return array_union(
            own, array_compact(transform(own, lambda term: policy.generalise(term)))
        )

    for _ in range(policy.levels):
        terms = let(terms, extended)
    return terms


def _get_ancestors(term: Column, policy: SanitisationPolicy) -> Column:
    """A term's generalisations, the nearest first."""
    return F.slice(_with_broader_terms(array(term), policy), 2, policy.levels)


def _extract_entity_contexts(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Per distinct text and `entity` in it: the `terms` around its mentions, and the `documents` with that text."""
    # One more code point on each side shows which terms the window cuts. Those are the first and the last.
    reach = policy.window + 1
    padded = concat(lit(" " * reach), "text", lit(" " * reach))

    def described(mentions: Column) -> Column:
        def around(chunks: Column, mention: Column) -> Column:
            sides = (
                slice_chunks(chunks, start, start + reach)
                for start in (mention["start"], mention["end"] + reach)
            )
            terms = split(concat_ws(" ", *sides), _BETWEEN_TERMS)
            whole = _lowercase_distinct(
                let(terms, lambda cut: F.slice(cut, 2, size(cut) - 2))
            )
            return make_struct(
                entity=mention["entity"], start=mention["start"], terms=whole
            )

        located = let(
            split_into_chunks(padded),
            lambda chunks: transform(mentions, lambda one: around(chunks, one)),
        )
        return when(size(mentions) > 0, located)

    mentions = texts.select(
        "digest",
        inline(let(find_identifiers(col("text"), policy.detectors), described)),
    )
    merged = mentions.groupBy("digest", "entity").agg(
        sort_array(array_distinct(flatten(collect_set("terms")))).alias("terms"),
        (count("*") / size(collect_set("start"))).cast("long").alias("documents"),
    )
    return materialize(merged, "surroundings")


def _compute_disclosures(
    texts: DataFrame, surroundings: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    pairs = materialize(_count_co_occurrences(surroundings, policy), "co-occurrences")
    all_terms = texts.select(
        explode(_with_broader_terms(_extract_terms(col("text")), policy)).alias("term")
    )
    spread = (
        prefilter(all_terms, pairs.select("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )

    # PMI is the entity's information less the doubt that the term leaves. An entity in every text has none to give.
    information = log(lit(texts.count()) / col("with_entity"))
    disclosure = 1 - try_divide(log(col("with_term") / col("together")), information)
    measured = salted_join(
        pairs, spread, "term", ["entity"], rows_per_shard=NARROW_ROWS_PER_SHARD
    )
    measured = measured.select("entity", "term", disclosure.alias("disclosure"))
    return materialize(
        measured.filter(col("disclosure") >= policy.threshold), "disclosures"
    )


def _count_co_occurrences(
    surroundings: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The documents in which an `entity` and a `term` are `together`, and all `with_entity`, given enough contexts."""

    def attested(contexts: DataFrame, keys: list[str], documents: str) -> DataFrame:
        totals = contexts.groupBy(*keys).agg(
            F.sum("documents").alias(documents), count("*").alias("contexts")
        )
        return totals.filter(col("contexts") >= policy.min_contexts).drop("contexts")

    contexts = surroundings.groupBy("entity", "terms").agg(
        F.sum("documents").alias("documents")
    )
    entities = attested(contexts, ["entity"], "with_entity")
    contexts = salted_join(contexts, entities, "entity", ["terms"])
    beside = contexts.withColumn(
        "term", explode(_with_broader_terms(col("terms"), policy))
    )
    return attested(beside, ["entity", "with_entity", "term"], "together")


def _build_replacements(
    texts: DataFrame,
    surroundings: DataFrame,
    disclosures: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Per `digest` of a text, a map from the terms that it must lose to their `replacements`."""

    def replacement(term: Column) -> Column:
        safe = F.filter(
            _get_ancestors(term, policy),
            lambda broader: ~array_contains("terms", broader),
        )
        return coalesce(get(safe, 0), lit(REMOVED))

    if policy.everywhere:
        hits = _match_risky_terms(texts, disclosures.select("term").distinct(), policy)
    else:
        exposed = prefilter(
            surroundings.select("digest", "entity"), disclosures.select("entity")
        )
        exposed = materialize(exposed, "exposed")
        hits = _match_risky_terms(
            prefilter(texts, exposed.select("digest")), disclosures, policy
        )
        hits = hits.join(exposed, ["digest", "entity"], "left_semi")
    by_text = hits.groupBy("digest").agg(collect_set("term").alias("terms"))
    replacements = map_from_arrays("terms", transform("terms", replacement)).alias(
        "replacements"
    )
    return materialize(by_text.select("digest", replacements), "replacements")


def _match_risky_terms(
    texts: DataFrame, risky: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Each row of `risky` with the `digest` of every distinct text that has its `term`, or one that it generalises."""
    terms = texts.select(
        "digest",
        explode(_with_broader_terms(_extract_terms(col("text")), policy)).alias("term"),
    )
    terms = materialize(
        prefilter(terms, risky.select("term")).distinct(), "risky-terms"
    )
    return salted_join(
        terms, risky, "term", ["digest"], rows_per_shard=NARROW_ROWS_PER_SHARD
    )
