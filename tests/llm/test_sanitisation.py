"""Check sanitisation against a pure-Python reference. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql.functions import col, create_map, lit, try_element_at

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import physical_plan
from threadlens.llm import queries
from threadlens.llm.identifiers import Detector, find_identifiers
from threadlens.llm.sanitisation import (
    SanitisationPolicy,
    make_term_generaliser,
    find_disclosing_terms,
    sanitise,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def identity(kind: str, value: str) -> object:
    digits = tuple(map(int, re.findall("[0-9]", value)))
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        octets = tuple(map(int, value.split(".")))
        return max(octets) <= 255 and octets
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0 and digits
    return value.lower() if kind == "email" else 9 <= len(digits) <= 15 and digits


def find_mentions(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span(), (kind, entity_key))
        for kind, match in matches
        if (entity_key := identity(kind, match[0]))
    ]


def tokenize_with_offsets(text: str) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), match[0].lower())
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
    ]


def broader(term: str) -> str:
    return f"{term[:3]}*" if len(term) > 3 else term


def reference_disclosures(
    texts: list[str], policy: SanitisationPolicy
) -> dict[tuple, float]:
    term_doc_counts = Counter()
    entity_doc_counts = Counter()
    contexts = defaultdict(list)
    for text in texts:
        tokens, terms_by_entity = tokenize_with_offsets(text), defaultdict(set)
        term_doc_counts.update(
            {form for *_, term in tokens for form in (term, broader(term))}
        )
        for _, start, end, entity in find_mentions(text):
            for low, high in (
                (start - policy.window, start),
                (end, end + policy.window),
            ):
                window_text = (
                    text[max(low - 1, 0) : high]
                    if high == start
                    else text[low : high + 1]
                )
                offset = max(low - 1, 0) if high == start else low
                terms_by_entity[entity] |= {
                    term
                    for a, b, term in tokenize_with_offsets(window_text)
                    if low <= a + offset and b + offset <= high
                }
        entity_doc_counts.update(list(terms_by_entity))
        for entity, context_terms in terms_by_entity.items():
            for term in context_terms | set(map(broader, context_terms)):
                contexts[entity, term].append(frozenset(context_terms))
    scores = {}
    for (entity, term), pair_contexts in contexts.items():
        if len(set(pair_contexts)) >= policy.min_contexts and entity_doc_counts[
            entity
        ] < len(texts):
            pmi = math.log(
                len(pair_contexts)
                * len(texts)
                / (term_doc_counts[term] * entity_doc_counts[entity])
            )
            scores[entity, term] = pmi / -math.log(
                entity_doc_counts[entity] / len(texts)
            )
    return {pair: score for pair, score in scores.items() if score >= policy.threshold}


def reference_spans(text: str, disclosures: dict) -> list[tuple]:
    mentions = find_mentions(text)
    spans = [(kind, start, end, f"[{kind}]") for kind, start, end, _ in mentions]
    for start, end, term in tokenize_with_offsets(text):
        disclosed_entities = [
            entity for *_, entity in mentions if (entity, term) in disclosures
        ]
        if disclosed_entities and not any(
            low <= start and end <= high for _, low, high, _ in mentions
        ):
            still_discloses = any(
                (entity, broader(term)) in disclosures for *_, entity in mentions
            )
            spans.append(
                ("term", start, end, "[removed]" if still_discloses else broader(term))
            )
    return spans


def reference_rewrite(text: str, spans: list[tuple]) -> str:
    rewritten, cursor = "", 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if end > cursor:
            rewritten = rewritten + text[cursor:start] + replacement
            cursor = end
    return rewritten + text[cursor:]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"a@._+- (é🙂\n",
        "1",
        "00",
        "255",
        "256",
        "1.2.",
        "b.c",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 50 + "1.2.3.4",
        " 1.1.1.1," * 200,
    ]
    actual = (
        create_documents_df(spark, enumerate(texts))
        .select(find_identifiers(col("text")))
        .collect()
    )
    assert [[span[:3] for span in spans] for (spans,) in actual] == [
        [mention[:3] for mention in find_mentions(t)] for t in texts
    ]


@pytest.mark.parametrize(
    "policy",
    [
        SanitisationPolicy(),
        SanitisationPolicy(threshold=0.53, window=25, min_contexts=1),
    ],
)
def test_spans_and_texts_match_reference(spark, policy):
    rng = random.Random(1)
    people = [
        ("Ann@x.example", "Zyxen"),
        ("ann@X.example", "Oak"),
        ("10.0.0.7", "Annex"),
        ("+4111111111119", "Köln"),
    ]
    filler = [
        "the",
        "and",
        "wrote",
        "anne",
        "annual",
        "x",
        "🙂",
        "to",
        "\n",
        "oak,",
        "ann",
    ]

    def generate_document() -> str:
        personal_terms = [
            part
            for person in rng.sample(people, rng.choice([0, 0, 0, 1, 2]))
            for part in person
        ]
        words = (
            rng.choices(filler, k=rng.randrange(12))
            + personal_terms
            + ["zyxen"] * (rng.random() < 0.02)
        )
        return " ".join(rng.sample(words, len(words)))

    rows = [
        *make_edge_case_rows(),
        *((100 + i, generate_document()) for i in range(200)),
        *[(None, "Zyxen ann@x.example")] * 2,
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    disclosures = reference_disclosures([text or "" for _, text in rows], policy)
    spans = [reference_spans(text or "", disclosures) for _, text in rows]
    expected = [
        (doc_id, reference_rewrite(text or "", doc_spans), *doc_spans)
        for (doc_id, text), doc_spans in zip(rows, spans)
    ]
    actual = [
        (row.doc_id, row.text, *map(tuple, row.spans))
        for row in sanitise(docs, policy).collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert {"[removed]", "ann*"} <= {
        span[3] for doc_spans in spans for span in doc_spans
    }
    scores = sorted(
        row.disclosure for row in find_disclosing_terms(docs, policy).collect()
    )
    assert scores == pytest.approx(sorted(disclosures.values()))


def test_generalises_with_taxonomy_and_counts_only_distinct_contexts(spark):
    illnesses = create_map(*map(lit, ["scurvy", "illness", "flu", "illness"]))
    policy = SanitisationPolicy(
        (Detector("patient", r"P-\d+"),),
        generalise=lambda term: try_element_at(illnesses, term),
    )
    texts = [
        "P-1 has scurvy, Quill says",
        "Quill says P-1 had scurvy",
        *["P-2 likes xylophones"] * 3,
    ]
    texts += ["who has flu says who had flu"] * 40
    actual = (
        sanitise(create_documents_df(spark, enumerate(texts)), policy)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "[patient] has illness, [removed] says",
        "[removed] says [patient] had illness",
        *["[patient] likes xylophones"] * 3,
        *texts[5:],
    ]


PATIENT_DETECTORS = (Detector("patient", r"P-\d+"),)


@pytest.mark.parametrize(("levels", "nearest"), [(0, None), (1, None), (3, "illness")])
def test_generalises_term_to_nearest_safe_ancestor(spark, levels, nearest):
    parents = {
        "Scurvy": "deficiency",
        "deficiency": "illness",
        "flu": "illness",
        "illness": "state",
    }
    policy = SanitisationPolicy(
        PATIENT_DETECTORS, generalise=make_term_generaliser(parents), levels=levels
    )
    docs = create_documents_df(
        spark,
        enumerate(["P-1 has scurvy", "P-1 had Scurvy", *["who has or had flu"] * 40]),
    )
    assert (
        sanitise(docs, policy).orderBy("doc_id").first().text
        == f"[patient] has {nearest or '[removed]'}"
    )
    if nearest:
        actual = find_disclosing_terms(docs, policy).select("term", "broader").collect()
        assert dict(actual) == {"scurvy": nearest, "deficiency": nearest}


@pytest.mark.parametrize("everywhere", [False, True])
def test_replacement_does_not_disclose_another_entity(spark, everywhere):
    parents = {"oboist": "musician", "cellist": "musician"}
    policy = SanitisationPolicy(
        PATIENT_DETECTORS,
        window=20,
        generalise=make_term_generaliser(parents),
        everywhere=everywhere,
    )
    texts = [
        f"P-1 is an oboist{' ' * 30}P-2",
        "P-1 was an oboist",
        *["P-2 is a cellist", "P-2 was a cellist"] * 10,
    ]
    docs = create_documents_df(
        spark, enumerate([*texts, *["it is or was a day an age ago"] * 200])
    )
    actual = [
        " ".join(row.text.split())
        for row in sanitise(docs, policy).orderBy("doc_id").take(2)
    ]
    single_entity_replacement = "[removed]" if everywhere else "musician"
    assert actual == [
        "[patient] is an [removed] [patient]",
        f"[patient] was an {single_entity_replacement}",
    ]


def test_handles_long_runs_many_mentions_and_empty_input(spark):
    runs = " ".join(
        [
            "a" * 300_000,
            "1" * 300_000,
            "x",
            "1 " * 100_000,
            "é🙂𝐀" * 50_000,
            "é𝐀" * 50_000,
            "b@c",
        ]
    )
    texts = [
        f"{runs}{'.d' * 100_000}",
        "".join(f"é u{i}@x.example 12," for i in range(20_000)),
    ]
    actual = (
        sanitise(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        f"{runs[:-3]}[email]",
        "é [email] 12," * 20_000,
    ]
    assert sanitise(create_documents_df(spark, [])).collect() == []


def test_personal_data_query_reports_all_spans_without_python_workers(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    disclosures = reference_disclosures(
        [doc["text"] or "" for doc in docs], SanitisationPolicy()
    )
    expected = []
    for doc in docs:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in reference_spans(doc["text"] or "", disclosures)
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        digest = hashlib.sha256(",".join(spans[: sum(counts)]).encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, ",".join(spans)))
    result_df = queries.personal_data(spark, str(data_root / "sf0.01"))
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
