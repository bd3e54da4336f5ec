"""Tests for sanitising caller-specified entities. The illness, the drug and all texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df, with_clashing_columns
from tests.support import evaluate_expression, physical_plan
from threadlens.llm.identifiers import find_identifiers, build_name_detector
from threadlens.llm.sanitisation import SanitisationPolicy, sanitise

ILLNESS_DETECTOR = build_name_detector("illness", [("Grey Pox", "g.p.")])


def test_names_match_whole_words_ignoring_case_and_spacing(spark):
    detector = build_name_detector(
        "secret", ["grey", ("Grey Pox", "g.p."), "Éire (old)"]
    )
    texts = [
        "🙂 GREY \n pox, G.P. and grey",
        "greyer ägrey grey2 gxpx",
        "éIRE (OLD)",
        "",
    ]
    actual = evaluate_expression(
        spark, find_identifiers(col("value"), [detector]), texts
    )
    spans = [
        [(mention["start"], mention["end"]) for mention in mentions]
        for mentions in actual
    ]
    assert spans == [[(2, 12), (14, 18), (23, 27)], [], [(0, 10)], []]
    assert actual[0][0]["entity"] == actual[0][1]["entity"] != actual[0][2]["entity"]


@pytest.mark.parametrize("entities", [[], [" "], [("a", "b"), ("c", "B")]])
def test_rejects_missing_blank_and_ambiguous_names(entities):
    with pytest.raises(ValueError):
        build_name_detector("secret", entities)


def test_everywhere_policy_sanitises_disclosing_terms_in_texts_without_entity_mentions(
    spark,
):
    # The illness appears in 2 of the 3 texts that mention the drug and in 2 of 105 overall,
    # so the disclosure score is 1 - log 1.5 / log 52.5 = 0.9.
    disclosing_cases = [
        (1, "takes zorvex for grey pox", "takes zor* for [illness]"),
        (2, "G.P. and Zorvex", "[illness] and zor*"),
        (None, "takes " * 20_000 + "ZORVEX", "takes " * 20_000 + "zor*"),
    ]
    clean_rows = [
        *((i // 2, "takes zorbing for fun and rest") for i in range(10, 110)),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*(row[:2] for row in disclosing_cases), *clean_rows]
        )
    )
    result_df = sanitise(
        docs, SanitisationPolicy(detectors=(ILLNESS_DETECTOR,), everywhere=True)
    )
    expected = [
        *((doc_id, text) for doc_id, _, text in disclosing_cases),
        *((doc_id, text or "") for doc_id, text in clean_rows),
    ]
    assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)
    assert "Python" not in physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        sanitise(
            create_documents_df(spark, []),
            SanitisationPolicy(detectors=(ILLNESS_DETECTOR,), everywhere=True),
        ).collect()
        == []
    )
