"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ko mi tu ren sal dor fi qua zel the ing er on st é ü".split()

# Synthetic edge cases covering nulls, whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "İstanbul ΣΊΣΥΦΟΣ ẞ ǅ e\u0301 \u0301a ﬁ µ ª ÿ",
    "it's they'RE we'll ''s 'tis don't!'s a'b",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> <s></s><unk><0x41>",
    "tabs\tand\x0bfeeds\x0c\x1c\x85\xa0\u2003\u2028\u3000 \x00 nul \ufeff\ufffd",
    "  two   spaces ▁marks▁▁ " + " " * 37 + "end ",
    "日本語のテキスト 한국어 👩\u200d👩\u200d👧 🙂 \U0010ffff 12345 ½ ٣",
    "a" * 700 + "=" * 300 + "ab" * 300 + "<\u0338",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = "id row kept digest start length offset score items suspect flagged place result host ids leaf".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1, 30_000)),
        (51, generate_text(2, 9)),
        (51, generate_text(2, 9)),
        (None, generate_text(3, 9)),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_components(sets: dict[int, set], threshold: Fraction) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Jaccard similarity."""
    components = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and len(sets[left] & sets[right]) >= threshold * len(
            sets[left] | sets[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                key: low if label == high else label
                for key, label in components.items()
            }
    return components
