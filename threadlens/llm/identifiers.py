"""Detect personal identifiers (PII) in text: email and IP addresses, card and phone numbers, and listed names."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    coalesce,
    concat,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    sequence,
    split,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from threadlens.functions.arrays import let, make_struct
from threadlens.llm.text_spans import find_matches

# Unicode letters, combining marks and digits, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class Detector:
    """Detects one `kind` of protected entity using a Java regular expression.

    `identify` normalizes a match so that mentions of the same entity compare equal, or returns null if it is invalid.
    """

    kind: str
    pattern: str
    identify: Callable[[Column], Column] = lower


def _normalize_ip_address(match: Column) -> Column:
    octets = split(match, r"\.").cast("array<double>")
    return when(array_max(octets) <= 255, octets.cast("string"))


def _normalize_card_number(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def luhn_value(position: Column) -> Column:
            weighted = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return when(weighted > 9, weighted - 9).otherwise(weighted)

        positions = sequence(lit(1), length(digits))
        return (
            aggregate(
                positions, lit(0), lambda acc, position: acc + luhn_value(position)
            )
            % 10
            == 0
        )

    return let(
        _extract_digits(match, 13, 19), lambda digits: when(passes_luhn(digits), digits)
    )


def _normalize_phone_number(match: Column) -> Column:
    return _extract_digits(match, 9, 15)


def _extract_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    digits = regexp_replace(match, "[^0-9]", "")
    return when(length(digits).between(min_digits, max_digits), digits)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and
# stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _normalize_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _normalize_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number),
)


def build_name_detector(kind: str, entities: Iterable[str | Sequence[str]]) -> Detector:
    """Build a detector for custom entities, each given as a single name or a sequence of aliases.

    Names match as whole words, longest first, regardless of case and spacing. Mentions of any alias count as evidence
    for the same entity. The list is embedded in the query plan, so it suits hundreds of names rather than millions.
    """
    canonical_names: dict[str, str] = {}
    for entity in entities:
        names = [
            " ".join(name.lower().split())
            for name in ([entity] if isinstance(entity, str) else entity)
        ]
        for name in names:
            if not name or canonical_names.setdefault(name, names[0]) != names[0]:
                raise ValueError(
                    f"the name {name!r} is blank or belongs to two entities"
                )
    if not canonical_names:
        raise ValueError("a detector needs at least one name")
    name_patterns = (
        r"\s++".join(map(re.escape, name.split()))
        for name in sorted(canonical_names, key=len, reverse=True)
    )
    pattern = f"(?iU)(?<![{WORD_CHARACTERS}])(?:{'|'.join(name_patterns)})(?![{WORD_CHARACTERS}])"

    def normalize_name(match: Column) -> Column:
        name = lower(regexp_replace(match, r"(?U)\s+", " "))
        alias_map = map_from_arrays(
            lit(list(canonical_names)), lit(list(canonical_names.values()))
        )
        return coalesce(try_element_at(alias_map, name), name)

    return Detector(kind, pattern, normalize_name)


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the `kind`, `start`, `end` and hashed `entity` of every mention, ordered by detector and then by start.

    Each detector finds its leftmost matches independently, so kinds may overlap. Rejected matches are not rescanned.
    """

    def find_mentions(detector: Detector) -> Column:
        def to_mention(match: Column) -> Column:
            def build_struct(normalized: Column) -> Column:
                entity = xxhash64(lit(detector.kind), normalized)
                mention = make_struct(
                    kind=detector.kind,
                    start=match["start"],
                    end=match["end"],
                    entity=entity,
                )
                return when(normalized.isNotNull(), mention)

            return let(detector.identify(match["value"]), build_struct)

        return array_compact(
            transform(find_matches(text, detector.pattern), to_mention)
        )

    return concat(*map(find_mentions, detectors))
