"""Naive pure-Python reference implementations of the text rules and file reader, used to verify the Spark versions."""

from __future__ import annotations

import csv
import io
import math
import re
import string
import unicodedata
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from threadlens.functions.sentiment import IDIOMS, SOFTENING_PHRASES, SentimentRules
from threadlens.sources.listing_files import RAW_COLUMNS

_LISTING_FILE_PATTERN = re.compile(
    r"forum_(latest|this_week|this_month|all_time)(_comments)?_data\.csv"
)


def clean(text: str | None) -> str:
    words = []
    for word in (text or "").lower().split():
        before, _, after = word.partition("http")
        word_chars = (
            char for char in (before if after else word) if _is_word_character(char)
        )
        words.append("".join(word_chars))
    return " ".join(filter(None, words))


def _is_word_character(char: str) -> bool:
    return (
        char == "_"
        or unicodedata.category(char)[0] == "L"
        or unicodedata.category(char) in ("Nl", "No")
    )


def sentiment(
    text: str | None, lexicon: Mapping[str, tuple[str, str]], rules: SentimentRules
) -> tuple[float, ...]:
    """Return the (compound, pos, neg, neu) sentiment scores."""
    if not text:
        return 0.0, 0.0, 0.0, 1.0
    tokens = text.split()
    if rules.emphasis:
        tokens = [
            word if word.lower() in lexicon else word.strip(string.punctuation)
            for word in tokens
        ]
    tokens = [word for word in tokens if len(word) > 1]
    if not tokens:
        return 0.0, 0.0, 0.0, 0.0

    positions = [
        tokens.index(word) if rules.first_context else i
        for i, word in enumerate(tokens)
    ]
    valences = [_word_valence(tokens, i, lexicon, rules) for i in positions]
    but_index = next(
        (i for i, word in enumerate(tokens) if word.lower() == "but"), None
    )
    if but_index is not None:
        valences = [
            value * (0.5 if i < but_index else 1.5 if i > but_index else 1)
            for i, value in enumerate(valences)
        ]

    total = round(sum(valences), 11)
    pos = round(sum(value + 1 for value in valences if value > 0), 11)
    neg = round(sum(1 - value for value in valences if value < 0), 11)
    if rules.emphasis:
        emphasis = 0.292 * min(text.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
            text.count("?"), 0.96
        )
        total += math.copysign(emphasis, total) if total else 0
        pos, neg = pos + emphasis * (pos > neg), neg + emphasis * (neg > pos)
    shares = [
        part / (pos + neg + valences.count(0)) for part in (pos, neg, valences.count(0))
    ]
    if rules.share_decimals is not None:
        shares = [round(share, rules.share_decimals) for share in shares]
    return round(total / math.sqrt(total * total + 15), 4), *shares


def _word_valence(
    tokens: list[str],
    index: int,
    lexicon: Mapping[str, tuple[str, str]],
    rules: SentimentRules,
) -> float:
    def word_at(offset: int) -> str:
        return (
            tokens[index + offset].lower() if 0 <= index + offset < len(tokens) else ""
        )

    def lexicon_entry_at(offset: int) -> tuple[str, float]:
        kind, valence = lexicon.get(word_at(offset), ("plain", "0"))
        return kind, float(valence)

    def caps_boost_at(offset: int) -> float:
        return 0.733 * (
            rules.emphasis
            and tokens[index + offset].isupper()
            and not all(map(str.isupper, tokens))
        )

    def phrase_at(first: int, last: int) -> str:
        return " ".join(map(word_at, range(first, last + 1)))

    kind, score = lexicon_entry_at(0)
    if kind != "sentiment" or (rules.phrases and phrase_at(0, 1) == "kind of"):
        return 0.0
    score += math.copysign(caps_boost_at(0), score)
    for distance, decay in [(1, 1), (2, 0.95), (3, 0.9)][:index]:
        kind, valence = lexicon_entry_at(-distance)
        if kind == "sentiment":
            continue
        if kind == "degree":
            score += (
                (valence + caps_boost_at(-distance)) * decay * (-1 if score < 0 else 1)
            )
        is_never_so = rules.phrases and phrase_at(-distance, 1 - distance) in (
            "never so",
            "never this",
        )
        if distance == 2 and is_never_so:
            score *= 1.5
        elif distance == 3 and (
            is_never_so or (rules.phrases and word_at(-1) in ("so", "this"))
        ):
            score *= 1.25
        elif kind == "negator" or (rules.phrases and "n't" in word_at(-distance)):
            score *= -0.74
        if distance == 3 and rules.phrases:
            for span in [
                (-3, -2),
                (-3, -1),
                (-2, -1),
                (-2, 0),
                (-1, 0),
                (0, 1),
                (0, 2),
            ]:
                score = IDIOMS.get(phrase_at(*span), score)
            score -= 0.293 * (
                phrase_at(-3, -2) in SOFTENING_PHRASES
                or phrase_at(-2, -1) in SOFTENING_PHRASES
            )
    return (
        score * -0.74
        if rules.phrases
        and word_at(-1) == "least"
        and word_at(-2) not in ("at", "very")
        else score
    )


def file_kind(path: str) -> str:
    match = _LISTING_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    return "ignored" if match is None else "comments" if match[2] else "posts"


def parse_csv_rows(content: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ]


def parse_listing_records(files: Mapping[str, str], kind: str) -> list[dict]:
    """Parse files of the given kind into typed records, ordered by path and row position."""
    records = []
    for path in sorted(path for path in files if file_kind(path) == kind):
        header, *data_rows = parse_csv_rows(files[path]) or [[]]
        for row in data_rows:
            cells = {name: cell for name, cell in zip(header, row) if cell}
            record = {
                name: _cast_cell(cells.get(name), data_type)
                for name, data_type in RAW_COLUMNS[kind].items()
            }
            has_epoch = "created_utc" in header
            record |= {
                "path": path,
                "listing": _LISTING_FILE_PATTERN.search(path)[1],
                "author": None if record["author"] == "None" else record["author"],
                "created_datetime": (
                    _from_epoch(record["created_utc"])
                    if has_epoch
                    else _from_iso(cells)
                ),
                "has_epoch": has_epoch,
            }
            records.append(record)
    return records


def deduplicate_by_id(records: list[dict]) -> list[dict]:
    return list({record["id"]: record for record in reversed(records)}.values())


def _cast_cell(cell: str | None, data_type: str) -> object:
    if cell is None or data_type == "string":
        return cell
    if data_type == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    try:
        number = float(cell)
    except ValueError:
        return None
    if data_type == "double":
        return number if math.isfinite(number) else None
    return int(number) if number.is_integer() else None


def _from_epoch(seconds: float | None) -> datetime | None:
    if seconds is None or abs(seconds) > 9223372036:
        return None
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def _from_iso(cells: Mapping[str, str]) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(cells.get("created_datetime", ""))
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
