"""Pre-tokenization for byte-level BPE: special token matching, normalization and word splitting."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


class Pretokenizer:
    """A pre-tokenizer loaded from a `tokenizers` JSON file, with two optimizations where the tokenizer allows them.

    `seams` marks the byte pairs between which text can be split without changing its tokens, and plain Latin
    words use a lookup-table fast path. All other input falls back to the library's own pipeline.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        _validate_bpe_settings(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special_ids = {
            token.content: token_id
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._plain_symbols = self._find_plain_symbols()
        self.seams = self._find_seams()

    def split(self, text: str) -> Iterator[str | int]:
        """Yield words in the tokenizer's byte-level alphabet and the ids of special tokens, in text order."""
        if self._plain_symbols and _PLAIN_WORD.fullmatch(text):
            yield text.translate(self._plain_symbols)
            return
        for segment in self._specials.split(text):
            if segment in self._special_ids:
                yield self._special_ids[segment]
            else:
                yield from self._library_words(segment)

    def _library_words(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _find_plain_symbols(self) -> dict[int, str] | None:
        symbols = {
            ord(character): "".join(self._library_words(character))
            for character in f" {_LATIN_LETTERS}"
        }
        probe = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        matches_library = self._library_words(probe) == [probe.translate(symbols)]
        return (
            symbols
            if matches_library
            and not any(map(_PLAIN_WORD.fullmatch, self._special_ids))
            else None
        )

    def _find_seams(self) -> np.ndarray:
        pretokenize = self._library_words
        boundaries = np.zeros((256, 256), bool)
        for delimiter in string.whitespace + string.punctuation.replace("'", ""):
            if pretokenize(f"ab{delimiter}cd") == pretokenize("ab") + pretokenize(
                f"{delimiter}cd"
            ):
                is_discarded = delimiter.isspace() and not pretokenize(delimiter)
                boundaries[
                    (
                        slice(None)
                        if is_discarded
                        else list(string.ascii_letters.encode())
                    ),
                    ord(delimiter),
                ] = True
        for special_token in self._special_ids:
            for pair in pairwise(special_token.encode()):
                boundaries[pair] = False
        return boundaries


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    if "merges" not in model or not set(ByteLevel.alphabet()) <= model["vocab"].keys():
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    token_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if settings["normalizer"] else []),
    ]
    unsupported += [
        name
        for name in token_flags
        if any(token[name] for token in settings["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
