"""Detect text that is not in any known language.

A classifier distributes its probability over the languages it knows, so it assigns one even to an unknown script or
a hex dump. Such text can be detected because few of its letter trigrams occur in any known language.
"""

from __future__ import annotations

import numpy as np

from threadlens.llm.tasks import lengths_to_offsets

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])

# Fraction of a language's trigram occurrences to cover. The rarest trigrams are mostly names, codes and noise.
_TRIGRAM_COVERAGE = 0.98

# A text must reach this fraction of the median match rate of held-out text in its language.
_THRESHOLD_FACTOR = 0.65

# Pseudocount of matching trigrams added to every text, since very short texts provide little evidence.
_SMOOTHING_COUNT = 3


class Familiarity:
    """Trigram filter fitted on text samples, given as bytes, per-sample offsets and integer language labels.

    Each language's threshold is calibrated on a held-out half of the samples, using trigrams from the other half.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        num_languages: int,
    ):
        trigrams, bounds = _letter_trigrams(data, offsets)
        sizes = np.diff(bounds)
        is_held_out = np.arange(len(labels)) % 2 == 1
        trigram_labels = np.repeat(labels, sizes)
        is_train = np.repeat(~is_held_out, sizes)
        match_rates = _count_matches(
            _build_trigram_bitset(trigrams[is_train], trigram_labels[is_train]),
            trigrams,
            bounds,
        ) / np.maximum(sizes, 1)
        by_language = (
            match_rates[is_held_out & (sizes > 0) & (labels == label)]
            for label in range(num_languages)
        )
        self._bars = np.array(
            [
                _THRESHOLD_FACTOR * np.median(rates) if len(rates) else 0
                for rates in by_language
            ]
        )
        self._bits = _build_trigram_bitset(trigrams, trigram_labels)

    def accepts(
        self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return whether each full text meets the trigram match threshold for its given language."""
        trigrams, bounds = _letter_trigrams(data, offsets)
        return _count_matches(
            self._bits, trigrams, bounds
        ) + _SMOOTHING_COUNT >= self._bars[labels] * (
            np.diff(bounds) + _SMOOTHING_COUNT
        )


def _letter_trigrams(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-packed trigram centred on each letter byte, and each text's offset into the trigrams."""
    padded = np.insert(data, offsets, ord(" "))
    letter_indices = np.flatnonzero(_IS_LETTER[padded])
    padded_u32 = padded.astype(np.uint32)
    trigrams = (padded_u32[:-2] << 16 | padded_u32[1:-1] << 8 | padded_u32[2:])[
        letter_indices - 1
    ]
    return trigrams, np.searchsorted(letter_indices, offsets + np.arange(len(offsets)))


def _build_trigram_bitset(trigrams: np.ndarray, labels: np.ndarray) -> np.ndarray:
    bitset = np.zeros(1 << 21, np.uint8)
    for label in np.unique(labels):
        distinct, counts = np.unique(trigrams[labels == label], return_counts=True)
        order = np.argsort(-counts, kind="stable")
        frequent = distinct[order][
            lengths_to_offsets(counts[order])[:-1] < _TRIGRAM_COVERAGE * counts.sum()
        ]
        np.bitwise_or.at(bitset, frequent >> 3, (1 << (frequent & 7)).astype(np.uint8))
    return bitset


def _count_matches(
    bitset: np.ndarray, trigrams: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(bitset[trigrams >> 3] >> (trigrams & 7) & 1)[bounds]
    )
