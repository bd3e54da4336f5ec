"""Vectorized word spans and 64-bit word hashes. A word is a run of bytes without ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from threadlens.llm.tasks import byte_view

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 128


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a permutation of uint64 values whose only fixed point is zero."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def deterministic_random(count: int) -> np.ndarray:
    """Return pseudorandom uint64 values that are stable across processes and library versions."""
    return splitmix64_mix(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO)


def padded_byte_view(
    texts: pa.Array, padding: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a `byte_view` with `padding` spaces before each text, so words never cross text boundaries."""
    empty = pa.scalar("", texts.type)
    spaces = pa.scalar(" " * padding, texts.type)
    return byte_view(pc.binary_join_element_wise(empty, texts, spaces))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[0::2], boundaries[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span, vectorized across spans in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64_mix(
        lengths.astype(np.uint64) * _GOLDEN_RATIO
        ^ blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        block = blocks[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        hashes[pending] = splitmix64_mix(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and each text's offset into the hash array."""
    data, offsets = padded_byte_view(pc.ascii_lower(texts))
    starts, ends = word_spans(data)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
