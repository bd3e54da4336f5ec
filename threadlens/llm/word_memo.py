"""Per-word tokenization cache. Most words in a corpus are repeats, so each distinct word is tokenized once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.llm.tasks import SLICE_SIZE, byte_view

# Process whole batches, because the cached words are rehashed for every slice.
MEMO_SLICE_SIZE = 4 * SLICE_SIZE

_WORDS_PER_CALL = 4096


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def split_at_boundaries(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts between bytes a and b where `boundary_table[a, b]` is set. Return the parts and per-text offsets."""
    data, offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return parts, np.searchsorted(starts, offsets.astype(np.int32))


class WordMemo:
    """Cache of one value per word, backed by Arrow arrays of at most `max_bytes`.

    When full, it retains the earliest three quarters of its entries, which include the frequent words. The cache
    contents affect only performance, never results.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int = 16 << 20):
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)
        self._max_bytes = max_bytes

    def values(self, words: pa.Array, compute: Callable[[str], object]) -> pa.Array:
        """Return the value for each word, calling `compute` only on cache misses."""
        n_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words = encoded.dictionary
        # Release the dictionary encoding's hash table, by far the largest allocation here.
        pa.default_memory_pool().release_unused()
        misses = (
            self._words[i : i + _WORDS_PER_CALL]
            for i in range(n_cached, len(self._words), _WORDS_PER_CALL)
        )
        new_values = [
            pa.array([compute(word) for word in batch.to_pylist()], self._values.type)
            for batch in misses
        ]
        self._values = pa.concat_arrays([self._values, *new_values])
        result = self._values.take(encoded.indices[n_cached:])
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
        return result
