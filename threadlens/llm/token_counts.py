"""Compute byte-pair encoding (BPE) token counts by counting merges instead of producing token ids."""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadlens.llm.pretokens import Pretokenizer
from threadlens.llm.tasks import (
    Columns,
    select_ids_and_texts,
    map_slices,
    lengths_to_offsets,
    broadcast_with_code,
)
from threadlens.llm.word_memo import MEMO_SLICE_SIZE, WordMemo, split_at_boundaries


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using a byte-level BPE file from the tokenizers library.

    No BOS or EOS token is added, and a special token's string inside a text counts as one token. Null and empty
    texts have zero tokens, and texts are never truncated. Rows are processed independently, so null or duplicate
    ids pass through and empty input gives empty output. No shuffle is required.
    """
    counter = broadcast_with_code(docs.sparkSession, TokenCounter(tokenizer_path))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            counter.value.count(batch["text"]),
        )

    return map_slices(
        select_ids_and_texts(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        MEMO_SLICE_SIZE,
    )


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count BPE merges, always applying the lowest-ranked adjacent pair first and the leftmost on a tie.

    The symbols form a doubly linked list with an empty sentinel at each end, and mergeable pairs are kept in a
    heap. Entries made stale by a neighbouring merge are detected by rechecking their rank when popped.
    """
    symbols = ["", *symbols, ""]
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merge_count += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return merge_count


class TokenCounter:
    """Count tokens using only BPE merge ranks: a word's token count is its symbol count minus its merge count."""

    def __init__(self, path: str):
        self._pretokenizer = Pretokenizer(path)
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._memo = WordMemo(pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        parts, offsets = split_at_boundaries(texts, self._pretokenizer.seams)
        return np.diff(
            lengths_to_offsets(self._memo.values(parts, self._count_part).to_numpy())[
                offsets
            ]
        )

    def _count_part(self, part: str) -> int:
        count = 0
        for word in self._pretokenizer.split(part):
            if isinstance(word, int):
                count += 1
            else:
                count += len(word) - count_merges(
                    [*word[:-1], word[-1] + self._word_end], self._ranks
                )
        return count
