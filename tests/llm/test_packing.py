from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from threadlens.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from threadlens.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from threadlens.llm.word_memo import resolve_tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count over all item orderings, using dynamic programming over subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        predecessors = (
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        candidates = (
            (bins, used + size) if used + size <= capacity else (bins + 1, size)
            for (bins, used), size in predecessors
        )
        best.append(min(candidates))
    return best[-1][0]


def test_search_finds_optimum_where_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 100), (20, 50), (15, 45), (25, 60)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(6, 10))]
        bins = pack_bins(sizes, 100, max_steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert lower_bound(sizes, 100) <= len(bins) == optimal_bin_count(sizes, 100)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert num_improved >= 10


@pytest.mark.parametrize("steps", [0, 50, 200_000])
def test_step_limited_search_packs_all_items(steps):
    rng = random.Random(1)
    sizes = [rng.randint(900, 1900) for _ in range(3000)]
    bins = pack_bins(sizes, 4096, steps)
    best_fit_bins = best_fit_decreasing(sizes, 4096)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 4096
    assert len(bins) <= len(best_fit_bins) - (steps > 50)


def test_large_pool_reaches_lower_bound_that_best_fit_misses():
    rng = random.Random(2)
    sizes = [min(4096, int(rng.lognormvariate(7, 0.4))) for _ in range(3000)]
    assert (
        len(pack_bins(sizes, 4096, 120_000))
        == lower_bound(sizes, 4096)
        < len(best_fit_decreasing(sizes, 4096))
    )


def test_pack_bins_handles_empty_input_and_equal_sizes():
    assert pack_bins([], 10, 100) == []
    assert pack_bins([10, 10, 5, 5, 5], 10, 100) == [[10], [10], [5, 5], [5]]


def test_packed_sequences_preserve_all_tokens(spark, path):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(seed, 3 * seed)) for seed in range(60)
    ]
    tokenizer = Tokenizer.from_file(path)
    capacity = 512
    pieces = tokenize_into_pieces(
        with_clashing_columns(create_documents_df(spark, rows)),
        path,
        end_id=1,
        capacity=capacity,
    )
    packed = pack_pieces(
        pieces.withColumn("offset", pieces.piece), capacity, pool_size=100
    )
    packed_rows = packed.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, ids[start : start + capacity].tobytes()] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packed_rows
        )
        == expected
    )

    rows_by_sequence = defaultdict(list)
    for row in packed_rows:
        rows_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed).collect():
        sequence_rows = rows_by_sequence.pop(sequence.sequence_id)
        assert [*sequence.offsets, sequence.length] == [
            0,
            *accumulate(row.length for row in sequence_rows),
        ]
        assert sequence.length <= capacity and sequence.ids == b"".join(
            row.ids for row in sequence_rows
        )
    assert not rows_by_sequence


def test_empty_input_returns_no_sequences(spark, path):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), path, end_id=1)
        ).collect()
        == []
    )


def test_null_and_duplicate_ids_do_not_skew_pools(spark):
    rows = [(doc_id, 0, 10) for doc_id in (*range(400), *[None] * 400, *[7] * 400)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, capacity=10, pool_size=100).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert len({row.sequence_id for row in packed}) == len(rows)
    assert max(Counter(row.sequence_id % 12 for row in packed).values()) <= 200
