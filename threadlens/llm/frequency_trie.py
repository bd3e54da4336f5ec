"""Find string pairs at edit distance one using a trie of frequency vectors (Boytsov 2011).

The alphabet is partitioned into groups, and a string's vector holds its letter count per group. An insertion
increments one count, a deletion decrements one, and a substitution does at most both. A level-by-level search
therefore allows at most one +1 and one -1 difference, and visits only the few leaves that can contain a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from threadlens.llm.tasks import lengths_to_offsets, run_starts

LETTER_GROUPS = 16

_PAIRS_PER_BATCH = 1 << 15
_LETTERS_PER_BATCH = 1 << 20

# Count differences allowed between two paths, in this order. Treating the first difference as +1, whichever
# side has the higher count, ensures that each pair is found in only one direction.
_BUDGET = np.array([1, -1])

Pairs = tuple[np.ndarray, np.ndarray]


class FrequencyTrie:
    """One trie per distinct value in `root_ids`. Strings must be unique within a trie and contain no NUL.

    Each level is a sorted array with one entry per node, encoding its parent's index and the count on its edge.
    """

    def __init__(
        self,
        strings: list[str],
        root_ids: np.ndarray,
        letter_groups: int = LETTER_GROUPS,
    ):
        self.lengths = np.array([len(string) for string in strings])
        self._forwards = _code_points(strings, self.lengths.max() + 1)
        self._backwards = _code_points(
            [string[::-1] for string in strings], self.lengths.max() + 1
        )
        vectors = _frequency_vectors(self._forwards, letter_groups)
        self._order = np.lexsort([*vectors[::-1], root_ids])
        # Reserve an extra value so that a +1 or -1 step cannot reach a child of an adjacent parent.
        self._radix = int(vectors.max()) + 2
        nodes = np.cumsum(run_starts(root_ids[self._order])) - 1
        self._root_count = nodes[-1] + 1
        self._levels = []
        for counts in vectors:
            edges = nodes * self._radix + counts[self._order]
            is_new = run_starts(edges)
            self._levels.append(
                (edges[is_new], lengths_to_offsets(np.bincount(nodes[is_new])))
            )
            nodes = np.cumsum(is_new) - 1
        self._leaves = lengths_to_offsets(np.bincount(nodes))

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of unique string index pairs at edit distance one, with their first mismatch position."""
        for left, right in self.candidates():
            prefix_len = (
                self._forwards.take(left, axis=0) != self._forwards.take(right, axis=0)
            ).argmax(axis=1)
            suffix_len = (
                self._backwards.take(left, axis=0)
                != self._backwards.take(right, axis=0)
            ).argmax(axis=1)
            is_match = prefix_len + suffix_len + 1 >= np.maximum(
                self.lengths[left], self.lengths[right]
            )
            yield left[is_match], right[is_match], prefix_len[is_match]

    def candidates(self) -> Iterator[Pairs]:
        """Yield batches of candidate string index pairs from the matched leaves."""
        batch_size = max(1, _LETTERS_PER_BATCH // self._forwards.shape[1])
        for left_leaves, right_leaves in self._leaf_pairs():
            pair, left = _expand_ranges(
                self._leaves[left_leaves], self._leaves[left_leaves + 1]
            )
            starts = np.maximum(self._leaves[right_leaves[pair]], left + 1)
            ends = self._leaves[right_leaves[pair] + 1]
            batch_starts = np.flatnonzero(
                run_starts(lengths_to_offsets(ends - starts)[:-1] // batch_size)
            )
            for batch in np.split(np.arange(len(left)), batch_starts[1:]):
                range_ids, right = _expand_ranges(starts[batch], ends[batch])
                yield self._order[left[batch][range_ids]], self._order[right]

    def _leaf_pairs(self) -> Iterator[Pairs]:
        """Yield leaf pairs by batched depth-first search. Strings that share a path prefix are searched together."""
        roots = np.arange(self._root_count)
        stack = [(0, np.stack([roots, roots, np.zeros_like(roots)]))]
        while stack:
            depth, (left, right, cost) = stack.pop()
            if depth == len(self._levels):
                yield left, right
                continue
            edges, child_offsets = self._levels[depth]
            pair, children = _expand_ranges(
                child_offsets[left], child_offsets[left + 1]
            )
            exact_edges = edges[children] + (right - left)[pair] * self._radix
            cost = cost[pair]
            under_budget = np.flatnonzero(cost < len(_BUDGET))
            target_edges = np.append(
                exact_edges, exact_edges[under_budget] + _BUDGET[cost[under_budget]]
            )
            positions = np.searchsorted(edges, target_edges)
            frontier = np.stack(
                [
                    np.append(children, children[under_budget]),
                    positions,
                    np.append(cost, cost[under_budget] + 1),
                ]
            )
            frontier = frontier.compress(
                edges.take(positions, mode="clip") == target_edges, axis=1
            )
            for start in range(0, frontier.shape[1], _PAIRS_PER_BATCH):
                stack.append((depth + 1, frontier[:, start : start + _PAIRS_PER_BATCH]))


def _code_points(strings: list[str], width: int) -> np.ndarray:
    """Return one zero-padded row of code points per string."""
    return np.array(strings, f"<U{width}").view(np.uint32).reshape(len(strings), width)


def _frequency_vectors(code_points: np.ndarray, num_groups: int) -> np.ndarray:
    """Return letter counts of shape (groups, strings).

    Letters are assigned to groups round-robin by descending frequency, so that every group is discriminative.
    """
    string_ids = np.nonzero(code_points)[0]
    letters = code_points[code_points > 0]
    letter_to_group = np.argsort(np.argsort(-np.bincount(letters))) % num_groups
    flat_indices = letter_to_group[letters] * len(code_points) + string_ids
    return np.bincount(flat_indices, minlength=num_groups * len(code_points)).reshape(
        num_groups, -1
    )


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> Pairs:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_ids],
    )
