"""Bin packing by bin completion (Korf 2003): a branch-and-bound search that fills one whole bin at a time."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

Bins = list[list[int]]


def pack_bins(sizes: list[int], capacity: int, max_steps: int) -> Bins:
    """Pack positive `sizes` into the fewest bins, or return the best packing found within `max_steps`.

    The result is never worse than best-fit decreasing, which provides the initial solution.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: list[int], capacity: int) -> int:
    """Return the Martello-Toth bound: bins needed for all items plus the unfillable space next to large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = filler_total = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            filler_total += small_sizes.pop()
        waste += max(0, free_space - filler_total)
        filler_total = max(0, filler_total - free_space)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first bin completion search. Equal-sized items are interchangeable, so only their count is tracked."""

    def __init__(self, sizes: list[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps_left = max_steps
        self._stock = Counter(sizes)
        self._sizes = sorted(self._stock)
        self._best = best_fit_decreasing(sizes, capacity)
        self._bound = lower_bound(sizes, capacity)
        self._filled: Bins = []
        self._waste = 0

    def run(self) -> Bins:
        stack = [self._fillings()]
        max_depth = 0
        while stack and len(self._best) > self._bound:
            completion = next(stack[-1], None)
            if completion:
                self._close_bin(completion)
                stack.append(self._fillings())
                continue
            if len(self._filled) > max_depth or not self._sizes:
                max_depth = len(self._filled)
                candidate = self._filled + best_fit_decreasing(
                    self._stock.elements(), self._capacity
                )
                self._best = min(self._best, candidate, key=len)
            if self._steps_left <= 0:
                break
            stack.pop()
            if self._filled:
                self._reopen_bin()
        return self._best

    def _spare(self) -> int:
        """Return how much more space can be wasted while still improving on the best packing so far."""
        return (len(self._best) - 1) * self._capacity - self._total - self._waste

    def _fillings(self) -> Iterator[list[int]]:
        """Yield undominated completions of the largest remaining item's bin within the waste bound, fullest first."""
        if not self._sizes:
            return
        largest = self._sizes[-1]
        free_space = self._capacity - largest
        for waste in range(free_space + 1):
            self._steps_left -= 1
            total = free_space - waste
            for count in range(-(-total // largest), total // self._sizes[0] + 1):
                if waste > self._spare() or self._steps_left <= 0:
                    return
                for subset in self._subsets(total, count, largest, largest):
                    if waste <= self._spare() and not self._is_dominated(
                        largest, subset, waste
                    ):
                        yield [largest, *subset]

    def _subsets(
        self, total: int, count: int, max_size: int, reserved_size: int
    ) -> Iterator[list[int]]:
        """Yield all subsets of `count` items that sum to `total`, evenly sized ones first to conserve small items."""
        self._steps_left -= 1
        if count == 0:
            if total == 0:
                yield []
            return
        start = bisect_left(self._sizes, -(-total // count))
        stop = bisect_right(
            self._sizes, min(max_size, total - (count - 1) * self._sizes[0])
        )
        for i in range(start, stop):
            size = self._sizes[i]
            for copies in range(
                min(self._stock[size] - (size == reserved_size), count, total // size),
                0,
                -1,
            ):
                if self._steps_left <= 0:
                    return
                for rest in self._subsets(
                    total - copies * size, count - copies, size - 1, reserved_size
                ):
                    yield [size] * copies + rest

    def _is_dominated(self, largest: int, subset: list[int], waste: int) -> bool:
        """Return whether an excluded item could be added to the bin, or replace one smaller item or several items."""
        used_counts = Counter([largest, *subset])

        def has_excluded_item(low: int, high: int) -> bool:
            indices = range(
                bisect_left(self._sizes, low), bisect_right(self._sizes, high)
            )
            return any(
                self._stock[self._sizes[i]] > used_counts[self._sizes[i]]
                for i in indices
            )

        item_sizes: set[int] = set()
        subset_sums: set[int] = set()
        for size in subset:
            subset_sums |= {
                size + partial_sum for partial_sum in subset_sums | item_sizes
            }
            item_sizes.add(size)
            self._steps_left -= len(subset_sums)
        return any(
            has_excluded_item(size + 1, size + waste) for size in item_sizes | {0}
        ) or any(has_excluded_item(total, total + waste) for total in subset_sums)

    def _close_bin(self, completion: list[int]) -> None:
        self._filled.append(completion)
        self._waste += self._capacity - sum(completion)
        for size in completion:
            self._stock[size] -= 1
            if not self._stock[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _reopen_bin(self) -> None:
        completion = self._filled.pop()
        self._waste -= self._capacity - sum(completion)
        for size in completion:
            if not self._stock[size]:
                insort(self._sizes, size)
            self._stock[size] += 1
