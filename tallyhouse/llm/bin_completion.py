"""Bin packing by bin completion (Korf, 2002), starting from best-fit decreasing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[list[int]]

# A bin can have a very large number of completions, so generate and rank them in batches.
_COMPLETION_BATCH_SIZE = 32


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit_index)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute the wasted-space lower bound on the number of bins.

    Capacity left over by large items counts as waste if there are too few small items to fill it.
    """
    item_sizes = np.asarray(sizes, np.int64)
    residuals = capacity - item_sizes[2 * item_sizes > capacity]
    cumulative_residuals = np.cumsum(np.bincount(residuals, residuals, capacity + 1))
    cumulative_sizes = np.cumsum(np.bincount(item_sizes, item_sizes, capacity + 1))
    waste = int((cumulative_residuals - cumulative_sizes).max())
    return -(-(int(item_sizes.sum()) + waste) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Return the best packing found within ``max_steps``; it is optimal if the search ends early.

    Sizes must be between 1 and ``capacity``. The result always includes every item and never uses
    more bins than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    while len(incumbent) > lower_bound:
        search = _BinCompletionSearch(sizes, capacity, max_steps)
        improved_packing = search.packing_into(len(incumbent) - 1)
        if improved_packing is None:
            break
        incumbent = improved_packing
        max_steps = search.steps_left
    return incumbent


class _BinCompletionSearch:
    """A depth-first search in which each node completes the bin with the largest unpacked item."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.steps_left = max_steps
        self._capacity, self._total = capacity, sum(sizes)
        self._counts = Counter(sizes)
        # Bitset of available sizes: bit n is set while an item of size n is unpacked.
        self._stock = sum(1 << size for size in self._counts)

    def packing_into(self, bin_count: int) -> Bins | None:
        """Search for a packing into at most ``bin_count`` bins, returning None if none is found.

        A branch is pruned once its wasted space exceeds the total slack in ``bin_count`` bins.
        """
        slack = bin_count * self._capacity - self._total
        bins: Bins = []
        stack = [self._completions(slack)]
        while stack and self.steps_left > 0:
            if completion := next(stack[-1], None):
                self._take(completion)
                bins.append(completion)
                if not self._stock:
                    return bins
                slack -= self._capacity - sum(completion)
                stack.append(self._completions(slack))
            else:
                stack.pop()
                if bins:
                    slack += self._capacity - sum(bins[-1])
                    self._put_back(bins.pop())
        return None

    def _completions(self, slack: int) -> Iterator[list[int]]:
        """Yield undominated completions of the largest item's bin that waste at most ``slack``."""
        selected = [self._largest(self._capacity)]
        self._take(selected)
        free_space = max_size = self._capacity - selected[0]
        batch: Bins = []
        while selected and self.steps_left > 0:
            self.steps_left -= 1
            if size := self._largest(min(free_space, max_size)):
                self._take([size])
                selected.append(size)
                free_space, max_size = free_space - size, size
                continue
            if free_space <= slack and not self._dominated(selected[1:], free_space):
                batch.append(list(selected))
                if free_space == 0 or len(batch) == _COMPLETION_BATCH_SIZE:
                    self._put_back(selected)
                    yield from sorted(batch, key=sum, reverse=True)
                    self._take(selected)
                    batch = []
            size = selected.pop()
            self._put_back([size])
            free_space, max_size = free_space + size, size - 1
        yield from sorted(batch, key=sum, reverse=True)

    def _dominated(self, completion: list[int], free_space: int) -> bool:
        """Check whether an unpacked item can replace a (possibly empty) subset of ``completion``.

        Such a swap never makes a packing worse, so only the bin after the swap needs exploring.
        """
        subset_sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        larger_sizes = subset_sums << 1 if free_space else 0
        window_width = 1
        while window_width < free_space:
            larger_sizes |= larger_sizes << min(window_width, free_space - window_width)
            window_width *= 2
        return bool(self._stock & (multi_item_sums | larger_sizes))

    def _largest(self, max_size: int) -> int:
        """Return the largest unpacked size up to ``max_size``, or 0 if there is none."""
        return (self._stock & ((2 << max_size) - 1) | 1).bit_length() - 1

    def _take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                self._stock ^= 1 << size

    def _put_back(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            if not self._counts[size]:
                self._stock ^= 1 << size
            self._counts[size] += 1
