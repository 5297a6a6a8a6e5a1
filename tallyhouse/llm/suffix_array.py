"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges

_PAIR_BATCH_SIZE = 4096


def common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each position pair, up to its limit."""
    width = int(limits.max(initial=0)) + 1
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    lengths = np.empty(len(left_starts), np.int64)
    for begin in range(0, len(left_starts), _PAIR_BATCH_SIZE):
        batch = slice(begin, begin + _PAIR_BATCH_SIZE)
        mismatches = windows[left_starts[batch]] != windows[right_starts[batch]]
        mismatches[:, -1] = True
        lengths[batch] = mismatches.argmax(axis=1)
    return np.minimum(lengths, limits)


class SuffixArray:
    """A generalized suffix array over distinct ``strings``, each occurring ``counts`` times.

    Only the first ``suffix_counts`` suffixes of each string are indexed. The ``string`` and
    ``offset`` arrays map a suffix's rank to its start position.
    """

    def __init__(
        self, strings: pa.Array, counts: np.ndarray, suffix_counts: np.ndarray
    ):
        data, bounds = flatten_bytes(strings)
        string_ids = np.repeat(np.arange(len(strings)), suffix_counts)
        offsets = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
        order = _argsort_suffixes(data, np.diff(bounds), string_ids, offsets)
        self.string = string_ids[order]
        self.offset = offsets[order]

        starts = bounds[self.string] + self.offset
        self._lengths = bounds[self.string + 1] - starts
        lcp_limits = np.minimum(self._lengths[:-1], self._lengths[1:])
        lcp = common_prefix_lengths(data, starts[:-1], starts[1:], lcp_limits)
        self._common_with_next = np.append(lcp, 0)
        # The start of a string has no preceding byte, so give each one a unique sentinel.
        left_bytes = np.where(self.offset > 0, data[starts - 1], 256 + self.string)
        self._left_changes = lengths_to_offsets(left_bytes[:-1] != left_bytes[1:])
        self._repeated_whole = np.flatnonzero(
            (self.offset == 0) & (counts[self.string] > 1)
        )

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(begin, end, length)`` per repeat, where the rank range spans all occurrences.

        Traverses the LCP interval tree bottom-up using a stack of open intervals. Every interval
        is right-maximal, and it is a maximal repeat if it is also left-diverse, meaning that its
        suffixes are not all preceded by the same byte. A repeat is yielded before any repeat
        that is a prefix of it.
        """
        lcp = np.where(self._common_with_next >= min_length, self._common_with_next, 0)
        duplicate_ranks = self._repeated_whole
        for rank in duplicate_ranks[
            self._lengths[duplicate_ranks]
            > np.maximum(lcp[duplicate_ranks], lcp[duplicate_ranks - 1])
        ]:
            yield int(rank), int(rank) + 1, int(self._lengths[rank])

        ranks = self._in_diverse_trees(lcp)
        left_changes = self._left_changes
        stack = [(0, 0)]
        for rank, depth in zip(ranks.tolist(), lcp[ranks].tolist(), strict=True):
            begin = rank
            while stack[-1][1] > depth:
                begin, length = stack.pop()
                if left_changes[rank] > left_changes[begin]:
                    yield begin, rank + 1, length
            if stack[-1][1] < depth:
                stack.append((begin, depth))

    def _in_diverse_trees(self, lcp: np.ndarray) -> np.ndarray:
        """Return the ranks under left-diverse roots; other trees have no left-diverse interval."""
        last_ranks = np.flatnonzero(lcp == 0)
        first_ranks = np.append(0, last_ranks[:-1] + 1)
        is_diverse = self._left_changes[last_ranks] > self._left_changes[first_ranks]
        return concat_ranges(
            first_ranks[is_diverse], (last_ranks - first_ranks + 1)[is_diverse]
        )


def _argsort_suffixes(
    data: np.ndarray, lengths: np.ndarray, string_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the suffixes.

    The strings are short, so full suffixes serve as sort keys. They are padded with 0xFF, which
    never occurs in UTF-8.
    """
    width = int(lengths.max())
    padded = np.full((len(lengths), 2 * width), 0xFF, np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = data
    suffixes = sliding_window_view(padded, width, axis=1)[string_ids, offsets]
    keys = pa.Array.from_buffers(
        pa.binary(width), len(string_ids), [None, pa.py_buffer(suffixes)]
    )
    return pc.sort_indices(keys).to_numpy()
