"""Apply byte-pair encoding (BPE) merges to words, lowest rank first and leftmost on ties."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    IntMap,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Words up to this many bytes use the vectorised merge, whose cost is quadratic in word length.
_SHORT_WORD_THRESHOLD = 48


def _byte_alphabet() -> list[str]:
    """Return each byte's character in vocabulary files: itself if printable, else U+0100 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class Merges:
    """Ranked BPE merges for a vocabulary that suffixes each word's last token with ``word_end``."""

    def __init__(
        self, ids: Mapping[str, int], pairs: Sequence[Sequence[str]], word_end: str
    ):
        alphabet = _byte_alphabet()
        self._inner = np.array([ids[char] for char in alphabet], np.int32)
        self._final = np.array([ids[char + word_end] for char in alphabet], np.int32)
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int32)
        self._pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        self._border = max(ids.values()) + 1

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = self._inner[data]
        ids[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        token_counts = self._merge_short(ids, starts, lengths)
        for i in np.flatnonzero(lengths > _SHORT_WORD_THRESHOLD):
            merged = self._merge_long(ids[offsets[i] : offsets[i + 1]].tolist())
            token_counts[i] = len(merged)
            ids[starts[i] : starts[i] + len(merged)] = merged
        return to_list_array(
            ids[concat_ranges(starts, token_counts)], lengths_to_offsets(token_counts)
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge short words in place and return the new token counts.

        Words of equal length form a matrix, padded with a sentinel column on each side. After
        one merge each, they are batched with the words that started one token shorter.
        """
        token_counts = lengths.copy()
        max_width = min(_SHORT_WORD_THRESHOLD, lengths.max(initial=0))
        words = np.empty(0, np.int64)
        tokens = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_words), width + 2), self._border, np.int32)
            new_rows[:, 1:-1] = ids[starts[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            tokens = np.concatenate([tokens, new_rows])
            ranks = np.concatenate(
                [ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks == len(self._merged)
            ids[starts[words[done], None] + np.arange(width)] = tokens[done, 1:-1]
            token_counts[words[done]] = width

            keep = (np.arange(width + 2) != pos[:, None] + 1) & ~done[:, None]
            tokens = tokens[keep].reshape(-1, width + 1)
            ranks = ranks[keep[:, 1:]].reshape(-1, width)
            words = words[~done]
            pos = pos[~done]
            row = np.arange(len(tokens))
            tokens[row, pos] = merged = self._merged[min_ranks[~done]]
            ranks[row, pos - 1] = self._rank(tokens[row, pos - 1], merged)
            ranks[row, pos] = self._rank(merged, tokens[row, pos + 1])
        return token_counts

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge one word in O(n log n) using a doubly linked list and a heap."""
        ids = [self._border, *word, self._border]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def rank_at(left: int) -> int | None:
            return self._rank_by_pair.get(ids[left] << 32 | ids[next_pos[left]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = int(self._merged[rank]), self._border
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [token for token in ids if token != self._border]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._rank_table[left.astype(np.int64) << 32 | right]

    @cached_property
    def _rank_table(self) -> IntMap:
        return IntMap(
            self._pairs, np.arange(len(self._pairs)), default=len(self._pairs)
        )

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
