"""A minimal acyclic transducer from words to their token ids (Mihov and Maurel, 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Each arc consumes either a byte or this end-of-word symbol.
_END_SYMBOL = 256
_NUM_SYMBOLS = 257
_CELL_DTYPE = np.dtype("<i4")

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_transducer(ids_by_word: Mapping[str, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly these words to their ids.

    Each arc emits the longest common prefix of the remaining ids of all words that traverse it.
    Emitting ids this early gives matching suffixes identical arcs, and states with identical
    arcs are deduplicated.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for symbol, group in groupby(entries, key=lambda entry: entry[0][depth]):
            arc_entries = list(group)
            columns = zip(*(ids[n_emitted:] for _, ids in arc_entries))
            output = tuple(
                ids[0] for ids in takewhile(lambda ids: len(set(ids)) == 1, columns)
            )
            target = (
                0
                if symbol == _END_SYMBOL
                else build_state(arc_entries, depth + 1, n_emitted + len(output))
            )
            arcs.append((symbol, output, target))
        return states.setdefault(tuple(arcs), len(states))

    entries = sorted(
        ((*word.encode(), _END_SYMBOL), tuple(ids)) for word, ids in ids_by_word.items()
    )
    root = build_state(entries, 0, 0)
    keys, targets, offsets, outputs = [], [], [0], []
    for arcs, state in states.items():
        for symbol, output, target in arcs:
            keys.append(state * _NUM_SYMBOLS + symbol)
            targets.append(target)
            outputs.extend(output)
            offsets.append(len(outputs))
    return np.array(
        [root, len(keys), *keys, *targets, *offsets, *outputs], _CELL_DTYPE
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        self._root, n_arcs = data[:2].tolist()
        sections = np.split(data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._offsets, self._outputs = sections

    @property
    def state_count(self) -> int:
        return self._root + 1

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their token ids, using a vectorized traversal."""
        is_accepted, rows, arcs = self._walk(words)
        accepted_steps = np.flatnonzero(is_accepted[rows])
        path = accepted_steps[np.argsort(rows[accepted_steps], kind="stable")]
        starts = self._offsets[arcs[path]]
        lengths = self._offsets[arcs[path] + 1] - starts
        counts = np.bincount(rows[path], lengths, len(words))[is_accepted]
        return is_accepted, to_list_array(
            self._outputs[concat_ranges(starts, lengths)], lengths_to_offsets(counts)
        )

    def _walk(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of accepted words and each step's word and arc index, ordered by depth."""
        data, offsets = flatten_bytes(words)
        symbols = np.insert(data.astype(_CELL_DTYPE), offsets[1:], _END_SYMBOL)
        is_accepted = np.zeros(len(words), bool)
        rows = np.arange(len(words) if len(self._keys) else 0)
        positions = offsets[rows] + rows
        states = np.full(len(rows), self._root, _CELL_DTYPE)
        steps = [(rows[:0], rows[:0])]
        while len(rows):
            lookup_keys = states * _NUM_SYMBOLS + symbols[positions]
            arcs = np.searchsorted(self._keys[:-1], lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            rows = rows[has_arc]
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            steps.append((rows, arcs))
            at_end = symbols[positions] == _END_SYMBOL
            is_accepted[rows[at_end]] = True
            rows = rows[~at_end]
            positions = positions[~at_end] + 1
            states = self._targets[arcs[~at_end]]
        return is_accepted, *(np.concatenate(part) for part in zip(*steps))
