"""NumPy and Arrow helpers for processing blocks of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20


def block_slices(values: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice strings or lists of 32-bit ids into evenly sized blocks of up to about ``max_bytes``.

    Individual values are never split, so a large value can push its block over the limit.
    """
    if pa.types.is_list(values.type):
        byte_sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
    else:
        byte_sizes = pc.binary_length(values).fill_null(0).to_numpy()
    end_offsets = np.cumsum(byte_sizes)
    total_bytes = int(byte_sizes.sum())
    split_offsets = np.linspace(0, total_bytes, total_bytes // max_bytes + 2)[1:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(end_offsets, split_offsets), len(values)]
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_binary_array(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack numeric sequences into binary values, which Spark transfers much faster than arrays."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * numbers.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(numbers)]
    )


def from_binary_array(
    values: pa.Array, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of dtype ``kind`` and their offsets within it."""
    data, offsets = flatten_bytes(values)
    return data.view(kind), offsets // kind.itemsize


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace. A null text produces an empty list."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values if is_word.all() else parts.values.filter(is_word)
    return to_list_array(words, lengths_to_offsets(is_word)[parts.offsets.to_numpy()])


def flat_map(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``func`` over the items of each list, evaluating each distinct item only once."""
    encoded = lists.values.dictionary_encode()
    expanded = func(encoded.dictionary).take(encoded.indices)
    return to_list_array(
        expanded.values, expanded.offsets.to_numpy()[lists.offsets.to_numpy()]
    )


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class IntMap:
    """A hash table from unique, non-negative keys to 32-bit values, with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int):
        self._bits = len(keys).bit_length() + 3
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, default, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        lookup_keys = keys.ravel()
        slots = self._home(lookup_keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != lookup_keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != lookup_keys[pending]) & (stored_keys >= 0)
            ]
        return self._values[slots].reshape(keys.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        # Fibonacci hashing: the multiplier is 2 ** 64 divided by the golden ratio.
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)
