"""Marginalise over all segmentations of words into pieces from a fixed vocabulary."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import IntMap, flatten_bytes

_WORD_BATCH_SIZE = 16_384

# The forward pass is vectorised across words, one byte per step. A word longer than this would
# soon be the only active word in its batch.
_LONG_WORD_THRESHOLD = 1024
_SECTION_BYTES = 128**2


class _LatticeStep(NamedTuple):
    """The pieces ending at one byte position, across all words that reach that position."""

    words: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray
    # Per model: each piece's fraction of its word's prefix probability (shares), and the factor
    # by which this byte scaled that probability (growth).
    shares: np.ndarray
    growth: np.ndarray


class PieceLattice:
    """A trie of pieces. Every single byte is also a piece, so any word has a segmentation."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._arcs = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        # Prefixes that are not pieces map to a past-the-end sentinel index with zero probability.
        self._piece_at = np.full(len(nodes), len(self.pieces))
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self._longest_piece = max(map(len, self.pieces))

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations.

        ``probabilities`` has shape (models, pieces) and the result has shape (models, words).
        """
        data, offsets = flatten_bytes(words)
        is_long = np.diff(offsets) > _LONG_WORD_THRESHOLD
        result = np.zeros((len(probabilities), len(words)))
        for i in np.flatnonzero(is_long):
            result[:, i] = self._chained(
                data[offsets[i] : offsets[i + 1]], probabilities
            )
        short_indices = np.flatnonzero(~is_long)
        for batch, steps in self._in_batches(words.take(short_indices), probabilities):
            totals = np.zeros((len(probabilities), len(batch)))
            for step in steps:
                totals[:, : step.growth.shape[1]] += np.log(step.growth)
            result[:, short_indices[batch]] = totals
        return result

    def expected_uses(
        self, words: pa.Array, word_counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model using the forward-backward algorithm."""
        expected_counts = np.zeros(len(self.pieces) + 1)
        for batch, forward_steps in self._in_batches(words, probabilities[None]):
            steps = list(forward_steps)
            lengths = np.zeros(len(batch), np.int64)
            for step in steps:
                lengths[: step.growth.shape[1]] += 1
            offsets = np.cumsum(lengths + 1) - lengths - 1
            boundary_counts = np.zeros((lengths + 1).sum())
            boundary_counts[offsets + lengths] = word_counts[batch]
            for end, step in reversed(list(enumerate(steps, 1))):
                piece_counts = (
                    boundary_counts[offsets[step.words] + end] * step.shares[0]
                )
                boundary_counts[offsets[step.words] + step.starts] += piece_counts
                np.add.at(expected_counts, step.pieces, piece_counts)
        return expected_counts[:-1]

    def _in_batches(
        self, words: pa.Array, probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Iterator[_LatticeStep]]]:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        padded = np.pad(probabilities, [(0, 0), (0, 1)])
        longest_first = np.argsort(-lengths, kind="stable")
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = longest_first[start : start + _WORD_BATCH_SIZE]
            yield batch, self._forward(data, offsets[batch], lengths[batch], padded)

    def _forward(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        probabilities: np.ndarray,
    ) -> Iterator[_LatticeStep]:
        """Run the forward algorithm on all words, one byte per step. Words must be longest first.

        Each active trie match stores the probability of the prefix before it, relative to that of
        the prefix read so far. Rescaling at each byte prevents underflow at any word length.
        """
        n_models = len(probabilities)
        words = starts = nodes = np.empty(0, np.int64)
        weights = np.empty((n_models, 0))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, count in enumerate(active_counts.tolist()):
            words = np.concatenate([words, np.arange(count)])
            starts = np.concatenate([starts, np.full(count, position)])
            nodes = np.concatenate([nodes, np.zeros(count, np.int64)])
            weights = np.concatenate([weights, np.ones((n_models, count))], axis=1)

            nodes = self._trie[
                nodes << 8 | data.take(offsets[words] + position, mode="clip")
            ]
            active = np.flatnonzero((nodes > 0) & (words < count))
            words, starts, nodes = words[active], starts[active], nodes[active]
            weights, pieces = weights.take(active, axis=1), self._piece_at[nodes]

            piece_probs = probabilities.take(pieces, axis=1)
            scales = np.array(
                [np.bincount(words, row, count) for row in weights * piece_probs]
            )
            weights /= scales.take(words, axis=1)
            yield _LatticeStep(words, starts, pieces, weights * piece_probs, scales)

    def _chained(self, word: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        """Return each model's log-likelihood of a long word, e.g. text in a script without spaces.

        The forward recurrence is linear, so each chunk of bytes acts as a transfer matrix on the
        most recent prefix probabilities. Computing these matrices in a vectorised batch and then
        applying them in order sums over the same segmentations in far fewer steps.
        """
        max_length = max(len(ending) for ending in self._pieces_by_end(word))
        padded = np.pad(probabilities, [(0, 0), (0, 1)])
        prefix_probs = np.zeros((len(padded), max_length, 1))
        total_log_scale = np.zeros(len(padded))
        prefix_probs[:, 0] = 1
        for ending in self._pieces_by_end(word):
            pad_width = [(0, max_length - len(ending)), (0, 0)]
            probs_by_model = (
                np.pad(model_probs[ending], pad_width) for model_probs in padded
            )
            matrices, log_scales = zip(*map(_compute_transfer_matrices, probs_by_model))
            total_log_scale += log_scales
            for matrix in np.stack(matrices, axis=1):
                prefix_probs = matrix @ prefix_probs
                scale = prefix_probs.max(axis=(1, 2))
                prefix_probs /= scale[:, None, None]
                total_log_scale += np.log(scale)
        return total_log_scale + np.log(prefix_probs[:, 0, 0])

    def _pieces_by_end(self, word: np.ndarray) -> Iterator[np.ndarray]:
        """Yield piece ids for each section of a word, indexed by (length - 1, end position)."""
        for start in range(0, len(word), _SECTION_BYTES):
            overlap = min(start, self._longest_piece - 1)
            section = word[start - overlap : start + _SECTION_BYTES]
            ends = np.arange(len(section))
            nodes = self._trie[section.astype(np.int64)]
            rows = []
            while len(ends):
                rows.append(np.full(len(section), len(self.pieces)))
                rows[-1][ends] = self._piece_at[nodes]
                nodes = self._trie[nodes << 8 | section.take(ends + 1, mode="clip")]
                active = (nodes > 0) & (ends + 1 < len(section))
                ends, nodes = ends[active] + 1, nodes[active]
            yield np.array(rows)[:, overlap:]

    @cached_property
    def _trie(self) -> IntMap:
        return IntMap(self._arcs, np.arange(len(self._arcs)) + 1, default=0)


def _compute_transfer_matrices(ending: np.ndarray) -> tuple[np.ndarray, float]:
    """Return a rescaled transfer matrix for each chunk of a section, and the total log scale.

    ``ending`` holds piece probabilities indexed by (length - 1, end position). Only a word's last
    section can have a size that is not a perfect square; it is padded with bytes of probability 1.
    """
    max_length, n_bytes = ending.shape
    chunk_size = math.isqrt(n_bytes)
    padded = np.pad(ending, [(0, 0), (0, -n_bytes % chunk_size)])
    padded[0, n_bytes:] = 1
    step_probs = padded.reshape(max_length, -1, chunk_size).transpose(2, 0, 1).copy()
    # Shape: (most recent prefixes, prefixes before the chunk, chunks).
    matrices = np.repeat(np.eye(max_length)[:, :, None], step_probs.shape[2], axis=2)
    log_scale = 0.0
    for piece_probs in step_probs:
        next_row = np.einsum("ls,lbs->bs", piece_probs, matrices)
        matrices = np.concatenate([next_row[None], matrices[:-1]])
        scales = matrices.max(axis=(0, 1))
        matrices /= scales
        log_scale += np.log(scales).sum()
    return matrices.transpose(2, 0, 1), log_scale
