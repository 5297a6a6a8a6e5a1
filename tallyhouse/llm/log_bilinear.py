"""A log-bilinear sequence model, trained by noise-contrastive estimation (Mnih and Teh, 2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Each training step uses _GROUPS groups of examples. Examples in a group share noise samples.
_GROUPS, _GROUP_SIZE, _NOISE_SAMPLES = 32, 128, 16
_CONTEXT_BATCH_SIZE = 512


@dataclass
class LogBilinear:
    """Predicts an embedding from the preceding symbols and scores each symbol by dot product.

    ``weights`` is a flat array of input embeddings, output embeddings, biases and one matrix per
    context position, in that order. Biases are relative to each symbol's probability in
    ``noise``, so the untrained model equals that unigram distribution.
    """

    noise: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, noise: np.ndarray, context: int, dimensions: int) -> LogBilinear:
        n_weights = len(noise) * (2 * dimensions + 1) + context * dimensions**2
        model = cls(noise, context, dimensions, np.zeros(n_weights, np.float32))
        inputs, _, _, matrices = model._parts(model.weights)
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        matrices[:] = np.eye(dimensions)
        return model

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalised over all symbols.

        ``contexts`` has shape (positions, examples). Each distinct context is scored once.
        """
        inputs, outputs, biases, matrices = self._parts(self.weights)
        log_priors = biases + np.log(self.noise).astype(np.float32)
        shape = (len(self.noise),) * self.context
        context_keys = np.ravel_multi_index(contexts, shape)
        order = np.argsort(context_keys)
        is_new = np.diff(context_keys[order], prepend=-1) != 0
        offsets = np.append(np.flatnonzero(is_new), len(order))
        context_ids = np.cumsum(is_new) - 1

        result = np.empty(len(targets))
        for start in range(0, len(offsets) - 1, _CONTEXT_BATCH_SIZE):
            bounds = offsets[start : start + _CONTEXT_BATCH_SIZE + 1]
            scores = (inputs[contexts[:, order[bounds[:-1]]]] @ matrices).sum(
                axis=0
            ) @ outputs.T
            scores += log_priors
            scores -= scores.max(axis=1, keepdims=True)
            examples = order[bounds[0] : bounds[-1]]
            rows = context_ids[bounds[0] : bounds[-1]] - start
            target_scores = scores[rows, targets[examples]]
            result[examples] = (
                target_scores - np.log(np.exp(scores, out=scores).sum(axis=1))[rows]
            )
        return result

    def train(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
        squared_grad_sum: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch in random order, updating ``squared_grad_sum`` in place."""
        n_groups = -(-len(targets) // _GROUP_SIZE)
        order = np.resize(rng.permutation(len(targets)), (n_groups, _GROUP_SIZE))
        samples = rng.choice(len(self.noise), (n_groups, _NOISE_SAMPLES), p=self.noise)
        for start in range(0, n_groups, _GROUPS):
            batch = order[start : start + _GROUPS]
            noise = samples[start : start + _GROUPS]
            gradient = self.gradient(
                contexts.take(batch, axis=1), targets[batch], noise
            )
            squared_grad_sum += gradient**2
            self.weights += learning_rate * gradient / np.sqrt(squared_grad_sum + 1)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient for classifying targets against their group's noise.

        Shapes are (groups, examples) for ``targets``, (positions, groups, examples) for
        ``contexts`` and (groups, samples) for ``noise``.
        """
        inputs, outputs, biases, matrices = self._parts(self.weights)
        projected = inputs @ matrices
        predicted = sum(
            table.take(symbols, axis=0) for table, symbols in zip(projected, contexts)
        )
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)
        log_odds = biases - np.float32(np.log(noise.shape[1]))
        d_target = _sigmoid(
            -np.einsum("ged,ged->ge", predicted, target_vectors) - log_odds[targets]
        )
        d_noise = -_sigmoid(
            predicted @ noise_vectors.transpose(0, 2, 1) + log_odds[noise][:, None]
        )

        gradient = np.zeros_like(self.weights)
        d_inputs, d_outputs, d_biases, d_matrices = self._parts(gradient)
        d_outputs += self._sum_by_symbol(targets, d_target[..., None] * predicted)
        d_outputs += self._sum_by_symbol(noise, d_noise.transpose(0, 2, 1) @ predicted)
        d_biases += np.bincount(targets.ravel(), d_target.ravel(), len(biases))
        d_biases += np.bincount(noise.ravel(), d_noise.sum(axis=1).ravel(), len(biases))
        d_predicted = d_target[..., None] * target_vectors + d_noise @ noise_vectors
        for position, symbols in enumerate(contexts):
            d_projected = self._sum_by_symbol(symbols, d_predicted)
            d_inputs += d_projected @ matrices[position].T
            d_matrices[position] = inputs.T @ d_projected
        return gradient

    def _sum_by_symbol(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.noise), self.dimensions), vectors.dtype)
        flat_indices = np.arange(sums.size).reshape(sums.shape).take(symbols, axis=0)
        np.add.at(sums.ravel(), flat_indices.ravel(), vectors.ravel())
        return sums

    def _parts(
        self, flat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        n_symbols, dim = len(self.noise), self.dimensions
        vectors, biases, matrices = np.split(
            flat, [2 * n_symbols * dim, n_symbols * (2 * dim + 1)]
        )
        return (
            *vectors.reshape(2, n_symbols, dim),
            biases,
            matrices.reshape(-1, dim, dim),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
