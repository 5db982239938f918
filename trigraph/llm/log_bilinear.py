"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the context symbols' embeddings, each multiplied by the matrix
for its position. A symbol's embedding is its own vector plus the vector of its *kind* (such as a
suffix class), which helps rare symbols (Botha and Blunsom, 2014).

The softmax is hierarchical (Morin and Bengio, 2005): adjacent symbols form classes, and adjacent
classes form larger ones. A node's logit is the dot product of the prediction and its output vector, and
its probability among its siblings is proportional to ``prior * exp(logit)``, so an untrained model
predicts the prior. Training discriminates each node on a symbol's path from a sibling sampled from the
prior, and updates only the vectors involved. Scoring normalizes exactly, with one matrix product per
sibling group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trigraph.llm._arrays import aligned_copy, concat_ranges, run_start_mask, sigmoid

_NUM_LEVELS = 3
# Number of windows per training batch, and number of consecutive target symbols per window.
_STRETCHES, _STRETCH = 32, 32
# Symbols are processed in blocks and scored in batches so that the working arrays fit in the CPU cache.
_BLOCK, _SCORED_AT_ONCE = 7 << 10, 896
_LEARNING_RATE = 0.1
# Initial value of each row's sum of squared gradients, which damps its first updates.
INITIAL_ACCUMULATOR_VALUE = 0.1
# A normalizer whose absolute log exceeds this risks overflow or underflow in single precision.
_MAX_LOG_TOTAL = 60.0


@dataclass(frozen=True)
class SoftmaxLevel:
    """One level of the hierarchical softmax, whose nodes each span ``width`` symbols.

    Attributes:
        first_row: Row of the weight matrix at which this level's output vectors start.
        shares: Each node's prior probability among its siblings.
        cutoffs: Acceptance probabilities for constant-time alias sampling of siblings (Walker, 1977).
            A uniformly sampled node is kept with this probability, or else replaced by its entry in ``aliases``.
    """

    width: int
    first_row: int
    shares: np.ndarray
    cutoffs: np.ndarray
    aliases: np.ndarray

    @classmethod
    def of(
        cls, prior: np.ndarray, width: int, fan_out: int, first_row: int
    ) -> SoftmaxLevel:
        """Build a level and its alias table from the symbol ``prior``."""
        masses = np.add.reduceat(prior, range(0, len(prior), width))
        probs = np.pad(masses, (0, -len(masses) % fan_out)).reshape(-1, fan_out)
        probs /= probs.sum(axis=1, keepdims=True)
        residual = probs.ravel() * fan_out
        group_starts = np.arange(0, probs.size, fan_out)
        cutoffs = np.ones(probs.size, np.float32)
        aliases = np.arange(probs.size, dtype=np.int32)
        # In all sibling groups at once, finalize the slot with the smallest residual by aliasing it to the largest.
        for _ in range(fan_out - 1):
            small, large = (
                group_starts + arg_fn(residual.reshape(probs.shape), axis=1)
                for arg_fn in (np.nanargmin, np.nanargmax)
            )
            cutoffs[small], aliases[small] = residual[small], large
            residual[large] -= 1 - residual[small]
            residual[small] = np.nan
        return cls(
            width,
            first_row,
            probs.ravel()[: len(masses)].astype(np.float32),
            cutoffs,
            aliases,
        )

    def draw_siblings(
        self, nodes: np.ndarray, fan_out: int, rng: np.random.Generator
    ) -> np.ndarray:
        """For each node, sample one member of its sibling group from the prior."""
        slots = nodes // fan_out * fan_out + rng.integers(fan_out, size=nodes.shape)
        is_accepted = rng.random(nodes.shape, np.float32) < self.cutoffs.take(slots)
        return np.where(is_accepted, slots, self.aliases.take(slots))


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with a hierarchical softmax.

    Attributes:
        kind_rows: For each symbol, the row of its kind's vector.
        weights: One vector per row, in this order: symbols, kinds, each level's nodes, and
            the rows of the ``context`` position matrices.
    """

    context: int
    fan_out: int
    levels: tuple[SoftmaxLevel, ...]
    kind_rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        prior: np.ndarray,
        kinds: np.ndarray,
        context: int,
        dimensions: int,
        seed: int,
    ) -> LogBilinear:
        """Initialize a model that predicts ``prior`` regardless of context."""
        if dimensions % 2 or context < 1:
            raise ValueError(
                "expected an even number of dimensions and a context of at least one symbol"
            )
        fan_out = max(2, math.ceil(len(prior) ** (1 / _NUM_LEVELS)))
        num_inputs = len(prior) + kinds.max() + 1
        levels, num_rows = [], num_inputs
        for width in (fan_out**level for level in range(_NUM_LEVELS)):
            levels.append(SoftmaxLevel.of(prior, width, fan_out, num_rows))
            num_rows += len(levels[-1].shares)
        weights = np.zeros((num_rows + context * dimensions, dimensions), np.float32)
        rng = np.random.default_rng(seed)
        weights[:num_inputs] = 0.1 * rng.standard_normal(
            (num_inputs, dimensions), np.float32
        )
        weights[num_rows:] = rng.normal(
            0, (context * dimensions) ** -0.5, weights[num_rows:].shape
        )
        return cls(
            context,
            fan_out,
            tuple(levels),
            (len(prior) + kinds).astype(np.int32),
            weights,
        )

    @property
    def positions(self) -> np.ndarray:
        """The stacked context position matrices, earliest position first."""
        return self.weights[-self.context * self.weights.shape[1] :]

    def embed(self, symbols: np.ndarray) -> np.ndarray:
        """Return the input embedding of each symbol."""
        return self.weights.take(symbols, axis=0) + self.weights.take(
            self.kind_rows.take(symbols), axis=0
        )

    @cached_property
    def _embeddings(self) -> np.ndarray:
        table = aligned_copy(self.weights[: len(self.kind_rows)])
        for start in range(0, len(table), _BLOCK):
            table[start : start + _BLOCK] += self.weights.take(
                self.kind_rows[start : start + _BLOCK], axis=0
            )
        return table

    def log_gains(self, sequence: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return ``ln(probability / prior)`` for the symbols at ``indices`` in the sequence.

        Embeddings are cached, so the weights must not change after the first call.
        """
        order = np.argsort(sequence.take(indices))
        gains = np.empty(len(indices))
        for block in np.split(order, range(_BLOCK, len(order), _BLOCK)):
            block_indices = indices.take(block)
            histories = np.stack(
                [
                    sequence.take(block_indices - lag)
                    for lag in range(self.context, 0, -1)
                ],
                axis=1,
            )
            predicted = (
                self.positions.T
                @ self._embeddings.take(histories, axis=0)
                .reshape(-1, len(self.positions))
                .T
            )
            symbols = sequence.take(block_indices)
            gains[block] = sum(
                self._sibling_gains(level, symbols // level.width, predicted)
                for level in self.levels
            )
        return gains

    def _sibling_gains(
        self, level: SoftmaxLevel, nodes: np.ndarray, predicted: np.ndarray
    ) -> np.ndarray:
        """Return the log gain of each node within its sibling group.

        ``nodes`` must be sorted ascending so that siblings are normalized together. ``predicted`` has one
        column per node.
        """
        group_starts = nodes // self.fan_out * self.fan_out
        vectors = self.weights[level.first_row :][: len(level.shares)]
        is_batch_start = run_start_mask(group_starts)
        is_batch_start[::_SCORED_AT_ONCE] = True
        offsets = np.append(np.flatnonzero(is_batch_start), len(nodes))
        sizes = np.diff(offsets)
        # Flat index of each node's logit in its batch's logit matrix, which has one row per sibling.
        flat_indices = (nodes - group_starts) * np.repeat(sizes, sizes) + concat_ranges(
            0, sizes
        )
        target_logits, normalizers = np.empty((2, len(nodes)), predicted.dtype)
        with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
            for group_start, (start, stop) in zip(
                group_starts[is_batch_start].tolist(), pairwise(offsets.tolist())
            ):
                siblings, batch = slice(group_start, group_start + self.fan_out), slice(
                    start, stop
                )
                logits = vectors[siblings] @ predicted[:, batch]
                target_logits[batch] = logits.take(flat_indices[batch])
                normalizers[batch] = level.shares[siblings].dot(
                    np.exp(logits, out=logits)
                )
            log_normalizers = np.log(normalizers)
        for i in np.flatnonzero(~(np.abs(log_normalizers) < _MAX_LOG_TOTAL)):
            siblings = slice(group_starts[i], group_starts[i] + self.fan_out)
            log_normalizers[i] = np.logaddexp.reduce(
                vectors[siblings] @ predicted[:, i] + np.log(level.shares[siblings])
            )
        return target_logits - log_normalizers


class GradientTerm(NamedTuple):
    """A sparse gradient term that contributes ``factors[k, n] * vectors[n]`` to weight row ``rows[k, n]``."""

    rows: np.ndarray
    factors: np.ndarray
    vectors: np.ndarray


class AdagradTrainer:
    """Trains a private copy of a model with sparse Adagrad. ``squares`` holds each row's sum of squared gradients."""

    def __init__(
        self, model: LogBilinear, accumulators: np.ndarray, rng: np.random.Generator
    ):
        self.model = replace(model, weights=aligned_copy(model.weights))
        self.squares = accumulators.copy()
        self._random = rng
        # Scatter-add is much faster on a single column than on rows, and a complex column packs two real ones.
        self._columns = list(self.model.weights.view(np.complex64).T)

    def learn(self, sequence: np.ndarray, indices: np.ndarray) -> None:
        """Run one shuffled training pass over the symbols at ``indices`` in the sequence."""
        context = self.model.context
        loss_mask = np.zeros(len(sequence) + _STRETCH, np.float32)
        loss_mask[indices] = 1
        starts = self._random.permutation(np.arange(context, len(sequence), _STRETCH))
        for offset in range(0, len(starts), _BLOCK // _STRETCH):
            window_indices = starts[
                offset : offset + _BLOCK // _STRETCH, None
            ] + np.arange(-context, _STRETCH)
            self._learn_stretches(
                sequence.take(window_indices, mode="clip"),
                loss_mask.take(window_indices[:, context:]),
            )

    def gradient(
        self, windows: np.ndarray, loss_mask: np.ndarray, nodes: np.ndarray
    ) -> list[GradientTerm]:
        """Compute the gradient of the log-likelihood of classifying nodes as true or noise.

        Each of the ``windows`` starts with its context symbols. For the remaining symbols, ``loss_mask`` is 1
        or 0, and ``nodes`` holds the rows of the true nodes in its first half and the noise nodes in its second.
        """
        model, length = self.model, loss_mask.shape[1]
        embeddings = model.embed(windows)
        dimensions = model.weights.shape[1]
        histories = np.concatenate(
            [embeddings[:, i : i + length] for i in range(model.context)], axis=2
        )
        histories = histories.reshape(loss_mask.size, -1)
        predicted = histories @ model.positions
        outputs = model.weights.take(nodes.reshape(len(nodes), -1), axis=0)
        errors = -sigmoid(np.einsum("knd,nd->kn", outputs, predicted))
        errors[: len(nodes) // 2] += 1
        errors *= loss_mask.ravel()

        d_predicted = np.einsum("kn,knd->nd", errors, outputs)
        d_embeddings = np.zeros_like(embeddings)
        for i, matrix in enumerate(model.positions.reshape(-1, dimensions, dimensions)):
            d_embeddings[:, i : i + length] += (d_predicted @ matrix.T.copy()).reshape(
                *loss_mask.shape, -1
            )
        input_rows = np.array(
            [windows, model.kind_rows.take(windows)], np.intp
        ).reshape(2, -1)
        position_rows = len(model.weights) + np.arange(-len(model.positions), 0)[None]
        return [
            GradientTerm(nodes.reshape(errors.shape), errors, predicted),
            GradientTerm(
                input_rows,
                np.ones(input_rows.shape, errors.dtype),
                d_embeddings.reshape(-1, dimensions),
            ),
            GradientTerm(
                position_rows,
                np.ones(position_rows.shape, errors.dtype),
                histories.T @ d_predicted,
            ),
        ]

    def step(self, rows: np.ndarray, factors: np.ndarray, vectors: np.ndarray) -> None:
        """Apply the Adagrad update for one :class:`GradientTerm`."""
        mean_squares = np.einsum("nd,nd->n", vectors, vectors) / vectors.shape[1]
        np.add.at(
            self.squares, rows.ravel(), (np.square(factors) * mean_squares).ravel()
        )
        rates = np.empty((*rows.shape, 2), np.float32)
        rates[..., 0] = rates[..., 1] = (
            factors * _LEARNING_RATE / np.sqrt(self.squares.take(rows))
        )
        column_pairs = np.ascontiguousarray(vectors.view(np.complex64).T).view(
            np.float32
        )
        deltas = (column_pairs[:, None] * rates.reshape(len(rows), -1)).view(
            np.complex64
        )
        rows = rows.ravel()
        for column, delta in zip(self._columns, deltas.reshape(len(column_pairs), -1)):
            np.add.at(column, rows, delta)

    def _learn_stretches(self, windows: np.ndarray, loss_mask: np.ndarray) -> None:
        model = self.model
        nodes = np.empty((2 * _NUM_LEVELS, *loss_mask.shape), np.intp)
        for level, true_rows, noise_rows in zip(
            model.levels, nodes, nodes[_NUM_LEVELS:]
        ):
            path_nodes = windows[:, model.context :] // level.width
            true_rows[:] = level.first_row + path_nodes
            noise_rows[:] = level.first_row + level.draw_siblings(
                path_nodes, model.fan_out, self._random
            )
        for start in range(0, len(windows), _STRETCHES):
            batch = slice(start, start + _STRETCHES)
            for term in self.gradient(
                windows[batch], loss_mask[batch], nodes[:, batch]
            ):
                self.step(*term)
