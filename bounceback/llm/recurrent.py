"""A bidirectional LSTM in NumPy that predicts a probability for each item of a sequence.

Variable-length sequences are batched without padding and sorted longest first, so each time step
is a single matrix product over both directions of all sequences that are still active.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from bounceback.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)
from bounceback.llm.learning import sigmoid

_SEQUENCES_PER_STEP = 48
_LEARNING_RATE = 0.015
_MAX_GRADIENT_NORM = 1.0
_WEIGHT_DECAY = 0.05

# Each input feature is dropped for this fraction of sequences, so the model relies on no single one.
_INPUT_DROPOUT = 0.15


class _Schedule(NamedTuple):
    """Item indices in processing order for each direction, and the slice for each time step."""

    items: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, lengths: np.ndarray) -> "_Schedule":
        seq_ids = counts_to_row_indices(lengths)
        time_steps = concat_ranges(0, lengths)
        offsets = counts_to_offsets(lengths)
        forward = np.lexsort((seq_ids, -lengths[seq_ids], time_steps))
        backward = (offsets[seq_ids + 1] - 1 - time_steps)[forward]
        steps = [
            slice(*bounds)
            for bounds in pairwise(counts_to_offsets(np.bincount(time_steps)))
        ]
        return cls(np.stack([forward, backward]), steps)


class _ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, cached for backpropagation."""

    schedule: _Schedule
    embedded: np.ndarray
    states: list[tuple[np.ndarray, ...]]
    context: np.ndarray
    probabilities: np.ndarray


class BiLstm(NamedTuple):
    """A dense layer, one LSTM per direction, and a logistic output layer over all three."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Create a randomly initialised network. Gate order is input, forget, output, candidate."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        weights = (
            init_weights(input_size, hidden_size),
            np.zeros(hidden_size),
            init_weights(2, hidden_size, 4 * hidden_size),
            init_weights(2, hidden_size, 4 * hidden_size),
            np.tile(np.repeat([0, 1, 0, 0], hidden_size), (2, 1, 1)),
            init_weights(3 * hidden_size, 1).ravel(),
            np.zeros(1),
        )
        return cls(*[values.astype(np.float32) for values in weights])

    def predict(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a probability per row of ``features``, split into sequences by ``lengths``."""
        return self._forward(features, lengths).probabilities

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradient of the mean log loss by backpropagation. NaN labels contribute 0."""
        schedule, embedded, states, context, probabilities = self._forward(
            features, lengths
        )
        d_logits = np.nan_to_num(probabilities - labels).astype(context.dtype) / len(
            labels
        )
        d_embedded, *d_directions = np.split(
            np.outer(d_logits, self.readout), 3, axis=1
        )
        d_outputs = np.stack(
            [grad[indices] for grad, indices in zip(d_directions, schedule.items)]
        )
        d_gates = np.zeros((2, len(features), self.gate_bias.shape[-1]), context.dtype)
        prev_hidden = np.zeros_like(d_outputs)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), embedded.shape[1]), context.dtype
        )
        for step, state in zip(reversed(schedule.steps), reversed(states), strict=True):
            (
                prev_hidden[:, step],
                prev_cell,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                tanh_cell,
            ) = state
            active = slice(prev_cell.shape[1])
            d_hidden = d_outputs[:, step] + d_hidden_next[:, active]
            d_cell = d_cell_next[:, active] + d_hidden * output_gate * (
                1 - tanh_cell**2
            )
            d_step_gates = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[:, step] = np.concatenate(d_step_gates, axis=-1)
            d_hidden_next[:, active] = d_gates[:, step] @ self.state_weights.mT
            d_cell_next[:, active] = d_cell * forget_gate
        for indices, d_input in zip(
            schedule.items, d_gates @ self.input_weights.mT, strict=True
        ):
            d_embedded[indices] += d_input
        d_embedded *= embedded > 0
        return BiLstm(
            features.T @ d_embedded,
            d_embedded.sum(axis=0),
            embedded[schedule.items].mT @ d_gates,
            prev_hidden.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            d_logits @ context,
            d_logits.sum(keepdims=True),
        )

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        schedule = _Schedule.of(lengths)
        hidden_size = len(self.embedding_bias)
        embedded = np.maximum(features @ self.embedding + self.embedding_bias, 0)
        projected = embedded[schedule.items] @ self.input_weights + self.gate_bias
        outputs = np.zeros((2, *embedded.shape), embedded.dtype)
        states = []
        hidden = cell = np.zeros((2, len(lengths), hidden_size), embedded.dtype)
        for step in schedule.steps:
            hidden = hidden[:, : step.stop - step.start]
            cell = cell[:, : step.stop - step.start]
            gate_logits = projected[:, step] + hidden @ self.state_weights
            gates, candidate = sigmoid(gate_logits[..., :-hidden_size]), np.tanh(
                gate_logits[..., -hidden_size:]
            )
            input_gate, forget_gate, output_gate = (
                gates[..., i : i + hidden_size]
                for i in (0, hidden_size, 2 * hidden_size)
            )
            tanh_cell = np.tanh(
                next_cell := forget_gate * cell + input_gate * candidate
            )
            states.append(
                (
                    hidden,
                    cell,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    tanh_cell,
                )
            )
            hidden, cell = output_gate * tanh_cell, next_cell
            outputs[:, step] = hidden
        aligned_outputs = [
            output[np.argsort(indices)]
            for output, indices in zip(outputs, schedule.items)
        ]
        context = np.hstack([embedded, *aligned_outputs])
        probabilities = sigmoid(context @ self.readout + self.readout_bias)
        return _ForwardCache(schedule, embedded, states, context, probabilities)


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int,
    num_steps: int,
    seed: int,
) -> BiLstm:
    """Train a network on (features, labels) sequences with AdamW and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = BiLstm.untrained(examples[0][0].shape[1], hidden_size, rng)
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(examples), size=_SEQUENCES_PER_STEP)
        batch = [examples[index] for index in batch_indices]
        features, labels = map(np.concatenate, zip(*batch))
        lengths = np.array([len(seq_labels) for _, seq_labels in batch])
        keep_mask = rng.random((len(batch), features.shape[1])) >= _INPUT_DROPOUT
        features *= np.repeat(
            keep_mask / np.float32(1 - _INPUT_DROPOUT), lengths, axis=0
        )
        gradients = network.gradient(features, lengths, labels)
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / num_steps)
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            network, gradients, moments, strict=True
        ):
            gradient /= max(grad_norm / _MAX_GRADIENT_NORM, 1)
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-7)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network
