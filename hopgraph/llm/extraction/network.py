"""A NumPy bidirectional LSTM that outputs one logit per time step.

A batch is a single matrix of concatenated sequences plus their offsets. No padding is used: time step t is computed
only for sequences that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

DIRECTIONS = ("forward", "backward")


class BidirectionalLSTM:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over all three."""

    def __init__(self, n_inputs: int, width: int, rng: np.random.Generator):
        def init_glorot(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, np.sqrt(2 / (fan_in + fan_out)), (fan_in, fan_out))

        self.width = width
        weights = {"dense": init_glorot(n_inputs, width), "dense_bias": np.zeros(width)}
        weights |= {
            "output": init_glorot(3 * width, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        for direction in DIRECTIONS:
            weights[f"{direction}_input"] = init_glorot(width, 4 * width)
            weights[f"{direction}_state"] = init_glorot(width, 4 * width)
            # Input, forget and output gates, then the cell candidate. A forget bias of 1 retains state early on.
            weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], width)
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class at each time step."""
        return self._forward(inputs, offsets)[0]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        lr_schedule: Iterable[float],
    ) -> None:
        """Run one Adam step per learning rate on `(inputs, offsets, labels)` batches with labels of 0 or 1."""
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step, (lr, batch) in enumerate(zip(lr_schedule, batches), 1):
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= (
                    lr * first_moments[name] / (1 - 0.9**step) / denominator
                )

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        logits, features, caches = self._forward(inputs, offsets)
        d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(features.dtype)
        gradients = {
            "output": _single_threaded_matmul(features.T, d_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        dense = features[:, : self.width]
        d_dense, *d_states = np.split(
            np.outer(d_logits, self.weights["output"]), 3, axis=1
        )
        for direction, cache, d_state in zip(DIRECTIONS, caches, d_states):
            d_gates, prev_states = self._unroll(direction, cache, d_state)
            gradients[f"{direction}_input"] = _single_threaded_matmul(dense.T, d_gates)
            gradients[f"{direction}_state"] = _single_threaded_matmul(
                prev_states.T, d_gates
            )
            gradients[f"{direction}_bias"] = d_gates.sum(axis=0)
            d_dense = d_dense + _single_threaded_matmul(
                d_gates, self.weights[f"{direction}_input"].T
            )
        d_dense *= dense > 0
        return gradients | {
            "dense": _single_threaded_matmul(inputs.T, d_dense),
            "dense_bias": d_dense.sum(axis=0),
        }

    def _forward(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple[list, ...]]:
        dense = np.maximum(
            _single_threaded_matmul(inputs, self.weights["dense"])
            + self.weights["dense_bias"],
            0,
        )
        states, caches = zip(
            *(self._read(direction, dense, offsets) for direction in DIRECTIONS)
        )
        features = np.hstack([dense, *states])
        return (
            _single_threaded_matmul(features, self.weights["output"])
            + self.weights["output_bias"],
            features,
            caches,
        )

    def _read(
        self, direction: str, dense: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Run the LSTM in one direction and return its hidden states and the activation cache for `_unroll`."""
        width, lengths = self.width, np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        starts, stride = (
            (offsets[:-1], 1) if direction == "forward" else (offsets[1:] - 1, -1)
        )
        starts = starts[longest_first]
        input_proj = (
            _single_threaded_matmul(dense, self.weights[f"{direction}_input"])
            + self.weights[f"{direction}_bias"]
        )
        states, cache = np.zeros_like(dense), []
        state = cell = np.zeros((len(lengths), width), dense.dtype)
        for step, n in enumerate(batch_sizes):
            rows = starts[:n] + stride * step
            prev_state = state[:n]
            prev_cell = cell[:n]
            preact = input_proj[rows] + prev_state @ self.weights[f"{direction}_state"]
            gates = _sigmoid(preact[:, : 3 * width])
            candidate = np.tanh(preact[:, 3 * width :])
            cell = (
                gates[:, :width] * candidate + gates[:, width : 2 * width] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            states[rows] = state = gates[:, 2 * width :] * tanh_cell
            cache.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        return states, cache

    def _unroll(
        self, direction: str, cache: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate one direction and return each step's pre-activation gradients and previous hidden state."""
        width = self.width
        d_preact = np.zeros((len(d_states), 4 * width), d_states.dtype)
        prev_states = np.zeros_like(d_states)
        d_state_next, d_cell_next = np.zeros(
            (2, len(cache[0][0]), width), d_states.dtype
        )
        for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(cache):
            n = len(rows)
            d_state = d_states[rows] + d_state_next[:n]
            d_cell = (
                d_state * gates[:, 2 * width :] * (1 - tanh_cell**2) + d_cell_next[:n]
            )
            d_gates = (
                np.hstack([d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell])
                * gates
                * (1 - gates)
            )
            d_preact[rows] = d_step = np.hstack(
                [d_gates, d_cell * gates[:, :width] * (1 - candidate**2)]
            )
            d_state_next[:n] = d_step @ self.weights[f"{direction}_state"].T
            d_cell_next[:n] = d_cell * gates[:, width : 2 * width]
            prev_states[rows] = prev_state
        return d_preact, prev_states


def _single_threaded_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` on one thread. BLAS would use all cores, and stalls when Spark keeps them busy."""
    return np.einsum("ij,j...->i...", left, right)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
