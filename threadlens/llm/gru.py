"""NumPy implementation of a bidirectional GRU (Cho et al. 2014) that classifies every byte of a window.

Per-direction arrays are indexed first by direction, then by gate: update, reset, candidate.
"""

from __future__ import annotations

import math

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)

# Saturates the update gate so that padding leaves the hidden state unchanged.
_HOLD_STATE_BIAS = 40.0


class ByteGru:
    """Byte-level GRU. Inputs have shape (positions, windows), with short windows right-padded with `PADDING`."""

    def __init__(
        self, classes: int, hidden: int, seed: int = 0, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        self.inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden)).astype(dtype)
        self.recurrent = rng.normal(
            0, 0.3 / hidden**0.5, (2, 3, hidden, hidden)
        ).astype(dtype)
        self.outputs = rng.normal(0, 1 / hidden**0.5, (2, classes, hidden)).astype(
            dtype
        )
        self.bias = np.zeros((classes, 1), dtype)
        # Bias the update gate so that initial memory timescales range from two to about thirty bytes.
        self.inputs[:, _UPDATE] += np.linspace(0, 3.5, hidden, dtype=dtype)
        self.inputs[:, _UPDATE, PADDING] = _HOLD_STATE_BIAS

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(
        self, windows: np.ndarray, trace: list | None = None
    ) -> np.ndarray:
        """Return class probabilities of shape (positions, classes, windows), with zeros at padded positions."""
        seq_len, batch_size = windows.shape
        scores = np.empty((seq_len, len(self.bias), batch_size), self.bias.dtype)
        scores[:] = self.bias
        for direction, positions in enumerate(
            (range(seq_len), reversed(range(seq_len)))
        ):
            state = np.zeros((batch_size, self.recurrent.shape[-1]), self.bias.dtype)
            for position in positions:
                gates = self.inputs[direction].take(windows[position], axis=1)
                hidden_proj = state @ self.recurrent[direction]
                gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
                _apply_sigmoid(gates[:_CANDIDATE])
                update, reset, candidate = gates
                candidate += reset * hidden_proj[_CANDIDATE]
                np.tanh(candidate, out=candidate)
                prev_state, state = state, state - candidate
                state *= update
                state += candidate
                scores[position] += self.outputs[direction] @ state.T
                if trace is not None:
                    trace.append(
                        (
                            direction,
                            position,
                            prev_state,
                            gates,
                            hidden_proj[_CANDIDATE],
                            state,
                        )
                    )
        for position, score in enumerate(scores):
            score -= score.max(axis=0)
            np.exp(score, out=score)
            score *= (windows[position] != PADDING) / score.sum(axis=0)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy for `weights` using backpropagation through time."""
        trace: list = []
        d_logits = self.probabilities(windows, trace)
        valid_mask = windows != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        d_inputs, d_recurrent, d_outputs = (
            np.zeros_like(weights) for weights in self.weights[:3]
        )
        d_gates_by_pos = np.zeros(
            (2, 3, *windows.shape, d_inputs.shape[-1]), d_logits.dtype
        )
        d_next_state = [0.0, 0.0]
        for (
            direction,
            position,
            prev_state,
            (update, reset, candidate),
            hidden_proj,
            state,
        ) in reversed(trace):
            d_outputs[direction] += d_logits[position] @ state
            d_state = (
                d_next_state[direction] + d_logits[position].T @ self.outputs[direction]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_gates = np.stack(
                [d_update, d_candidate * hidden_proj * reset * (1 - reset), d_candidate]
            )
            d_gates_by_pos[direction, :, position] = d_gates
            d_gates[_CANDIDATE] *= reset
            d_recurrent[direction] += prev_state.T @ d_gates
            d_next_state[direction] = d_state * update + (
                d_gates @ self.recurrent[direction].swapaxes(1, 2)
            ).sum(axis=0)
        for direction, gate, unit in np.ndindex(2, 3, d_inputs.shape[-1]):
            byte_grads = np.bincount(
                windows.ravel(),
                d_gates_by_pos[direction, gate, ..., unit].ravel(),
                PADDING + 1,
            )
            d_inputs[direction, gate, :PADDING, unit] = byte_grads[:PADDING]
        return [d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        epochs: int,
        min_steps: int = 200,
        batch_size: int = 128,
        learning_rate: float = 0.03,
    ) -> None:
        """Train with Adam, gradient clipping and learning rate decay, adding epochs if needed to reach `min_steps`.

        Each epoch visits every window and oversamples minority classes to match the largest class.
        """
        rng = np.random.default_rng(0)
        max_class_size = np.bincount(labels).max()
        indices = np.concatenate(
            [
                np.resize(np.flatnonzero(labels == label), max_class_size)
                for label in np.unique(labels)
            ]
        )
        num_batches = math.ceil(len(indices) / batch_size)
        epochs = max(epochs, math.ceil(min_steps / num_batches))
        batches = (
            batch
            for _ in range(epochs)
            for batch in np.array_split(rng.permutation(indices), num_batches)
        )
        steps = epochs * num_batches
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            gradients = self.gradients(windows.take(batch, axis=1), labels[batch])
            norm = max(
                1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
            )
            step_size = (
                learning_rate
                * min(1, 2 * (1 - step / (steps + 1)))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / norm - m)
                v += 0.01 * ((gradient / norm) ** 2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-6)


def _apply_sigmoid(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
