"""Bidirectional GRU (Cho et al., 2014) that predicts a label for each byte in a window.

Gates and candidate states use the softsign activation, x / (1 + |x|), which is several times faster than
tanh in NumPy. Both directions are computed in one array, with the second reading the window in reverse.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Windows are right-padded with this byte, which never occurs in UTF-8. Its input weights stay zero, so the
# backward hidden state is still zero when it reaches the text.
PADDING = 0xFF
_SMALLEST_BATCH, _LARGEST_BATCH = 64, 192


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class BidirectionalGRU(NamedTuple):
    """GRU weights. A leading axis of size 3 indexes (update gate, reset gate, candidate)."""

    inputs: np.ndarray  # (3, 2 * 256, hidden), indexed by direction and byte
    recurrent: np.ndarray  # (3, 2, hidden, hidden)
    readout: np.ndarray  # (2, labels, hidden)
    bias: np.ndarray  # (labels, 1)

    @classmethod
    def random(
        cls, n_hidden: int, n_labels: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        inputs = rng.normal(0, 0.3, (3, 2, 256, n_hidden))
        inputs[0] -= 1
        inputs[:, :, PADDING] = 0
        recurrent = rng.normal(0, n_hidden**-0.5, (3, 2, n_hidden, n_hidden))
        readout = rng.normal(0, n_hidden**-0.5, (2, n_labels, n_hidden))
        weights = (
            inputs.reshape(3, 512, n_hidden),
            recurrent,
            readout,
            np.zeros((n_labels, 1)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes `(position, window)` to probabilities `(position, label, window)`. Padded positions are zero."""
        return self.read(windows)[0]

    def read(
        self, windows: np.ndarray, initial_states: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and final hidden states, starting from initial states `(direction, window, hidden)`."""
        states = np.stack(
            [
                step.after
                for step in self._steps(_input_indices(windows), initial_states)
            ]
        )
        return self._read_out(states, windows), states[-1]

    def guess_last_states(self, windows: np.ndarray, n_bytes: int) -> np.ndarray:
        """Approximate the final hidden states using only the last `n_bytes` in each direction."""
        boundary_bytes = np.concatenate([windows[:n_bytes], windows[-n_bytes:]])
        return deque(self._steps(_input_indices(boundary_bytes)[n_bytes:]), 1)[0].after

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalGRU]:
        """Return mean per-byte cross-entropy against window labels and its gradient (backpropagation through time)."""
        input_ids = _input_indices(windows)
        mask = windows != PADDING
        window_idx = np.arange(len(labels))
        steps = list(self._steps(input_ids))
        states = np.stack([step.after for step in steps])
        errors = self._read_out(states, windows)
        loss = -np.log(errors[:, labels, window_idx][mask] + 1e-30).mean()
        errors[:, labels, window_idx] -= mask
        errors = np.stack([errors, errors[::-1]], axis=1) / int(mask.sum())

        d_states = errors.swapaxes(2, 3) @ self.readout
        d_step_inputs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = 0
        for position, step in reversed(list(enumerate(steps))):
            (update, reset), d_hidden = step.gates, d_states[position] + d_next
            d_candidate = d_hidden * update * (1 - np.abs(step.candidate)) ** 2
            d_preact = np.stack(
                [
                    d_hidden * (step.candidate - step.before),
                    d_candidate * step.recalled,
                    d_candidate,
                ]
            )
            d_preact[:2] *= (1 - np.abs(2 * step.gates - 1)) ** 2 / 2
            d_step_inputs[position] = d_preact
            d_preact[2] *= reset
            d_recurrent += step.before.swapaxes(1, 2) @ d_preact
            d_next = d_hidden * (1 - update) + (
                d_preact @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        unit_grads = d_step_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, input_ids.size)
        d_embedding = np.stack(
            [np.bincount(input_ids.ravel(), grad, 512) for grad in unit_grads]
        ).astype(states.dtype)
        d_embedding[:, [PADDING, 256 + PADDING]] = 0
        d_inputs = d_embedding.reshape(3, -1, 512).swapaxes(1, 2)
        d_bias = errors[:, 0].sum(axis=(0, 2))[:, None]
        return float(loss), BidirectionalGRU(
            d_inputs, d_recurrent, (errors @ states).sum(axis=0), d_bias
        )

    def _steps(
        self, input_ids: np.ndarray, state: np.ndarray | None = None
    ) -> Iterator[_StepCache]:
        if state is None:
            state = np.zeros(
                (*input_ids.shape[1:], self.recurrent.shape[-1]), self.recurrent.dtype
            )
        for step_ids in input_ids:
            input_proj = self.inputs.take(step_ids, axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _activate_in_place(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            _activate_in_place(candidate)
            next_state = candidate - state
            next_state *= gates[0]
            next_state += state
            yield _StepCache(state, gates, hidden_proj[2], candidate, next_state)
            state = next_state

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = self.readout[0] @ states[:, 0].swapaxes(1, 2)
        logits += (self.readout[1] @ states[:, 1].swapaxes(1, 2))[::-1]
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs *= (windows != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs


def train(
    windows: np.ndarray, labels: np.ndarray, n_hidden: int, n_steps: int, seed: int = 0
) -> BidirectionalGRU:
    """Train a network with Adam for at least `n_steps` batches, running full epochs over the shuffled windows."""
    rng = np.random.default_rng(seed)
    network = BidirectionalGRU.random(n_hidden, labels.max() + 1, rng)
    n_epochs = -(-n_steps * _SMALLEST_BATCH // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    n_steps = max(n_steps, -(-len(order) // _LARGEST_BATCH))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch in enumerate(np.array_split(order, n_steps), 1):
        _, grads = network.loss_and_gradient(windows[:, batch], labels[batch])
        grad_norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
        learning_rate = (
            0.06
            * min(1, 2 * (1 - (step - 1) / n_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad = grad / max(grad_norm, 1)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row index into the input weights for each `(step, direction, window)`."""
    return np.stack([windows, windows[::-1] + np.intp(256)], axis=1)


def _activate_in_place(values: np.ndarray) -> None:
    divisor = np.abs(values)
    divisor += 1
    values /= divisor
