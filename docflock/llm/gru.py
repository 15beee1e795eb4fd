"""A bidirectional GRU for byte-level sequence labelling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding symbol. Its input weights stay zero, so it leaves a zero hidden state unchanged, and the
# backward direction starts at the true end of the sequence without a mask.
PAD = 256


class ByteGru(NamedTuple):
    """GRU weights. Gate order is update, reset, candidate; direction order is forward, backward."""

    inputs: np.ndarray  # shape: (gate, direction, symbol, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    output: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)

    @classmethod
    def initial(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(0, 0.3, (3, 2, PAD + 1, hidden_size))
        inputs[0] += 1
        inputs[:, :, PAD] = 0
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        output = rng.normal(0, 0.5 / hidden_size**0.5, (2, num_labels, hidden_size))
        weights = inputs, recurrent, output, np.zeros((num_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(
        self, symbols: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return (position, label, sequence) probabilities for (position, sequence) symbols.

        If ``tape`` is given, the activations that ``gradients`` needs are appended at each step.
        """
        indices = _to_bidirectional_indices(symbols)
        embeddings = self.inputs.reshape(3, 2 * (PAD + 1), -1)
        state = np.zeros((*indices.shape[1:], embeddings.shape[-1]), embeddings.dtype)
        direction_logits = np.empty(
            (len(indices), 2, len(self.bias), indices.shape[-1]), embeddings.dtype
        )
        for t, step_indices in enumerate(indices):
            activations = embeddings.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = activations[:2], activations[2]
            gates += hidden_proj[:2]
            # sigmoid(2x) = (1 + tanh(x)) / 2, which is faster and cannot overflow.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= gates[0]
            next_state += candidate
            if tape is not None:
                tape.append((state, *activations, hidden_proj[2], next_state))
            state = next_state
            np.matmul(self.output, state.transpose(0, 2, 1), out=direction_logits[t])
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Return the gradients of the mean cross-entropy loss, by backpropagation through time."""
        tape, mask = [], symbols != PAD
        d_logits = self.probabilities(symbols, tape)
        d_logits -= labels[:, None] == np.arange(len(self.bias))[:, None]
        d_logits *= (mask / mask.sum())[:, None]
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        grads = ByteGru(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        d_inputs = np.empty((len(tape), 3, *tape[0][0].shape), d_logits.dtype)
        d_state = np.zeros_like(tape[0][0])
        for t in reversed(range(len(tape))):
            prev_state, update, reset, candidate, candidate_proj, next_state = tape[t]
            grads.output[:] += d_direction_logits[t] @ next_state
            d_state += d_direction_logits[t].transpose(0, 2, 1) @ self.output
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_inputs[t, 0] = (
                d_state * (prev_state - candidate) * 2 * update * (1 - update)
            )
            d_inputs[t, 1] = d_candidate * candidate_proj * 2 * reset * (1 - reset)
            d_inputs[t, 2] = d_candidate
            d_hidden_proj = d_inputs[t].copy()
            d_hidden_proj[2] *= reset
            grads.recurrent[:] += prev_state.transpose(0, 2, 1) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.transpose(0, 1, 3, 2)
            ).sum(0)

        hidden_size = self.inputs.shape[-1]
        flat_indices = (
            _to_bidirectional_indices(symbols)[..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for gate, grad in enumerate(grads.inputs):
            grad.flat = np.bincount(flat_indices, d_inputs[:, gate].ravel(), grad.size)
        grads.inputs[:, :, PAD] = 0
        return grads


def _to_bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into the input embedding table, shaped (step, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + PAD + 1], axis=1).astype(np.intp)
