"""A NumPy bidirectional GRU (Cho et al. 2014) for byte-level sequence labelling.

The input is a time-major matrix of symbols, with one row per time step and one column per sequence, so each step
is a few matrix operations vectorized over the batch and both directions.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads a sequence after the end of its text. It closes the update gate, so the hidden state is left unchanged.
PADDING_ID = 256
_N_SYMBOLS = 257
_CLOSED_GATE_LOGIT = -30.0

_ADAM_BETAS = (0.9, 0.99)


class BiGru(NamedTuple):
    """Model parameters. The first axis of the gate arrays is (update, reset), and `h` is the hidden size."""

    gate_inputs: np.ndarray  # (gate, direction * symbol, h)
    gate_weights: np.ndarray  # (gate, direction, h, h)
    candidate_inputs: np.ndarray  # (direction * symbol, h)
    candidate_weights: np.ndarray  # (direction, h, h)
    output_weights: np.ndarray  # (direction, label, h)
    output_bias: np.ndarray  # (label, 1)

    @classmethod
    def random(cls, n_labels: int, hidden_size: int, rng: np.random.Generator) -> BiGru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        weight_scale = 0.5 / np.sqrt(hidden_size)
        network = cls(
            sample_normal(0.1, 2, 2 * _N_SYMBOLS, hidden_size),
            sample_normal(weight_scale, 2, 2, hidden_size, hidden_size),
            sample_normal(0.3, 2 * _N_SYMBOLS, hidden_size),
            sample_normal(weight_scale, 2, hidden_size, hidden_size),
            sample_normal(weight_scale, 2, n_labels, hidden_size),
            sample_normal(0, n_labels, 1),
        )
        # Vary the update gate bias so that hidden units start with a range of memory timescales.
        network.gate_inputs[0] += np.linspace(0.5, -1.5, hidden_size, dtype=np.float32)
        network.gate_inputs[0, [PADDING_ID, _N_SYMBOLS + PADDING_ID]] = (
            _CLOSED_GATE_LOGIT
        )
        return network

    def label(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (time step, label, sequence). Padded positions are 0."""
        state = self._start(symbols)
        logits = np.empty(
            (len(symbols), 2, len(self.output_bias), symbols.shape[1]), state.dtype
        )
        for t, inputs in enumerate(_bidirectional_indices(symbols)):
            state, _, _ = self._step(inputs, state)
            np.matmul(self.output_weights, state.mT, out=logits[t])
        return self._probabilities(logits, symbols)

    def gradient(self, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, BiGru]:
        """Compute the loss and its gradient using backpropagation through time.

        The loss is the per-position cross entropy against the sequence's label. Sequences are weighted equally.
        """
        inputs = _bidirectional_indices(symbols)
        steps = []
        state = self._start(symbols)
        for step_inputs in inputs:
            steps.append((state, *self._step(step_inputs, state)))
            state = steps[-1][1]
        prev_states, next_states, gates, candidates = map(np.stack, zip(*steps))
        update, reset = gates[:, 0], gates[:, 1]

        mask = (symbols != PADDING_ID).astype(state.dtype)
        loss_weights = mask / (mask.sum(axis=0) * len(labels))
        d_logits = self._probabilities(self.output_weights @ next_states.mT, symbols)
        target_idx = (slice(None), labels, np.arange(len(labels)))
        loss = -float(
            (loss_weights * np.log(np.maximum(d_logits[target_idx], 1e-30))).sum()
        )
        d_logits[target_idx] -= 1
        d_logits *= loss_weights[:, None]
        d_outputs = np.stack([d_logits, d_logits[::-1]], axis=1)

        # Precompute the factors that do not depend on later steps, vectorized over time.
        d_next_states = d_outputs.mT @ self.output_weights
        d_candidates = update * (1 - candidates**2)
        d_gates = (
            2
            * gates
            * (1 - gates)
            * np.stack([candidates - prev_states, prev_states], axis=1)
        )
        d_recurrent = np.zeros_like(state)
        for t in reversed(range(len(symbols))):
            d_state = d_next_states[t] + d_recurrent
            d_candidates[t] *= d_state
            d_reset_state = d_candidates[t] @ self.candidate_weights.mT
            d_gates[t, 0] *= d_state
            d_gates[t, 1] *= d_reset_state
            d_via_gates = d_gates[t] @ self.gate_weights.mT
            d_recurrent = (
                d_state * (1 - update[t])
                + d_reset_state * reset[t]
                + d_via_gates[0]
                + d_via_gates[1]
            )

        return loss, BiGru(
            np.stack(
                [
                    _sum_gradients_by_symbol(inputs, d_gates[:, gate])
                    for gate in range(2)
                ]
            ),
            (prev_states.mT[:, None] @ d_gates).sum(axis=0),
            _sum_gradients_by_symbol(inputs, d_candidates),
            ((reset * prev_states).mT @ d_candidates).sum(axis=0),
            (d_outputs @ next_states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of symbols and labels, using the corresponding learning rate."""
        beta1, beta2 = _ADAM_BETAS
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (batch, lr) in enumerate(zip(batches, learning_rates), start=1):
            for weights, grad, m, v in zip(
                self, self.gradient(*batch)[1], first_moments, second_moments
            ):
                m += (1 - beta1) * (grad - m)
                v += (1 - beta2) * (grad**2 - v)
                weights -= (
                    lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-7)
                )

    def _start(self, symbols: np.ndarray) -> np.ndarray:
        return np.zeros(
            (2, symbols.shape[1], self.candidate_inputs.shape[1]),
            self.candidate_inputs.dtype,
        )

    def _step(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next hidden state, gates and candidate state. Gates use (1 + tanh) / 2 as a cheaper sigmoid."""
        gates = state @ self.gate_weights
        gates += self.gate_inputs.take(inputs, axis=1)
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = (gates[1] * state) @ self.candidate_weights
        candidate += self.candidate_inputs.take(inputs, axis=0)
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[0]
        next_state += state
        return next_state, gates, candidate

    def _probabilities(self, logits: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        scores = logits[:, 0] + logits[::-1, 1] + self.output_bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (symbols != PADDING_ID)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding tables, with shape (time step, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + _N_SYMBOLS], axis=1).astype(np.intp)


def _sum_gradients_by_symbol(inputs: np.ndarray, grads: np.ndarray) -> np.ndarray:
    unit_grads = grads.reshape(inputs.size, -1).T
    return np.stack(
        [np.bincount(inputs.ravel(), grad, 2 * _N_SYMBOLS) for grad in unit_grads],
        axis=1,
    ).astype(grads.dtype)
