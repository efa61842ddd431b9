"""A bidirectional gated recurrent unit (GRU) network for per-byte classification (Cho et al., 2014).

Both directions are computed in the same array operations: the hidden state concatenates the forward and
backward states, and the recurrent matrices are block-diagonal to keep the two independent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.descent import Weights, sum_by_key

# Token for right-padding segments. Its input weights are fixed at zero, so a zero hidden state stays zero.
PAD = 256
_VOCAB_SIZE = PAD + 1


def _block_diagonal_mask(rows: int, columns: int) -> np.ndarray:
    return np.kron(np.eye(2, dtype=np.float32), np.ones((rows, columns), np.float32))


def _stack_bidirectional(tokens: np.ndarray) -> np.ndarray:
    return np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=2)


@dataclass(frozen=True)
class ByteGru:
    """GRU over ``tokens`` of shape (time, segment). Gate weights are stacked as update, reset, candidate."""

    weights: Weights

    @classmethod
    def initial(
        cls, num_classes: int, hidden: int, rng: np.random.Generator
    ) -> ByteGru:
        """Create a randomly initialised network with ``hidden`` units per direction."""
        weights = {
            "input": rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden)),
            "recurrent": rng.normal(0, hidden**-0.5, (3, 2 * hidden, 2 * hidden))
            * _block_diagonal_mask(hidden, hidden),
            "output": rng.normal(0, hidden**-0.5, (2 * num_classes, 2 * hidden))
            * _block_diagonal_mask(num_classes, hidden),
        }
        # Bias the update gates towards zero so the hidden state retains information from the start of training.
        weights["input"][0] -= 1
        weights["input"][:, PAD::_VOCAB_SIZE] = 0
        return cls(
            {name: weight.astype(np.float32) for name, weight in weights.items()}
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (class, time, segment), with zeros at padded positions."""
        recurrent = self.weights["recurrent"]
        states = np.empty((*tokens.shape, recurrent.shape[1]), recurrent.dtype)
        for t, (state, *_) in enumerate(self._steps(tokens)):
            states[t] = state
        return self._classify(states) * (tokens != PAD)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean per-byte cross-entropy loss by backpropagation through time."""
        states, gates, candidates, hidden_proj = map(
            np.stack, zip(*self._steps(tokens))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        state_size = states.shape[2]
        valid_mask = tokens != PAD

        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= valid_mask / max(valid_mask.sum(), 1)
        d_stacked_logits = np.concatenate([d_logits, d_logits[:, ::-1]]).reshape(
            2 * len(d_logits), -1
        )
        d_states = (d_stacked_logits.T @ self.weights["output"]).reshape(states.shape)

        d_inputs = np.empty_like(hidden_proj)
        d_hidden_proj = np.empty_like(hidden_proj)
        d_prev_state = 0
        recurrent_transposed = self.weights["recurrent"].transpose(0, 2, 1).copy()
        for t in reversed(range(len(tokens))):
            (update, reset), candidate = gates[t], candidates[t]
            d_state = d_states[t] + d_prev_state
            d_candidate = d_state * update * (1 - candidate**2)
            d_inputs[t, 0] = d_state * (candidate - prev_states[t])
            d_inputs[t, 1] = d_candidate * hidden_proj[t, 2]
            d_inputs[t, :2] *= 2 * gates[t] * (1 - gates[t])
            d_inputs[t, 2] = d_candidate
            d_hidden_proj[t] = d_inputs[t]
            d_hidden_proj[t, 2] *= reset
            d_prev_state = d_state * (1 - update) + (
                d_hidden_proj[t] @ recurrent_transposed
            ).sum(axis=0)

        hidden = state_size // 2
        d_embeddings = d_inputs.swapaxes(0, 1).reshape(3, -1, hidden).swapaxes(0, 1)
        d_input = sum_by_key(
            _stack_bidirectional(tokens).ravel(), d_embeddings, 2 * _VOCAB_SIZE
        ).swapaxes(0, 1)
        d_input[:, PAD::_VOCAB_SIZE] = 0
        d_recurrent = prev_states.reshape(-1, state_size).T @ d_hidden_proj.swapaxes(
            0, 1
        ).reshape(3, -1, state_size)
        return {
            "input": d_input,
            "recurrent": d_recurrent * _block_diagonal_mask(hidden, hidden),
            "output": d_stacked_logits
            @ states.reshape(-1, state_size)
            * _block_diagonal_mask(len(d_logits), hidden),
        }

    def _steps(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the hidden state, both gates, the candidate state and the recurrent projections for each time step."""
        embeddings = self.weights["input"]
        recurrent = self.weights["recurrent"]
        state = np.zeros((tokens.shape[1], recurrent.shape[1]), recurrent.dtype)
        for token_pairs in _stack_bidirectional(tokens):
            inputs = embeddings.take(token_pairs, axis=1).reshape(3, *state.shape)
            hidden_proj = state @ recurrent
            gates, candidate = inputs[:2], inputs[2]
            # Compute sigmoid(2x) in place as (tanh(x) + 1) / 2.
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state + gates[0] * (candidate - state)
            yield state, gates, candidate, hidden_proj

    def _classify(self, states: np.ndarray) -> np.ndarray:
        stacked_logits = self.weights["output"] @ states.reshape(-1, states.shape[2]).T
        forward, backward = stacked_logits.reshape(2, -1, *states.shape[:2])
        logits = forward + backward[:, ::-1]
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=0)
        return probs
