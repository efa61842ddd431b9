"""A small causal language model: one masked self-attention layer followed by a two-level hierarchical softmax.

Token ids are ordered by descending frequency and partitioned into classes. The model predicts a class, then a token
within it, so a prediction needs a few dozen logits rather than one per vocabulary entry (Goodman, "Classes for fast
maximum entropy training", 2001). Exponentiated logits scale the unigram priors, which the untrained model predicts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.llm.descent import Weights

# Bound the magnitude of scores so that their exponentials fit in float32.
_MAX_SCORE = 30
# exp2 is cheaper than exp, so scores are converted to base 2.
_LOG2_E = math.log2(math.e)
# Block sizes that keep the softmax scores and the attention matrices in the CPU cache.
_SCORES_PER_BLOCK = 80_000
_WINDOWS_PER_BLOCK = 250


def _gather_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix.take(indices, axis=1, mode="wrap")


def _scatter_add_columns(
    indices: np.ndarray, values: np.ndarray, n_columns: int
) -> np.ndarray:
    """Sum the columns of ``values`` by index into ``n_columns`` columns (backward pass of :func:`_gather_columns`)."""
    return np.array(
        [np.bincount(indices, row, n_columns) for row in values], values.dtype
    )


def _iter_softmax_blocks(
    positions: tuple[int, int], units: tuple[int, int]
) -> Iterator[tuple[slice, slice]]:
    """Split a softmax over ranges of positions and output units into cache-sized blocks of positions."""
    step = max(_SCORES_PER_BLOCK // (units[1] - units[0]), 1)
    return (
        (slice(start, min(start + step, positions[1])), slice(*units))
        for start in range(*positions, step)
    )


def _exp_logits(w_output: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    logits = w_output.T @ hidden
    return np.exp2(logits, out=logits)


@dataclass(frozen=True)
class CausalAttention:
    """Causal self-attention model. Its output units are the tokens, then the classes, each with a unigram prior.

    Activations have one column per position, with windows concatenated to keep numpy's inner loops long.
    Attention has one matrix per window, with a row for each key and a column for each query.
    """

    weights: Weights
    classes: np.ndarray
    priors: np.ndarray

    @classmethod
    def initial(
        cls, unigram_probs: np.ndarray, width: int, context: int
    ) -> CausalAttention:
        """Initialise an untrained model with hidden size ``width`` and a window of ``context`` tokens."""
        # Balancing classes by their sum of sqrt(probability) minimises the expected number of logits.
        sqrt_probs = np.sqrt(unigram_probs)
        classes = np.unique(
            np.floor(np.cumsum(sqrt_probs) - sqrt_probs), return_inverse=True
        )[1].astype(np.uint16)
        class_priors = np.bincount(classes, unigram_probs)
        priors = np.concatenate(
            [unigram_probs / class_priors[classes], class_priors]
        ).astype(np.float32)
        rng = np.random.default_rng(0)
        weights = {
            "embedding": rng.normal(0, 0.3, (width, len(unigram_probs))).T.copy(),
            "query": rng.normal(0, 0.1, (width, width)),
            "distance": -np.log(np.maximum(np.arange(context), 1)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "own": np.eye(width),
            "output": np.zeros((width, len(priors))),
        }
        return cls(
            {name: weight.astype(np.float32) for name, weight in weights.items()},
            classes,
            priors,
        )

    @property
    def context(self) -> int:
        """The context window length in tokens."""
        return len(self.weights["distance"])

    def log_probabilities(
        self, inputs: np.ndarray, flat_positions: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural-log probability of following its position in the flattened windows."""
        blocks = np.array_split(inputs, math.ceil(len(inputs) / _WINDOWS_PER_BLOCK))
        w_output, (order, counts) = self._output(), self._by_token(targets)
        hidden = _gather_columns(
            np.hstack([self._attend(block)[0] for block in blocks]),
            flat_positions[order],
        )
        w_output_base2 = _LOG2_E * w_output
        normalisers = np.empty((2, len(targets)), hidden.dtype)
        for level, positions, units in self._softmaxes(counts):
            normalisers[level, positions] = self.priors[units] @ _exp_logits(
                w_output_base2[:, units], hidden[:, positions]
            )
        unigram_probs = (
            self.priors[: len(self.classes)]
            * self.priors[len(self.classes) :][self.classes]
        )
        logits = np.einsum(
            "dn,dn->n", hidden, self._with_class(w_output).repeat(counts, axis=1)
        )
        log_probs = np.empty_like(logits)
        log_probs[order] = (
            logits
            + np.log(unigram_probs).repeat(counts)
            - np.log(normalisers).sum(axis=0)
        )
        return log_probs

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute gradients of the mean negative log-likelihood of ``targets``, which has the shape of ``inputs``."""
        hidden, keys, padded, attention, normalisers, attended = self._attend(inputs)
        embedded = padded[:-1]
        w_query = self.weights["query"]
        d_hidden, d_output = self._output_gradients(hidden, targets.ravel())
        d_hidden *= 1 - hidden * hidden

        d_sums = np.empty_like(padded)
        d_attended = np.divide(
            self.weights["value"].T @ d_hidden, normalisers, out=d_sums[:-1]
        )
        d_sums[-1] = -np.einsum("dn,dn->n", d_attended, attended)
        d_scores = self._by_window(padded).swapaxes(1, 2) @ self._by_window(d_sums)
        d_scores *= attention
        d_queries = self._mix(embedded, d_scores)

        d_keys = (d_scores @ keys).reshape(-1, len(w_query)) @ w_query.T.copy()
        d_keys += (attention @ d_attended.T.copy().reshape(keys.shape)).reshape(
            d_keys.shape
        )
        d_embedded = self.weights["own"].T @ d_hidden + w_query.T @ d_queries
        d_embedded += d_keys.T
        d_position_bias = np.ones(len(inputs), d_scores.dtype) @ d_scores.reshape(
            len(inputs), -1
        )
        grad_sums = {
            "embedding": _scatter_add_columns(
                inputs.ravel(), d_embedded, len(self.classes)
            ).T.copy(),
            "query": d_queries @ embedded.T,
            "distance": np.bincount(abs(self._distances()).ravel(), d_position_bias),
            "value": d_hidden @ attended.T,
            "own": d_hidden @ embedded.T,
            "output": d_output,
        }
        return {name: grad / targets.size for name, grad in grad_sums.items()}

    def _distances(self) -> np.ndarray:
        """Return the relative position matrix: query position (column) minus key position (row)."""
        return np.arange(self.context) - np.arange(self.context)[:, None]

    def _by_window(self, activations: np.ndarray) -> np.ndarray:
        return activations.reshape(len(activations), -1, self.context).swapaxes(0, 1)

    def _mix(self, activations: np.ndarray, attention: np.ndarray) -> np.ndarray:
        """Compute each position's attention-weighted sum of the ``activations`` in its window."""
        weighted_sums = np.empty_like(activations)
        np.matmul(
            self._by_window(activations), attention, out=self._by_window(weighted_sums)
        )
        return weighted_sums

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the hidden states, followed by the intermediates for backpropagation.

        With a single head, the key projection can be folded into the query matrix. The embeddings are
        padded with a row of ones so that the weighted sum also yields the softmax denominator.
        """
        keys = self.weights["embedding"].take(inputs, axis=0)
        padded = np.empty((keys.shape[2] + 1, inputs.size), keys.dtype)
        padded[:-1], padded[-1] = keys.reshape(inputs.size, -1).T, 1
        attention = keys @ self._by_window(
            _LOG2_E * self.weights["query"] @ padded[:-1]
        )
        np.exp2(
            attention.clip(-_LOG2_E * _MAX_SCORE, _LOG2_E * _MAX_SCORE, out=attention),
            out=attention,
        )
        # Apply the learned relative position bias and the causal mask, which zeroes keys after their query.
        attention *= np.triu(np.exp(self.weights["distance"])[self._distances()])
        sums = self._mix(padded, attention)
        attended = sums[:-1] / sums[-1]
        hidden = self.weights["own"] @ padded[:-1]
        hidden += self.weights["value"] @ attended
        return np.tanh(hidden, out=hidden), keys, padded, attention, sums[-1], attended

    def _output(self) -> np.ndarray:
        limit = _MAX_SCORE / len(self.weights["output"])
        return self.weights["output"].clip(-limit, limit)

    def _with_class(self, w_output: np.ndarray) -> np.ndarray:
        """Return each token's output weights plus those of its class."""
        return w_output[:, : len(self.classes)] + _gather_columns(
            w_output[:, len(self.classes) :], self.classes
        )

    def _by_token(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort ``targets`` by token id (and so by class), and the count of each token."""
        downcast_targets = targets.astype(np.min_scalar_type(len(self.classes)))
        return np.argsort(downcast_targets, kind="stable"), np.bincount(
            targets, minlength=len(self.classes)
        )

    def _softmaxes(self, counts: np.ndarray) -> Iterator[tuple[int, slice, slice]]:
        """Yield (level, sorted positions, output units) blocks. Level 0 is across classes, level 1 within a class."""
        class_offsets = np.searchsorted(
            self.classes, np.arange(int(self.classes[-1]) + 2, dtype=self.classes.dtype)
        )
        position_offsets = np.append(0, np.cumsum(counts))[class_offsets].tolist()
        for block in _iter_softmax_blocks(
            (0, position_offsets[-1]), (len(self.classes), len(self.priors))
        ):
            yield 0, *block
        for positions, units in zip(
            pairwise(position_offsets), pairwise(class_offsets.tolist())
        ):
            for block in _iter_softmax_blocks(positions, units):
                yield 1, *block

    def _output_gradients(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        w_output, (order, counts) = self._output(), self._by_token(targets)
        hidden = _gather_columns(hidden, order)
        w_output_base2 = _LOG2_E * w_output
        # The last row of the sums holds the softmax denominator.
        prior_weighted = np.vstack([self.priors * w_output, self.priors])
        d_output = np.zeros_like(w_output)
        sums = np.empty((2, len(prior_weighted), len(targets)), hidden.dtype)
        for level, positions, units in self._softmaxes(counts):
            exp_logits = _exp_logits(w_output_base2[:, units], hidden[:, positions])
            normalisers = np.matmul(
                prior_weighted[:, units], exp_logits, out=sums[level, :, positions]
            )[-1]
            d_output[:, units] += (hidden[:, positions] / normalisers) @ exp_logits.T
        d_hidden = sums[0, :-1] / sums[0, -1]
        d_hidden += sums[1, :-1] / sums[1, -1]
        d_hidden -= self._with_class(w_output).repeat(counts, axis=1)

        observed_tokens = np.flatnonzero(counts)
        hidden_sums = np.add.reduceat(
            hidden, (np.cumsum(counts) - counts)[observed_tokens], axis=1
        )
        d_output *= self.priors
        d_output[:, observed_tokens] -= hidden_sums
        d_output[:, len(self.classes) :] -= _scatter_add_columns(
            self.classes[observed_tokens], hidden_sums, self.classes[-1] + 1
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return _gather_columns(d_hidden, inverse_order), d_output
