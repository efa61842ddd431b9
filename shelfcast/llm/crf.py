"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each token has a few categorical features. Its emission score for a tag is the sum of the weights of its own and
its neighbours' features. Sequences are batched in time-major order: all first tokens, then all second, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.descent import Adam, Weights, sum_by_key
from shelfcast.llm.ragged import RaggedArray, concat_ranges

# Number of neighbouring tokens on each side included in a token's context window.
CONTEXT_RADIUS = 3


class PackedSequences:
    """Token sequences packed in time-major order, sorted by descending length.

    ``tokens`` holds each token's row index into ``features``. Feature 0 is reserved for padding at sequence boundaries.
    """

    def __init__(self, tokens: RaggedArray, features: np.ndarray):
        self.features = np.concatenate(
            [features, np.zeros((1, features.shape[1]), features.dtype)]
        )
        longest_first = np.argsort(-tokens.lengths, kind="stable")
        batch_sizes = len(tokens) - np.cumsum(np.bincount(tokens.lengths))[:-1]
        sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
        self._bounds = [0, *np.cumsum(batch_sizes).tolist()]
        self.order = tokens.offsets[sequence_ids] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self._padded = np.full(
            len(tokens.values) + CONTEXT_RADIUS * (len(tokens) + 1), len(features)
        )
        self._padded[
            np.arange(len(tokens.values)) + CONTEXT_RADIUS * (tokens.rows + 1)
        ] = tokens.values
        self._leftmost = self.order + CONTEXT_RADIUS * sequence_ids

    def neighbours(self, window_pos: int) -> np.ndarray:
        """Return the ``features`` row index of each token's neighbour at offset ``window_pos - CONTEXT_RADIUS``."""
        return self._padded[window_pos:][self._leftmost]

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous tokens, current tokens) slices for each time step after the first."""
        steps = range(1, len(self._bounds) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, stop = self._bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


@dataclass(frozen=True)
class ChainCrf:
    """Linear-chain CRF. Weight shapes: ``tokens`` (neighbour, feature, tag), ``transitions`` (tag, next tag)."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        sequences: PackedSequences,
        tags: np.ndarray,
        n_features: int,
        n_tags: int,
        epochs: int = 60,
        weight_decay: float = 2e-5,
    ) -> ChainCrf:
        """Fit to ``tags`` (one per token) by maximum likelihood, with L2 penalty ``weight_decay / 2 * ||w||^2``."""
        shapes = {
            "tokens": (2 * CONTEXT_RADIUS + 1, n_features, n_tags),
            "transitions": (n_tags, n_tags),
        }
        crf = cls({name: np.zeros(shape, np.float32) for name, shape in shapes.items()})
        optimiser = Adam(crf.weights)
        for _ in range(epochs if len(tags) else 0):
            gradients = crf.gradients(sequences, tags)
            optimiser.step(
                {
                    name: grad + weight_decay * crf.weights[name]
                    for name, grad in gradients.items()
                },
                0.15,
            )
        return crf

    def gradients(self, sequences: PackedSequences, tags: np.ndarray) -> Weights:
        """Compute per-token negative log-likelihood gradients (expected minus observed counts) by forward-backward."""
        scores = self._token_scores(sequences).astype(float)
        tags = tags[sequences.order]
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.weights["transitions"])
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        d_transitions = np.zeros(exp_transitions.shape)
        for prev, curr in sequences.links():
            forward[curr] *= forward[prev] @ exp_transitions
            forward[curr] /= forward[curr].sum(axis=1, keepdims=True)
        for prev, curr in sequences.links(backwards=True):
            backward_message = exp_emissions[curr] * backward[curr]
            backward_message /= (
                forward[prev] @ exp_transitions * backward_message
            ).sum(axis=1, keepdims=True)
            backward[prev] = backward_message @ exp_transitions.T
            d_transitions += exp_transitions * (forward[prev].T @ backward_message)
            np.subtract.at(d_transitions, (tags[prev], tags[curr]), 1)
        d_scores = forward * backward
        d_scores /= d_scores.sum(axis=1, keepdims=True)
        d_scores[np.arange(len(tags)), tags] -= 1
        d_tokens = np.zeros(self.weights["tokens"].shape)
        for window_pos, d_weights in enumerate(d_tokens):
            d_row_scores = sum_by_key(
                sequences.neighbours(window_pos), d_scores, len(sequences.features)
            )
            np.add.at(d_weights, sequences.features, d_row_scores[:, None])
        return {
            "tokens": d_tokens / len(tags),
            "transitions": d_transitions / len(tags),
        }

    def decode(self, sequences: PackedSequences) -> np.ndarray:
        """Viterbi-decode each sequence and return the tags in original token order. Ties go to the lower tag."""
        best_scores = self._token_scores(sequences).T.copy()
        transitions = self.weights["transitions"]
        for prev, curr in sequences.links():
            # Only score differences matter, so keep values small to preserve precision on long sequences.
            relative_scores = best_scores[:, prev] - best_scores[0, prev]
            best_scores[:, curr] += (
                relative_scores[:, None] + transitions[:, :, None]
            ).max(axis=0)
        tags = best_scores.argmax(axis=0)
        for prev, curr in sequences.links(backwards=True):
            tags[prev] = (best_scores[:, prev] + transitions[:, tags[curr]]).argmax(
                axis=0
            )
        unpacked_tags = np.empty_like(tags)
        unpacked_tags[sequences.order] = tags
        return unpacked_tags

    def _token_scores(self, sequences: PackedSequences) -> np.ndarray:
        row_scores = self.weights["tokens"][:, sequences.features].sum(axis=2)
        scores = row_scores[0].take(sequences.neighbours(0), axis=0)
        for window_pos in range(1, len(row_scores)):
            scores += row_scores[window_pos].take(
                sequences.neighbours(window_pos), axis=0
            )
        return scores
