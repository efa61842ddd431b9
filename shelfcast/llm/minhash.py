"""Near-duplicate detection by bottom-k MinHash sketches (Broder, "On the resemblance and containment of documents").

A single hash function orders all shingles, and a document's sketch is its k smallest hashes. The k smallest
hashes across two sketches are a random sample of the union of both sets, so the fraction present in both
estimates the Jaccard similarity. An inverted index over the sketch values generates candidates, which are
filtered by this estimate and then verified against the full sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.linking import SetSimilarityMeasure
from shelfcast.llm.ragged import RaggedArray, concat_ranges, splitmix64
from shelfcast.llm.texts import TokenizedTexts

# A sketch prefix of this length is enough to rule out nearly all documents that have no near-duplicate.
_SCREENED_VALUES = 32


def _binomial_lower_bound(trials: int, p: float, tail_probability: float) -> int:
    """Return the largest count with ``P(X < count) <= tail_probability``, where ``X ~ Binomial(trials, p)``."""
    if p == 1:
        return trials
    log_pmf = (
        math.log(math.comb(trials, successes))
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
        for successes in range(trials)
    )
    return sum(cdf <= tail_probability for cdf in accumulate(map(math.exp, log_pmf)))


def _bottom_k_sketches(sets: RaggedArray, rows: np.ndarray, k: int) -> RaggedArray:
    lengths = np.minimum(sets.lengths[rows], k)
    return RaggedArray.from_lengths(
        sets.values[concat_ranges(sets.offsets[rows], lengths)], lengths
    )


@dataclass(frozen=True)
class BottomKMinHash(SetSimilarityMeasure):
    """Jaccard similarity over distinct shingles of ``shingle_words`` words. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, with A-Z lowercased. A null or blank text yields the empty set.
    Shingles are compared by 64-bit hash. Screening and the sketch estimate each miss a pair exactly at the
    threshold with probability at most ``miss_chance``, and never miss one whose union fits in the sketch.
    """

    shingle_words: int = 5
    sketch_size: int = 256
    miss_chance: float = 1e-9
    _agreement: dict[int, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        super().__post_init__()
        for k in (_SCREENED_VALUES, self.sketch_size):
            self._agreement[k] = _binomial_lower_bound(
                k, self.threshold, self.miss_chance
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the set of shingle hashes for each text."""
        words = TokenizedTexts.split(pc.ascii_lower(texts)).hashes()
        # Zero-pad each text so that a short text still yields one full shingle.
        padding = self.shingle_words - 1
        starts = words.offsets[:-1] + padding * np.arange(len(words))
        padded = np.zeros(len(words.values) + padding * len(words), np.uint64)
        padded[concat_ranges(starts, words.lengths)] = words.values
        factors = splitmix64(np.arange(self.shingle_words)) | np.uint64(1)
        hashes = sum(
            padded[offset : len(padded) - padding + offset] * factor
            for offset, factor in enumerate(factors)
        )
        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        return RaggedArray.from_lengths(
            splitmix64(hashes[concat_ranges(starts, counts)]).view(np.int64), counts
        ).to_sets()

    def indexed(self, sets: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the full sketches and their minimum overlaps."""
        return self._retained(sets, self.sketch_size)

    def screened(self, sets: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the sketch prefixes used for screening and their minimum overlaps."""
        return self._retained(sets, _SCREENED_VALUES)

    def promising(
        self, sets: RaggedArray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that neither the size filter nor the sketch of the union rules out."""
        candidates = super().promising(sets, probe, candidates)
        k = self.sketch_size
        query = sets[probe][:k]
        targets = _bottom_k_sketches(sets, candidates, k)
        query_ranks = np.searchsorted(query, targets.values)
        is_shared = query.take(query_ranks, mode="clip") == targets.values
        # A shared value's rank in the union is the sum of its ranks in both sketches, minus the shared values below it.
        rank_sums = targets.like(query_ranks + targets.positions).keep(is_shared)
        overlap = rank_sums.like(rank_sums.values - rank_sums.positions < k).sums()
        union_sizes = len(query) + targets.lengths - rank_sums.lengths
        return candidates[
            overlap
            >= np.where(
                union_sizes < k, self.least_overlap(union_sizes), self._agreement[k]
            )
        ]

    def _retained(self, sets: RaggedArray, k: int) -> tuple[RaggedArray, np.ndarray]:
        max_unshared = np.ceil(sets.lengths * (1 / self.threshold - 1)).astype(int)
        sketch_bound = np.maximum(self._agreement[k], k - max_unshared)
        return _bottom_k_sketches(sets, np.arange(len(sets)), k), np.minimum(
            self.least_overlap(sets.lengths), sketch_bound
        )
