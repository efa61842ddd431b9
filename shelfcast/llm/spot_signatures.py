"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a stop word (the anchor) plus a chain of the content words that follow it. Anchors are frequent
in prose and rare in boilerplate such as menus and banners, so the fingerprint reflects a page's main content.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.linking import SetSimilarityMeasure
from shelfcast.llm.ragged import RaggedArray, splitmix64
from shelfcast.llm.rows import with_struct_fields
from shelfcast.llm.texts import (
    STOP_WORDS,
    TokenizedTexts,
    to_struct_array,
    sliced_udf,
    text_column,
)


@dataclass(frozen=True)
class SpotSignatures(SetSimilarityMeasure):
    """SpotSigs measure that chains every ``spot_distance``-th content word after an anchor, up to ``chain_length``.

    Words are lowercased and stripped of surrounding punctuation. If a text has fewer than ``min_anchors``
    anchors, every word starts a chain, which avoids false matches between such texts. Null texts and texts
    without words have an empty fingerprint. :meth:`classes` clusters a whole corpus without approximation.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    min_anchors: int = 8

    def fingerprint(self, docs: DataFrame, **columns: str) -> DataFrame:
        """Add ``fingerprint``: the distinct signatures of ``text``, as 64-bit hashes in ascending order.

        To fingerprint other columns, or several in one pass, map outputs to inputs, e.g. ``title_fingerprint="title"``.
        """
        columns = columns or {"fingerprint": "text"}

        def compute_signatures(*text_arrays: pa.Array) -> pa.Array:
            return to_struct_array(
                **{
                    name: self.sets(texts).to_lists()
                    for name, texts in zip(columns, text_arrays)
                }
            )

        fields_ddl = ", ".join(f"`{name}`: array<long>" for name in columns)
        return with_struct_fields(
            docs,
            sliced_udf(compute_signatures, f"struct<{fields_ddl}>")(
                *map(text_column, columns.values())
            ),
        )

    @staticmethod
    def likeness(left: Column, right: Column) -> Column:
        """Compute the Jaccard similarity of two fingerprints, defined as 1 when both are empty."""
        overlap = F.size(F.array_intersect(left, right))
        return F.coalesce(
            F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
        )

    def match(self, left: Column, right: Column) -> Column:
        """Check whether two fingerprints meet the similarity threshold, applying a length filter first."""
        min_size = F.least(F.size(left), F.size(right))
        max_size = F.greatest(F.size(left), F.size(right))
        min_partition, max_partition = (
            F.floor(F.log(size) / self._partition_width())
            for size in (min_size, max_size)
        )
        is_candidate = (max_size == 0) | (
            (max_partition - min_partition <= 1)
            & (F.try_divide(min_size, max_size) >= self.threshold)
        )
        return F.when(
            is_candidate, self.likeness(left, right) >= self.threshold
        ).otherwise(False)

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the set of hashed signatures for each text."""
        words = TokenizedTexts.split(texts).bare()
        hashes = words.hashes()
        is_anchor = words.among(self.anchors)
        content_hashes = hashes.keep(~is_anchor.values)
        is_chain_start = is_anchor.values | np.repeat(
            is_anchor.sums() < self.min_anchors, hashes.lengths
        )
        chain_starts = hashes.keep(is_chain_start)
        next_content_index = np.cumsum(~is_anchor.values)[is_chain_start]
        signatures = chain_starts.values
        text_ends = content_hashes.offsets[chain_starts.rows + 1]
        for step in range(1, self.chain_length + 1):
            indices = next_content_index + step * self.spot_distance - 1
            signatures = splitmix64(signatures)
            signatures[indices < text_ends] += content_hashes.values[
                indices[indices < text_ends]
            ]
        return chain_starts.like(signatures.view(np.int64)).to_sets()

    def indexed(self, sets: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return all signatures for indexing, along with the minimum overlap required for each set."""
        return sets, self.least_overlap(sets.lengths)

    def partitions(self, sizes: np.ndarray) -> RaggedArray:
        """Assign each set to its size partition and the next. Similar sets are at most one partition apart."""
        partition_ids = (np.log(sizes) / self._partition_width()).astype(int)
        return RaggedArray(
            np.column_stack([partition_ids, partition_ids + 1]).ravel(),
            2 * np.arange(len(sizes) + 1),
        )

    def _partition_width(self) -> float:
        return 1e-3 - math.log(self.threshold)
