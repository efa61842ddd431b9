"""Cluster documents by the Jaccard similarity of their sets, using an inverted index.

A :class:`SetSimilarityMeasure` defines how a text maps to a set, which values to index, and the minimum overlap
of those values with any similar text. Clustering then runs in five steps:

1. Exact deduplication: identical sets are linked by digest, and one representative is retained.
2. Screening: sets with too many values that occur in no other set cannot match. This eliminates most sets.
3. Prefix filtering: each remaining set is indexed under just enough of its rarest values for similar sets to
   share a posting list (Chaudhuri, Ganti and Kaushik, 2006). Boilerplate is frequent, so it is rarely indexed.
4. Blocking: sets with the same leader (the lowest node containing any of their prefix values) form blocks of
   bounded size. For each block pair, including self-pairs, a task compares the sets that share a posting list
   and are not yet connected, and returns at most one edge per set.
5. Comparison: each block is first compared with itself and with the first block of each of its posting lists,
   which connects a near-duplicate group of any size in linear work. A second pass compares the block pairs
   that still have members of the same posting list in different components.

Document pairs are never shuffled, posting lists are never truncated, and every match is verified by exact counts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ragged import RaggedArray, splitmix64
from shelfcast.llm.rows import row_key, temp_column_name, with_text, exclude_by_keys
from shelfcast.llm.steps import CheckpointScope, keep
from shelfcast.llm.texts import to_struct_array, sliced_udf, text_column
from shelfcast.operators.components import connected_components
from shelfcast.operators.joins import lookup_join, many_to_many_join
from shelfcast.operators.sizing import spread

# Target bytes of text per block. Each document counts as at least 1/256 of a block.
_BLOCK_BYTES = 2**20
_MIN_DOCUMENT_BYTES = _BLOCK_BYTES // 256
_SUMMARY_SCHEMA = (
    "struct<set_size: long, digest: binary, values: array<long>, overlap: int>"
)
_INDEX_ENTRY_SCHEMA = (
    "struct<values: array<long>, overlap: int, partitions: array<int>>"
)


@dataclass(frozen=True)
class SetSimilarityMeasure(ABC):
    """Base class for measures that match texts whose sets have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.75

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @abstractmethod
    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's set as 64-bit hashes in ascending order."""

    @abstractmethod
    def indexed(self, sets: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the values to index for each set and their minimum overlap with any similar set."""

    def screened(self, sets: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Like :meth:`indexed`, but for screening, which runs on all documents and may benefit from fewer values."""
        return self.indexed(sets)

    def partitions(self, sizes: np.ndarray) -> RaggedArray:
        """Return the index partitions for each set size. Similar sets share at least one partition."""
        return RaggedArray(np.zeros(len(sizes), int), np.arange(len(sizes) + 1))

    def promising(
        self, sets: RaggedArray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass the size filter and need exact verification."""
        sizes = sets.lengths[candidates]
        probe_size = len(sets[probe])
        return candidates[
            np.minimum(sizes, probe_size)
            >= self.least_overlap(np.maximum(sizes, probe_size))
        ]

    def least_overlap(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size that meets the threshold, using integers to avoid rounding errors."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return -(-union_sizes * ratio.numerator // ratio.denominator)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster the documents and return ``doc_id``, ``set_size``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest id in the connected component. Empty sets never match, and rows with the
        same id form one graph node. Rows with a null id never match, have a null ``component_id`` and are kept.
        """
        texts = spread(docs.select(row_key(), text_column().alias("text")))
        summary = sliced_udf(self._summarise, _SUMMARY_SCHEMA)(F.col("text")).alias(
            "summary"
        )
        with CheckpointScope() as steps:
            summaries = steps.store(
                texts.select("row", summary).select("row", "summary.*")
            )
            distinct_sets, duplicate_edges = _deduplicate_sets(steps, summaries)
            candidates = with_text(steps.store(_screen(distinct_sets)), texts)
            entry = sliced_udf(self._enter, _INDEX_ENTRY_SCHEMA)(F.col("text")).alias(
                "entry"
            )
            entries = candidates.select("node", "row.doc_id", "text", entry).select(
                "node", "doc_id", "text", "entry.*"
            )
            members = _assign_blocks(steps, steps.store(entries))

            singletons = members.withColumn("component", F.col("doc_id"))
            initial_pairs = steps.store(_initial_block_pairs(steps, members))
            components = connected_components(
                duplicate_edges.union(self._compare(singletons, initial_pairs))
            )
            clustered = _with_component(members, components)
            remaining_pairs = steps.store(
                _remaining_block_pairs(steps, clustered).exceptAll(initial_pairs)
            )
            if not remaining_pairs.isEmpty():
                components = connected_components(
                    components.union(self._compare(clustered, remaining_pairs))
                )

            labelled = _with_component(
                summaries.select("row.doc_id", "set_size"), components
            )
            is_kept = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
            return keep(
                labelled.select(
                    "doc_id",
                    "set_size",
                    F.col("component").alias("component_id"),
                    is_kept,
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the documents with the smallest id in each cluster, unchanged, with one row per id and text."""
        retained = exclude_by_keys(
            docs,
            F.col("doc_id"),
            self.classes(docs).filter(~F.col("kept")).select("doc_id"),
        )
        # Dropping duplicate rows shuffles all texts, so skip it when ids are unique.
        if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
            return retained
        dedup_key = temp_column_name()
        return (
            retained.withColumn(dedup_key, row_key())
            .dropDuplicates([dedup_key])
            .drop(dedup_key)
        )

    def _summarise(self, texts: pa.Array) -> pa.Array:
        sets = self.sets(texts)
        digest_halves = [
            sets.reduce(np.add),
            sets.like(splitmix64(sets.values).view(np.int64)).reduce(np.add),
        ]
        digests = RaggedArray(
            np.column_stack(digest_halves).ravel(), 2 * np.arange(len(sets) + 1)
        ).to_bytes()
        values, min_overlap = self.screened(sets)
        return to_struct_array(
            set_size=sets.lengths,
            digest=digests,
            values=values.to_lists(),
            overlap=min_overlap,
        )

    def _enter(self, texts: pa.Array) -> pa.Array:
        sets = self.sets(texts)
        values, min_overlap = self.indexed(sets)
        partitions = self.partitions(sets.lengths)
        return to_struct_array(
            values=values.to_lists(),
            overlap=min_overlap,
            partitions=partitions.to_lists(),
        )

    def _compare(self, members: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Compare the members of each block pair and return edges between the components that match."""
        pair_blocks = block_pairs.withColumn(
            "block", F.explode(F.array_distinct(F.array("first", "second")))
        )
        paired = members.join(pair_blocks, "block").select(
            "first", "second", "block", "component", "lists", "text"
        )
        # Fix the partition count, or Spark would coalesce the partitions because the input is small.
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        grouped = paired.repartition(num_partitions, "first", "second").groupBy(
            "first", "second"
        )
        return grouped.applyInArrow(
            lambda group: self._link(group), "node long, component long"
        )

    def _link(self, group: pa.Table) -> pa.Table:
        group, probes = _plan_comparisons(group)
        old_labels = group["component"].to_numpy()
        labels = old_labels.copy()
        if probes:
            sets = self.sets(group["text"].combine_chunks())
            list_ids = _encode_posting_list_ids(group)
            index = RaggedArray.from_lengths(
                list_ids.rows[np.argsort(list_ids.values)], np.bincount(list_ids.values)
            )
        for probe, first_candidate in probes:
            candidates = first_candidate + np.flatnonzero(
                labels[first_candidate:] != labels[probe]
            )
            if len(candidates):
                overlaps = np.bincount(
                    index.take(list_ids[probe]).values, minlength=len(labels)
                )
                matched_labels = labels[
                    [
                        probe,
                        *self._similar(
                            sets, probe, candidates[overlaps[candidates] > 0]
                        ),
                    ]
                ]
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return pa.table(
            {
                "node": old_labels[labels != old_labels],
                "component": labels[labels != old_labels],
            }
        )

    def _similar(
        self, sets: RaggedArray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        candidates = self.promising(sets, probe, candidates)
        query = sets[probe]
        targets = sets.take(candidates)
        overlap = targets.like(
            query.take(np.searchsorted(query, targets.values), mode="clip")
            == targets.values
        ).sums()
        return candidates[
            overlap >= self.least_overlap(len(query) + targets.lengths - overlap)
        ]


def _encode_posting_list_ids(group: pa.Table) -> RaggedArray:
    list_ids = RaggedArray.from_lists(group["lists"].combine_chunks())
    return list_ids.like(np.unique(list_ids.values, return_inverse=True)[1])


def _plan_comparisons(group: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """Return the rows of a block pair to compare and their (probe row, first candidate row) index pairs.

    Within a single block, each row probes all later rows. Across two blocks, only rows that share a posting list
    with the other block are retained, and the smaller side comes first and probes the larger one.
    """
    if group["first"][0] == group["second"][0]:
        return group, [(probe, probe + 1) for probe in range(len(group) - 1)]
    list_ids = _encode_posting_list_ids(group)
    in_first = group["block"].to_numpy() == group["first"][0].as_py()
    first_counts = np.bincount(list_ids.values, in_first[list_ids.rows])
    in_both = (first_counts > 0) & (first_counts < np.bincount(list_ids.values))
    is_candidate = list_ids.like(in_both[list_ids.values]).sums() > 0
    smaller, larger = sorted(
        (np.flatnonzero(is_candidate & side) for side in (in_first, ~in_first)), key=len
    )
    return group.take(np.concatenate([smaller, larger])), [
        (probe, len(smaller)) for probe in range(len(smaller))
    ]


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.toDF("doc_id", "component"), ["doc_id"], "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _deduplicate_sets(
    steps: CheckpointScope, summaries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the first row of each distinct set with a ``node`` id, and ``doc_id`` edges from its duplicates to it."""
    linkable = summaries.filter(
        F.col("row.doc_id").isNotNull() & (F.col("set_size") > 0)
    )
    grouped = linkable.groupBy("digest").agg(
        F.min(F.struct("row", "overlap", "values")).alias("first"),
        F.count("*").alias("copies"),
    )
    deduped = steps.store(
        grouped.select(
            "digest", "copies", "first.*", F.monotonically_increasing_id().alias("node")
        )
    )
    originals = steps.store(
        deduped.filter(F.col("copies") > 1).select(
            "digest", F.col("row.doc_id").alias("original")
        )
    )
    duplicates = lookup_join(
        linkable.select("row.doc_id", "digest"), originals, ["digest"]
    )
    return deduped, duplicates.select("doc_id", "original")


def _screen(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that reach their minimum overlap with the union of all other sets."""
    unshared = (
        distinct_sets.select("node", F.explode("values").alias("value"))
        .groupBy("value")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .select("node", F.lit(-1).alias("spare"))
    )
    slack = distinct_sets.select(
        "node", (F.size("values") - F.col("overlap")).alias("spare")
    )
    candidates = (
        unshared.union(slack)
        .groupBy("node")
        .agg(F.sum("spare").alias("spare"))
        .filter(F.col("spare") >= 0)
    )
    return distinct_sets.join(candidates, "node", "left_semi").select("row", "node")


def _assign_blocks(steps: CheckpointScope, entries: DataFrame) -> DataFrame:
    """Apply prefix filtering and return ``doc_id``, ``text``, posting ``lists`` and ``block`` for each candidate."""
    postings = entries.select("node", "overlap", F.explode("values").alias("value"))
    frequencies = postings.groupBy("value").agg(
        F.count("*").alias("holders"), F.min("node").alias("leader")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "value", "leader")))
    prefixes = (
        lookup_join(
            postings, steps.store(frequencies.filter(F.col("holders") > 1)), ["value"]
        )
        .groupBy("node", "overlap")
        .agg(by_frequency.alias("shared"))
        .filter(F.size("shared") >= F.col("overlap"))
        .select(
            "node",
            F.slice("shared", 1, F.size("shared") - F.col("overlap") + 1).alias(
                "prefix"
            ),
        )
    )
    list_ids = F.transform(
        "partitions",
        lambda part: F.transform("prefix.value", lambda x: F.xxhash64(x, part)),
    )
    members = steps.store(
        entries.join(prefixes, "node").select(
            "doc_id",
            "text",
            F.flatten(list_ids).alias("lists"),
            F.array_min("prefix.leader").alias("leader"),
        )
    )
    total_bytes = F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_DOCUMENT_BYTES)))
    block_counts = members.groupBy("leader").agg(
        F.ceil(total_bytes / _BLOCK_BYTES).alias("blocks")
    )
    with_counts = lookup_join(
        members,
        steps.store(block_counts.filter(F.col("blocks") > 1)),
        ["leader"],
        "left",
    )
    block_id = F.xxhash64(
        "leader", F.pmod(F.xxhash64("text"), F.coalesce("blocks", F.lit(1)))
    )
    return steps.store(
        with_counts.select("doc_id", "text", "lists", block_id.alias("block"))
    )


def _initial_block_pairs(steps: CheckpointScope, members: DataFrame) -> DataFrame:
    """Pair each block with itself and with the first block of each of its posting lists."""
    postings = steps.store(
        members.select(F.explode("lists").alias("list"), "block").distinct()
    )
    list_stats = postings.groupBy("list").agg(
        F.min("block").alias("first"), F.count("*").alias("blocks")
    )
    paired = lookup_join(
        postings,
        steps.store(list_stats.filter(F.col("blocks") > 1).drop("blocks")),
        ["list"],
    )
    return (
        paired.select("first", F.col("block").alias("second"))
        .union(members.select("block", "block"))
        .distinct()
    )


def _remaining_block_pairs(steps: CheckpointScope, members: DataFrame) -> DataFrame:
    """Return the block pairs that have members of the same posting list in different components.

    Each block appears once per posting list, with its members' component, or null if they span several. In any
    such pair, at least one block has members outside the list's most frequent component, so only those blocks
    probe the list.
    """
    component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("component")
    postings = steps.store(
        members.withColumn("list", F.explode("lists"))
        .groupBy("list", "block")
        .agg(component)
    )
    unresolved_lists = (
        postings.groupBy("list", "component")
        .agg(F.count("*").alias("blocks"), F.count("component").alias("whole"))
        .groupBy("list")
        .agg(
            F.max(F.struct("whole", "component")).alias("major"),
            F.sum("blocks").alias("blocks"),
        )
        .filter("blocks > greatest(major.whole, 1)")
        .select("list", F.col("major.component").alias("major"))
    )
    pending = lookup_join(postings, steps.store(unresolved_lists), ["list"])
    probes = pending.filter("(component = major) IS NOT TRUE").select(
        "list", "block", "component"
    )
    targets = pending.select(
        "list",
        F.col("block").alias("other_block"),
        F.col("component").alias("other_component"),
    )
    return (
        many_to_many_join(probes, targets, "list")
        .filter("block != other_block AND (component = other_component) IS NOT TRUE")
        .select(
            F.least("block", "other_block").alias("first"),
            F.greatest("block", "other_block").alias("second"),
        )
        .distinct()
    )
