"""Find duplicate sets, and all sets whose Jaccard similarity meets a threshold, without comparing every pair.

1. Sets with too many elements that occur in no other set cannot match and are pruned. This removes most sets.
2. Identical sets are deduplicated by fingerprint, keeping one representative.
3. Elements are hashed into m parts. Of the m + 1 rarest elements that two similar sets share, two must
   fall into the same part. A set's signatures are therefore the same-part pairs of its rarest elements, and
   similar sets always share a signature (prefix filtering with the pigeonhole principle; Wang et al.,
   "Local similarity search for unstructured text", 2016). Unrelated sets share single elements more
   often as the data grows, but rarely share a pair.
4. Candidate pairs with a common signature are verified by counting their shared elements.

Large sets are split by hash into chunks of bounded size, and signatures and overlaps are computed per chunk.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.components import with_component
from shelfcast.operators.joins import lookup_join, many_to_many_join
from shelfcast.operators.relational import with_group_aggregates
from shelfcast.operators.sizing import fits_broadcast
from shelfcast.sinks.scratch import materialize, materialized

ELEMENT_KEY = ("key_high", "key_low")
FINGERPRINT_COLUMNS = ("size", "print_high", "print_low")

# A set has one part per four to eight elements, which yields about one signature per two elements.
_PART_SIZE = 4


def element_key(columns: Sequence[str]) -> list[Column]:
    """Hash an element's non-null ``columns`` into a 128-bit key that is much cheaper to shuffle and compare.

    For a trillion distinct elements, the probability of any collision is about 10^-15.
    """
    return [F.xxhash64(F.lit(name), *columns).alias(name) for name in ELEMENT_KEY]


def fingerprint() -> list[Column]:
    """Return order-independent aggregates over a set's distinct element keys, which match for identical sets."""
    aggregates = (F.count(ELEMENT_KEY[0]), *map(F.bit_xor, ELEMENT_KEY))
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, FINGERPRINT_COLUMNS, strict=True)
    ]


def _num_prefix_bits(size: Column, bucket_size: int) -> Column:
    """Return the number of leading key bits that split a set into buckets of one to two times ``bucket_size``."""
    return F.greatest(F.floor(F.log2(size / bucket_size)), F.lit(0)).cast("int")


def _leading_bits(key: Column, bits_col: str) -> Column:
    return F.call_function(
        "shiftrightunsigned", F.shiftrightunsigned(key, 1), 63 - F.col(bits_col)
    )


class SimilarSets:
    """A set similarity index built from rows of ``set_id_col`` and non-null ``element_cols``. Duplicates are allowed.

    Two sets are *similar* if their Jaccard similarity is at least ``threshold``. ``crowd`` is the maximum
    number of sets per signature that :meth:`groups` compares pairwise; above it, a signature is hot.
    Neither ``crowd`` nor ``chunk_size`` affects the results.
    """

    def __init__(
        self,
        df: DataFrame,
        set_id_col: str,
        element_cols: Sequence[str],
        threshold: Fraction,
        chunk_size: int = 512,
        crowd: int = 64,
    ):
        if not Fraction(1, 2) < threshold <= 1:
            raise ValueError("the threshold must be above one half and at most one")
        if chunk_size < 2 * _PART_SIZE:
            raise ValueError("a chunk must hold whole parts")
        self._threshold = threshold
        self._chunk_size = chunk_size
        self._crowd = crowd

        projected = df.select(
            F.col(set_id_col).alias("set_id"), *element_key(element_cols)
        )
        with materialized(projected) as keyed:
            self._all_sets = materialize(
                self._screen(keyed, self._count_holders(keyed))
            )
            candidate_ids = self._all_sets.filter("may_match").select("set_id")
            candidate_rows = lookup_join(
                keyed, candidate_ids, ["set_id"], "left_semi", counts=self._all_sets
            )
            with materialized(candidate_rows.distinct()) as members:
                self._sets = self._find_copies(members)
                with materialized(self._shared_elements(members)) as shared:
                    self._chunks = materialize(self._gather_chunks(members, shared))
        self._signatures = materialize(self._sign())

    def pairs(self) -> DataFrame:
        """Return all similar pairs ``set_a`` < ``set_b``, with sizes ``n_a`` and ``n_b`` and overlap ``n_shared``."""
        similar = self._verify(self._candidates(self._signatures))
        identical = (
            self._copies()
            .select("representative", "representative", "size")
            .toDF(*similar.columns)
            .distinct()
        )
        member = F.struct("set_id", "size")
        left = self._sets.select(
            F.col("representative").alias("set_a"), member.alias("one")
        )
        right = self._sets.select(
            F.col("representative").alias("set_b"), member.alias("other")
        )
        left_expanded = many_to_many_join(
            left, materialize(similar.union(identical)), "set_a"
        )
        expanded = many_to_many_join(left_expanded, right, "set_b")
        unique_pairs = expanded.filter(
            (F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other"))
        )
        lower = F.least("one", "other")
        higher = F.greatest("one", "other")
        ordered = unique_pairs.select(
            lower["set_id"], higher["set_id"], lower["size"], higher["size"], "n_shared"
        )
        return ordered.toDF("set_a", "set_b", "n_a", "n_b", "n_shared")

    def groups(self) -> DataFrame:
        """Return each ``set_id`` with ``group_id``, the smallest id in its connected component of similar sets."""
        hot_signatures = (
            self._signatures.groupBy("signature")
            .count()
            .filter(F.col("count") > self._crowd)
        )
        if hot_signatures.isEmpty():
            edges = self._verify(self._candidates(self._signatures))
        else:
            edges = self._links_despite_crowds(materialize(hot_signatures))
        edges = edges.select("set_a", "set_b").union(
            self._copies().select("set_id", "representative")
        )
        return with_component(
            self._all_sets.select("set_id"), "set_id", edges, "group_id"
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return ceil(threshold * size), the minimum overlap between a set of this size and a similar set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.call_function(
            "div", size * numerator + denominator - 1, F.lit(denominator)
        )

    def _every_cut(self, bucket_size: int) -> Column:
        """Explode the one or two prefix lengths a set may need, since a pair is bucketed by its smaller set's size."""
        sizes = (self._least_overlap(F.col("size")), F.col("size"))
        return F.explode(
            F.array_distinct(
                F.array(*[_num_prefix_bits(size, bucket_size) for size in sizes])
            )
        )

    @staticmethod
    def _count_holders(keyed: DataFrame) -> DataFrame:
        """Return one row per element that occurs in exactly one set, with that ``set_id``.

        Half of the key is enough here: a hash collision can only undercount a set's exclusive elements.
        """
        id_ranges = keyed.groupBy("key_low").agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last_id")
        )
        return id_ranges.filter(F.col("set_id") == F.col("last_id")).select("set_id")

    def _screen(self, keyed: DataFrame, exclusive_elements: DataFrame) -> DataFrame:
        """Return each set with ``n_rows`` and ``may_match``. Counting duplicate rows causes no false negatives."""
        flagged = exclusive_elements.select("set_id", F.lit(True).alias("is_own"))
        n_rows = F.count_if(~F.col("is_own"))
        n_exclusive = F.count_if("is_own")
        may_match = (n_rows - n_exclusive >= self._least_overlap(n_rows)).alias(
            "may_match"
        )
        return (
            flagged.union(keyed.select("set_id", F.lit(False)))
            .groupBy("set_id")
            .agg(n_rows.alias("n_rows"), may_match)
        )

    @staticmethod
    def _find_copies(members: DataFrame) -> DataFrame:
        with materialized(members.groupBy("set_id").agg(*fingerprint())) as set_hashes:
            sets = with_group_aggregates(
                set_hashes,
                FINGERPRINT_COLUMNS,
                ["set_id"],
                representative=(F.min, "set_id"),
            )
            return materialize(sets.select("set_id", "size", "representative"))

    def _copies(self) -> DataFrame:
        return self._sets.filter(F.col("set_id") != F.col("representative"))

    @staticmethod
    def _shared_elements(members: DataFrame) -> DataFrame:
        """Return elements in multiple candidate sets, with frequency ``n_rows``. Only these contribute to overlaps."""
        return (
            members.groupBy(*ELEMENT_KEY)
            .agg(F.count("*").alias("n_rows"))
            .filter(F.col("n_rows") > 1)
        )

    def _gather_chunks(self, members: DataFrame, shared: DataFrame) -> DataFrame:
        """Collect both key halves of the shared elements for each representative and chunk, rarest first."""
        representatives = self._sets.filter(F.col("set_id") == F.col("representative"))
        representative_members = lookup_join(
            members, representatives, ["set_id"], counts=self._all_sets
        )
        # Break ties by key_low. key_high determines the part, so it would skew the rarest elements into a few parts.
        rarest_first = F.sort_array(
            F.collect_list(F.struct("n_rows", "key_low", "key_high"))
        )
        return (
            lookup_join(representative_members, shared, ELEMENT_KEY, counts=shared)
            .withColumn("chunk_bits", self._every_cut(self._chunk_size))
            .groupBy(
                "set_id",
                "size",
                "chunk_bits",
                _leading_bits(F.col("key_high"), "chunk_bits").alias("chunk"),
            )
            .agg(*[rarest_first[name].alias(name) for name in ELEMENT_KEY])
        )

    def _sign(self) -> DataFrame:
        """Generate ``(set_id, size, signature)`` rows. Sets with multiple chunks use all their shared elements."""
        size, n_shared = F.col("size"), F.size("key_high")
        slack = F.when(F.col("chunk_bits") > 0, n_shared).otherwise(
            n_shared - self._least_overlap(size)
        )
        prefix_length = F.least(slack + F.pow(2, "part_bits") + 1, n_shared).cast("int")
        return (
            self._chunks.filter(
                (F.col("chunk_bits") == _num_prefix_bits(size, self._chunk_size))
                & (slack >= 0)
            )
            .withColumn("part_bits", self._every_cut(_PART_SIZE))
            .withColumn("key", F.explode(F.slice("key_high", 1, prefix_length)))
            .groupBy(
                "set_id", "size", "part_bits", _leading_bits(F.col("key"), "part_bits")
            )
            .agg(F.sort_array(F.collect_list("key")).alias("part"))
            .select("*", F.posexplode("part").alias("position", "second"))
            .withColumn("first", F.explode(F.slice("part", 1, F.col("position"))))
            .select(
                "set_id",
                "size",
                F.xxhash64("part_bits", "first", "second").alias("signature"),
            )
        )

    def _candidates(
        self, signatures: DataFrame, probes: DataFrame | None = None
    ) -> DataFrame:
        """Return pairs that share a signature. If ``probes`` is given, pair only those with sets in other groups."""
        left = (signatures if probes is None else probes).select(
            "signature", F.struct("*").alias("one")
        )
        joined = many_to_many_join(
            left,
            signatures.select("signature", F.struct("*").alias("other")),
            "signature",
        )
        predicate = (
            "one.set_id < other.set_id"
            if probes is None
            else "one.group_id != other.group_id"
        )
        return joined.filter(predicate).select(
            "one.set_id", "one.size", "other.set_id", "other.size"
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Filter candidate pairs (id and size of each set) to the similar ones, as ``(set_a, set_b, n_shared)``."""
        pair_cols = ("set_a", "n_a", "set_b", "n_b")
        min_size = F.least("n_a", "n_b")
        union_size = F.col("n_a") + F.col("n_b") - F.col("n_shared")
        chunk_pairs = (
            candidates.toDF(*pair_cols)
            .filter(min_size >= self._least_overlap(F.greatest("n_a", "n_b")))
            .withColumn("chunk_bits", _num_prefix_bits(min_size, self._chunk_size))
            .withColumn(
                "chunk",
                F.explode(
                    F.sequence(F.lit(0), F.pow(2, "chunk_bits").cast("long") - 1)
                ),
            )
            .distinct()
        )
        # Half of the key is enough to distinguish elements within a pair of chunks.
        chunks = self._chunks.select("set_id", "chunk_bits", "chunk", "key_low")
        if not fits_broadcast(chunks):
            # Materialize because salting needs an extra pass to count the pairs per chunk.
            chunk_pairs = materialize(chunk_pairs)
        joined = chunk_pairs
        for side in "ab":
            join_keys = [f"set_{side}", "chunk_bits", "chunk"]
            counts = chunk_pairs.groupBy(*join_keys).agg(F.count("*").alias("n_rows"))
            joined = lookup_join(
                joined, chunks.toDF(*join_keys, f"in_{side}"), join_keys, counts=counts
            )
        overlap = joined.groupBy(*pair_cols).agg(
            F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("n_shared")
        )
        return overlap.filter(
            F.col("n_shared") >= self._least_overlap(union_size)
        ).select("set_a", "set_b", "n_shared")

    def _links_despite_crowds(self, hot_signatures: DataFrame) -> DataFrame:
        """Return enough similar pairs to preserve connectivity, avoiding all-pairs comparison of near-duplicates.

        Each set with a hot signature is first compared only with that signature's leader (its smallest set id),
        which usually merges most of them into one group. Only sets outside the largest group are then compared
        with the rest of the sets sharing the signature.
        """
        regular = lookup_join(
            self._signatures, hot_signatures, ["signature"], "left_anti"
        )
        skewed = lookup_join(
            self._signatures, hot_signatures, ["signature"], "left_semi"
        )
        leaders = with_group_aggregates(
            skewed,
            ["signature"],
            ["set_id"],
            leader=(F.min, F.struct("set_id", "size")),
        )
        leader_pairs = leaders.filter(F.col("leader.set_id") != F.col("set_id")).select(
            "leader.*", "set_id", "size"
        )
        initial_edges = materialize(
            self._verify(self._candidates(regular).union(leader_pairs))
        )

        grouped = materialize(
            with_component(
                skewed, "set_id", initial_edges.select("set_a", "set_b"), "group_id"
            )
        )
        group_sizes = grouped.groupBy("signature", "group_id").count()
        largest = materialize(
            group_sizes.groupBy("signature").agg(
                F.max_by("group_id", "count").alias("group_id")
            )
        )
        remaining = lookup_join(
            grouped, largest, ["signature", "group_id"], "left_anti"
        )
        return initial_edges.union(
            self._verify(self._candidates(grouped, probes=remaining))
        )
