"""Order-dependent operations that avoid moving an entire key or table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.json_values import typed_literal
from shelfcast.sinks.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(sorted_df: DataFrame) -> DataFrame:
    """Add the 1-based row number ``place`` to a sorted and checkpointed DataFrame, without shuffling its rows."""
    with_partition_id = sorted_df.withColumn("_slice", F.spark_partition_id())
    # Collects only one count per partition.
    sizes = sorted(with_partition_id.groupBy("_slice").count().collect())
    offsets = [0] * (sizes[-1][0] + 1 if sizes else 1)
    next_offset = 1
    for partition_id, size in sizes:
        offsets[partition_id] = next_offset
        next_offset += size
    offset = typed_literal(offsets, "array<bigint>")[F.col("_slice")]
    row_number = offset + F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return with_partition_id.select(row_number.alias("place"), *sorted_df.columns)


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Skew-resistant window functions over rows range-partitioned into slices of similar size.

    A regular window sorts all rows of a key in one task. Here a hot key spans many slices: windows run
    within each slice, and values that cross slice boundaries are derived from one summary row per key and slice.
    Only the first and last key of a slice, its ``border_keys``, can span slices, so at most two summaries
    per slice are computed and broadcast. Keys must not be null, and ``order`` must be unique within a key.
    """

    sliced: DataFrame
    border_keys: DataFrame
    keys: tuple[str, ...]
    order: str

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: str
    ) -> RangePartitionedWindow:
        """Range-partition ``df`` and materialize it, because range boundaries differ between jobs."""
        sliced = materialize(
            df.repartitionByRange(*keys, order).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        bounds = sliced.groupBy("_slice").agg(
            F.array(F.min(F.struct(*keys)), F.max(F.struct(*keys))).alias("ends")
        )
        return cls(sliced, bounds.select(F.inline("ends")), tuple(keys), order)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def with_running_total(self, name: str, amount: Column) -> RangePartitionedWindow:
        """Add the per-key cumulative sum of the non-null ``amount``, including the current row."""
        preceding_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        offsets = self._summaries(F.sum(amount).alias("_carried")).withColumn(
            "_carried", F.sum("_carried").over(preceding_slices)
        )
        local_total = F.sum(amount).over(
            self._within().rowsBetween(Window.unboundedPreceding, 0)
        )
        joined = self._attach(
            self.sliced.withColumn(name, local_total), offsets.dropna(subset="_carried")
        )
        total = F.col(name) + F.coalesce("_carried", F.lit(0))
        return replace(self, sliced=joined.withColumn(name, total).drop("_carried"))

    def with_neighbours(self, *columns: str) -> RangePartitionedWindow:
        """Add the structs ``previous`` and ``next``, holding the per-key lag and lead of ``order`` and ``columns``."""
        row = F.struct(self.order, *columns)
        bounds = self._summaries(
            F.min_by(row, self.order).alias("_first"),
            F.max_by(row, self.order).alias("_last"),
        )
        across_slices = bounds.select(
            *self.keys,
            "_slice",
            F.lag("_last").over(self._across()).alias("_before"),
            F.lead("_first").over(self._across()).alias("_after"),
        ).dropna(how="all", subset=["_before", "_after"])
        within_slice = self.sliced.withColumns(
            {
                "previous": F.lag(row).over(self._within()),
                "next": F.lead(row).over(self._within()),
            }
        )
        joined = self._attach(within_slice, across_slices).withColumns(
            {
                "previous": F.coalesce("previous", "_before"),
                "next": F.coalesce("next", "_after"),
            }
        )
        return replace(self, sliced=joined.drop("_before", "_after"))

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _summaries(self, *aggregates: Column) -> DataFrame:
        border_rows = self.sliced.join(
            F.broadcast(self.border_keys), list(self.keys), "left_semi"
        )
        return border_rows.groupBy(*self.keys, "_slice").agg(*aggregates)

    def _attach(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        return df.join(F.broadcast(summaries), [*self.keys, "_slice"], "left")
