"""Operations on half-open periods ``[valid_from, valid_to)``, where a null ``valid_to`` means open-ended."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ordering import RangePartitionedWindow
from shelfcast.schemas import ORDINAL
from shelfcast.sinks.scratch import materialize


def merge_periods(
    periods: DataFrame, keys: Sequence[str], block_rows: int = 100_000
) -> DataFrame:
    """Merge overlapping or adjacent periods per key, and number them chronologically in ``period_no`` (1-based).

    Zero-length periods are dropped. Keys are counted in a separate pass: those with more than ``block_rows``
    periods are distributed across tasks, and all others are shuffled once. Keys must not be null.
    """
    non_empty = periods.filter("valid_from IS DISTINCT FROM valid_to")
    hashed = non_empty.select(
        *keys, "valid_from", "valid_to", F.xxhash64(*keys).alias("_key")
    )
    hot_keys = materialize(
        hashed.groupBy("_key").count().filter(F.col("count") > block_rows)
    )
    if hot_keys.isEmpty():
        return _merge_within_tasks(hashed, keys)
    regular, skewed = (
        lookup_join(hashed, hot_keys, ["_key"], how)
        for how in ("left_anti", "left_semi")
    )
    return _merge_within_tasks(regular, keys).unionByName(
        _merge_across_tasks(skewed, keys)
    )


def _merge_within_tasks(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge using gaps and islands: a period starts a new island unless an earlier one overlaps or adjoins it."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_open_ended = F.bool_or(F.isnull("valid_to"))
    max_end = F.max("valid_to")
    is_contiguous = is_open_ended.over(preceding) | (
        F.col("valid_from") <= max_end.over(preceding)
    )
    return (
        periods.withColumn("begins", ~is_contiguous.eqNullSafe(True))
        .withColumn("period_no", F.count_if("begins").over(window).cast(ORDINAL))
        .groupBy(*keys, "period_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(~is_open_ended, max_end).alias("valid_to"),
        )
    )


def _merge_across_tasks(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge using a sweep line: starts add 1, ends subtract 1, and a period is open while the total is positive.

    Deltas at the same instant are summed first, so the end and start of adjacent periods cancel out.
    """
    events = [
        F.struct(F.col(name).alias("at"), F.lit(delta).alias("change"))
        for name, delta in (("valid_from", 1), ("valid_to", -1))
    ]
    delta, depth = F.col("change"), F.col("depth")
    deltas = (
        periods.select(*keys, F.inline(F.array(*events)))
        .dropna(subset="at")
        .groupBy(*keys, "at")
        .agg(F.sum(delta).alias("change"))
        .filter(delta != 0)
    )
    numbered = (
        RangePartitionedWindow.of(deltas, keys, "at")
        .with_running_total("depth", delta)
        .with_running_total("period_no", (depth == delta).cast(ORDINAL))
    )
    return numbered.rows.groupBy(
        *keys, F.col("period_no").cast(ORDINAL).alias("period_no")
    ).agg(
        F.min("at").alias("valid_from"),
        F.max(F.when(depth == 0, F.col("at"))).alias("valid_to"),
    )
