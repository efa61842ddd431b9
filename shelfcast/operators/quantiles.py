"""Distributed exact quantiles per group. Spark's built-in exact percentile holds a group's values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import RangePartitionedWindow
from shelfcast.operators.relational import with_group_aggregates


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probabilities: Fraction
) -> DataFrame:
    """For each key and named probability p, return the value at rank ceil(p * n) of its n ascending non-null values."""
    histogram = RangePartitionedWindow.of(
        df.dropna(subset=column).groupBy(*keys, column).count(), keys, column
    )
    cumulative = histogram.with_running_total("_reached", F.col("count")).rows
    ranked = with_group_aggregates(cumulative, keys, [column], _total=(F.sum, "count"))
    return ranked.groupBy(*keys).agg(
        *[
            F.min(
                F.when(
                    F.col("_reached") * p.denominator >= F.col("_total") * p.numerator,
                    F.col(column),
                )
            ).alias(name)
            for name, p in probabilities.items()
        ]
    )
