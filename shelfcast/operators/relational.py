"""Small relational helpers that are safe to use on heavily skewed keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_k_rows(df: DataFrame, order_by: Sequence[str], k: int = 5) -> DataFrame:
    """Return the first ``k`` rows in ascending order, numbered by ``place``. Spark keeps a top-k per task."""
    row = F.struct(*order_by, *[name for name in df.columns if name not in order_by])
    top_k = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )
    numbered = top_k.select(F.posexplode("rows").alias("position", "row"))
    return numbered.select((F.col("position") + 1).alias("place"), "row.*").select(
        "place", *df.columns
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_by``. Each task drops its older rows before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(
        *[F.desc(name) for name in order_by]
    )
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    **aggregates: tuple[Callable, Column | str]
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without moving a whole group into one task.

    Each of ``aggregates`` is ``(F.sum, column)``, ``(F.min, column)`` or ``(F.max, column)``. Groups are
    salted by the ``salt_by`` columns, so at most ``NUM_SALTS`` partial aggregates are merged per group.
    Keys must not be null, and ``df`` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALTS)))
    partial = salted.groupBy(*keys, "_salt").agg(
        *[func(col).alias(name) for name, (func, col) in aggregates.items()]
    )
    window = Window.partitionBy(*keys)
    merged = partial.withColumns(
        {name: func(name).over(window) for name, (func, _) in aggregates.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).select(*df.columns, *aggregates)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions, such as parsers, only once per row.

    Predicate pushdown inlines projected expressions into a filter, once per reference. Spark cannot
    do that with the output of a generator, so the expressions are wrapped in one.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        )
    )
