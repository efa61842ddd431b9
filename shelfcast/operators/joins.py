"""Skew-resistant joins that salt hot keys to distribute them across tasks.

Adaptive query execution only partly handles skew. It does not split a skewed join if the next operator
reuses its partitioning, and it misses keys with few input rows but very large join output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import sql_name
from shelfcast.operators.sizing import fits_broadcast
from shelfcast.schemas import DATE, INTEGER
from shelfcast.sinks.scratch import materialize

# Maximum number of hot keys whose block counts are broadcast directly. Above this, lookup_join is used.
_BROADCAST_KEYS = 10_000

_LITERAL_TEMPLATES = {DATE: "DATE'{}'", INTEGER: "{}L"}


def _salt(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    block_rows: int,
    counts: DataFrame | None = None,
) -> list[DataFrame] | None:
    """Return both sides with the salt column ``_block``, or None if no key has more than ``block_rows`` left rows.

    Each hot key's left rows are hashed into blocks of about that size, and its right rows are replicated to each block.
    """
    count_col = f"_blocks_of_{block_rows}"
    if counts is None:
        sizes = (
            left.groupBy(*keys)
            .agg(F.ceil(F.count("*") / block_rows).alias(count_col))
            .filter(F.col(count_col) > 1)
        )
    else:
        n_rows = F.col("n_rows")
        sizes = counts.filter(n_rows > block_rows).select(
            *keys, F.ceil(n_rows / block_rows).alias(count_col)
        )
    collected = sizes.limit(_BROADCAST_KEYS + 1).toArrow()
    if not collected.num_rows:
        return None
    if collected.num_rows <= _BROADCAST_KEYS:
        hot_keys = F.broadcast(
            left.sparkSession.createDataFrame(collected, sizes.schema)
        )
        with_counts = [side.join(hot_keys, keys, "left") for side in (left, right)]
    else:
        # Joining the block counts is itself skewed, but a larger block size leaves fewer hot keys.
        hot_keys = materialize(sizes)
        with_counts = [
            lookup_join(side, hot_keys, keys, "left", 100 * block_rows)
            for side in (left, right)
        ]
    num_blocks = F.coalesce(count_col, F.lit(1))
    # The partition id separates duplicate rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *left.columns), num_blocks)
    all_salts = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    return [
        with_counts[0].select(*left.columns, salt.alias("_block")),
        with_counts[1].select(*right.columns, all_salts.alias("_block")),
    ]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    block_rows: int = 100_000,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if it fits the broadcast threshold. Otherwise the keys of ``df`` are counted in a
    separate pass and hot keys are salted. To skip that pass, provide ``counts``: one row per key, with its
    row count or an upper bound in ``n_rows``. The counts only affect salting, never the result.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    if salted := _salt(df, lookup, list(keys), block_rows, counts):
        return salted[0].join(salted[1], [*keys, "_block"], how).drop("_block")
    return df.join(lookup, list(keys), how)


def filter_by_values(
    df: DataFrame, values: DataFrame, inline_limit: int = 5_000
) -> DataFrame:
    """Filter ``df`` to rows matching ``values``, a single date or integer column that ``df`` also has.

    Up to ``inline_limit`` distinct values are inlined as an ``IN`` filter, which unlike a join is pushed
    down so the scan can skip non-matching Parquet row groups. Larger lists use a semi join.
    """
    [field], values = values.schema, values.dropna().distinct()
    collected = (
        values.select(F.col(field.name).cast("string"))
        .limit(inline_limit + 1)
        .collect()
    )
    if len(collected) > inline_limit:
        return lookup_join(df, values, [field.name], "left_semi")
    literals = ", ".join(
        _LITERAL_TEMPLATES[field.dataType].format(*row) for row in collected
    )
    return df.filter(f"{sql_name(field.name)} IN ({literals or 'NULL'})")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = 64
) -> DataFrame:
    """Inner join on a ``key`` that may have many rows on both sides. ``left`` is read more than once."""
    salted = _salt(left, right, [key], block_rows)
    if not salted:
        return left.join(right, key)
    # Set the partition count explicitly: the input is small, so Spark would coalesce it into one partition.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(num_partitions, key, "_block") for side in salted)
    return left.join(right.hint("merge"), [key, "_block"]).drop("_block")
