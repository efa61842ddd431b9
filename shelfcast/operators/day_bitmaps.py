"""Exact set operations on dated rows, with up to 64 days packed into one bitmap.

Rows that differ only by date share a bitmap, so map-side aggregation combines far more of them before
the shuffle than ``distinct`` could. The denser the data, the less is shuffled per row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_PER_BITMAP = 64


def pack_days(
    df: DataFrame, columns: Sequence[str], date_col: str, **conditions: Column
) -> DataFrame:
    """Group ``df`` by ``columns``, with the non-null ``date_col`` truncated to 64-day buckets.

    Each named condition produces a bitmap of the days on which any row in the group satisfies it.
    """
    offset = F.pmod(F.unix_date(date_col), F.lit(_DAYS_PER_BITMAP))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    grouped = df.groupBy(
        *[name for name in columns if name != date_col],
        F.date_sub(date_col, offset).alias(date_col)
    )
    return grouped.agg(
        *[
            F.bit_or(F.when(cond, bit).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ]
    )


def bitmap_difference(bitmap: str, other: str) -> Column:
    """Return a bitmap of the days set in ``bitmap`` but not in ``other``."""
    return F.col(bitmap).bitwiseAND(F.bitwise_not(other))


def unpack_days(packed: DataFrame, date_col: str, bitmap: Column) -> DataFrame:
    """Explode each packed row into one row per day in ``bitmap``, with ``date_col`` set to that day."""
    bit_rank = F.explode(F.sequence(F.lit(1), F.bit_count(bitmap)))
    # A bit's position is the number of binary digits to the right of it.
    offset = F.octet_length(
        F.call_function("substring_index", F.col("_digits"), F.lit("1"), -F.col("_nth"))
    )
    set_bits = (
        packed.filter(bitmap != 0)
        .withColumn("_digits", F.bin(bitmap))
        .withColumn("_nth", bit_rank)
    )
    return set_bits.withColumn(date_col, F.date_add(date_col, offset)).select(
        *packed.columns
    )
