"""Broadcast and partitioning decisions based on Spark's size estimate, which is the file size for stored data."""

from pyspark.sql import DataFrame

# Spark's default minimum file split size.
_BYTES_PER_TASK = 4 * 2**20


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _fills_all_cores(df: DataFrame) -> bool:
    return (
        df.isStreaming
        or _estimated_bytes(df) >= _default_parallelism(df) * _BYTES_PER_TASK
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work.

    Spark splits files by compressed size, which is a poor proxy for that cost. Large scans are not shuffled.
    """
    return (
        df if _fills_all_cores(df) else df.repartition(_default_parallelism(df), *keys)
    )


def repartition_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Co-locate the rows of each output partition to reduce its file count. Skewed partitions are split across tasks.

    Small inputs are repartitioned across all cores. Spark would coalesce them into one task that writes files serially.
    """
    if _fills_all_cores(df) or not partition_by:
        return df.hint("rebalance", *partition_by)
    return df.repartition(_default_parallelism(df), *partition_by)
