"""Repartitioning by key into partitions of bounded size, with hot keys split out for separate handling."""

from collections.abc import Sequence
from math import ceil
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows are counted per hash bucket rather than per key, so counting uses constant memory.
_NUM_BUCKETS = 4096


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], block_rows: int, task_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (None if there are no hot keys).

    Regular rows are repartitioned by key into partitions of about ``task_rows`` rows. Keys are counted
    in a separate pass. All keys in a hash bucket are treated as hot if it exceeds the median bucket
    size by more than ``block_rows`` rows. Null keys are handled like any other key.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS)
    )
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + block_rows
    }
    num_regular_rows = sum(bucket_sizes.values()) - sum(hot_buckets.values())
    num_partitions = max(
        ceil(num_regular_rows / task_rows),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if not hot_buckets:
        return df.repartition(num_partitions, *keys), None
    is_hot = bucket.isin(*hot_buckets)
    return df.filter(~is_hot).repartition(num_partitions, *keys), df.filter(is_hot)
