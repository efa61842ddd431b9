"""Checkpoint intermediate results to shared storage, so that losing an executor does not trigger recomputation."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sinks.scratch import materialize, materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in this block.

    The files are not needed once the result is written, but by default they take up executor disk space
    until a later garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the lifetime of the application. Use this for results returned to the caller."""
    with shuffles_released(df.sparkSession):
        return materialize(df)


class CheckpointScope(ExitStack):
    """Context manager that deletes its checkpoints when the ``with`` block exits."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the lifetime of this scope."""
        with shuffles_released(df.sparkSession):
            return self.enter_context(materialized(df))
