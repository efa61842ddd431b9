"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Unlike cached blocks they outlive any executor. A written result also has a known size, so Spark
broadcasts it only if it is small, and can otherwise split the hot keys of a join against it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sinks.files import Folder, ManagedFolder


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    uri = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not uri:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = ManagedFolder(
            Folder(spark, f"file:{tempfile.gettempdir()}"), "shelfcast"
        )
        temp_folder.create()
        temp_folder.remove_at_exit()
        uri = temp_folder.uri
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(uri)
    return Folder(spark, uri)


def _write_and_reread(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet files that are deleted when the application exits."""
    folder = ManagedFolder(get_checkpoint_folder(rows.sparkSession), "rows")
    try:
        return _write_and_reread(rows, folder)
    finally:
        folder.remove_at_exit()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet files that are deleted when the ``with`` block exits."""
    folder = ManagedFolder(get_checkpoint_folder(rows.sparkSession), "rows")
    try:
        yield _write_and_reread(rows, folder)
    finally:
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitioning and row order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
