"""Helpers for starting streaming queries and writing each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.layers import LayeredTable


def create_keyed_table(
    database: Database, view: str, schema: StructType, merge_sql: str
) -> LayeredTable:
    """Create the changelog table ``<view>_changes`` and a view of the current row for each key.

    ``merge_sql`` must reduce ``{changes}`` to one row per key, preserving ``schema``.
    """
    changes = LayeredTable(
        database,
        f"{view}_changes",
        schema,
        lambda df: database.spark.sql(merge_sql, changes=df),
    )
    database.ensure_view(view, merge_sql.format(changes=changes.table.name))
    return changes


def start(
    stream: DataFrame,
    database: Database,
    job: str,
    output_tables: Sequence[Table],
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``process_batch``.

    ``interval`` is the trigger interval, such as "1 minute". If omitted, the query processes the available data
    and stops. The checkpoint is stored alongside ``output_tables``, so the job resumes where it left off. After
    a failure, the same batch is replayed with the same batch ID.
    """
    checkpoint_dir = database.folder / f"checkpoints/{job}"
    if not checkpoint_dir.names() and any(
        table.has_files or table.notes for table in output_tables
    ):
        # Batch IDs would restart at 0, so new batches would be mistaken for already committed ones.
        raise RuntimeError(
            f"{job} has written tables, but {checkpoint_dir.uri} is gone; start it in a new database"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.queryName(f"{database.name}.{job}")
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir.uri)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether ``table`` already contains this batch. The batch ID is committed atomically with its rows."""
    return batch_id <= table.notes.get("last_batch", -1)


def append_batch_once(target: LayeredTable, changes: DataFrame, batch_id: int) -> None:
    """Append ``changes`` unless the batch is already committed."""
    if not is_batch_committed(target.table, batch_id):
        target.add(changes, last_batch=batch_id)


def merge_batch(
    table: Table,
    changes: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with ``merge_fn`` applied to their existing and new rows, once per batch."""
    if not is_batch_committed(table, batch_id):
        table.merge(
            changes,
            lambda existing, new: merge_fn(existing.unionByName(new)),
            last_batch=batch_id,
        )


def upsert_into(table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``changes`` into ``table``, matching on ``keys``. This operation is idempotent."""
    table.merge(
        changes,
        lambda existing, new: existing.join(new, list(keys), "left_anti").unionByName(
            new
        ),
    )
