"""Log-structured tables whose append cost depends on the batch size rather than the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.sizing import repartition_for_write
from shelfcast.schemas import ORDINAL, record
from shelfcast.sinks.catalog import Database

_LAYERS_PER_COMPACTION = 8


def _first_to_fold(row_counts: Sequence[int]) -> int | None:
    """Return the oldest layer no larger than all later layers combined, if there are enough layers to compact."""
    candidates = range(len(row_counts) - _LAYERS_PER_COMPACTION + 1)
    return next(
        (
            layer
            for layer in candidates
            if row_counts[layer] <= sum(row_counts[layer + 1 :])
        ),
        None,
    )


class LayeredTable:
    """A merge-on-read table that appends each batch as its own partition, called a *layer*.

    Small layers are periodically compacted into one. A larger layer is included only once they add up to its size,
    so both the layer count and write amplification grow logarithmically with the table size.
    ``compact_fn`` must merge the rows of several layers without changing the result that readers compute.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.table = database.ensure_table(
            name, record(schema, layer=ORDINAL), ["layer", *partition_by], sort_by
        )
        self._fold = compact_fn
        self._partition_by = partition_by

    def scan(self) -> DataFrame:
        """Return the rows of all layers without merging them."""
        return self.table.scan().drop("layer")

    def newest(self) -> DataFrame:
        """Return the most recently appended batch."""
        return (
            self.table.scan()
            .filter(F.col("layer") == len(self._sizes) - 1)
            .drop("layer")
        )

    def add(self, df: DataFrame, **notes) -> int:
        """Atomically append ``df`` with the commit metadata ``notes``, and return the number of rows added."""
        if (start := _first_to_fold(self._sizes)) is not None:
            self._replace_from(
                start,
                self._fold(
                    self.table.scan().filter(F.col("layer") >= start).drop("layer")
                ),
                {},
            )
        return self._replace_from(len(self._sizes), df, notes)

    @property
    def _sizes(self) -> list[int]:
        return self.table.notes.get("layer_rows", [])

    def _replace_from(self, layer: int, df: DataFrame, notes: dict) -> int:
        """Write ``df`` as ``layer``, drop all later layers, and return the number of rows written."""
        if self._partition_by:
            df = repartition_for_write(df, *self._partition_by)
        staging_folder = self.table.draft(df.withColumn("layer", F.lit(layer)))
        row_count = (
            self.table.spark.read.schema(self.table.schema)
            .parquet(staging_folder.uri)
            .count()
        )
        replaced_layers = {f"layer={index}" for index in range(layer, len(self._sizes))}
        to_drop = [
            partition
            for partition in self.table.partitions
            if partition.partition("/")[0] in replaced_layers
        ]
        self.table.publish(
            staging_folder,
            to_drop,
            self.table.notes
            | notes
            | {"layer_rows": [*self._sizes[:layer], row_count]},
        )
        return row_count
