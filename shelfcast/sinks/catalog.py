"""Catalog databases, views, and Parquet tables with atomic overwrites."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from shelfcast.functions.text import sql_name, quote_sql_string
from shelfcast.operators.sizing import repartition_for_write
from shelfcast.sinks.csv_export import CsvExport
from shelfcast.sinks.files import Folder, ManagedFolder
from shelfcast.sinks.scratch import materialized, get_checkpoint_folder
from shelfcast.sinks.snapshots import Commit, Snapshots

# Table properties: the table's snapshot folder, and the commit that its partitions point to.
_HOME_PROPERTY = "shelfcast.home"
_COMMIT_PROPERTY = "shelfcast.commit"


class Database:
    """A catalog database, created if absent, and the folder that holds its tables and exports."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(name)} LOCATION {quote_sql_string(self.folder.uri)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Database:
        """Create an empty database in the shared scratch folder, for a run with no output location."""
        folder = ManagedFolder(get_checkpoint_folder(spark), purpose)
        return cls(spark, folder.name, folder.uri)

    def ensure_table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Create a table if absent. It points to the latest commit in its folder, from any session."""
        return Table(self, name, schema, partition_by, sort_by)

    def ensure_external_table(self, name: str, schema: StructType, uri: str) -> None:
        """Register existing Parquet files as an external table, if absent, without copying them."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema.toDDL()}) "
            f"USING parquet LOCATION {quote_sql_string(Folder(self.spark, uri).uri)}"
        )

    def ensure_view(self, name: str, query: str) -> None:
        """Create a view if absent. An existing view keeps its definition and reflects reloads of its table."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")

    def view_text(self, name: str) -> str:
        """Return the SQL query that defines a view."""
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)} AS JSON"
        ).first()[0]
        return json.loads(metadata_json)["view_text"]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, creating it if absent, and read it back."""
        table = self.ensure_table(name, df.schema.toNullable())
        table.overwrite(df)
        return table.scan()

    def export(self, name: str) -> CsvExport:
        """Return the CSV export with the given name."""
        return CsvExport(
            self.folder / f"exports/{name}", self.folder / f"export_history/{name}"
        )

    def scan(self, name: str) -> DataFrame:
        """Read all rows and columns of a table or view."""
        return self.spark.table(self.qualified(name))

    def scan_export(self, name: str) -> DataFrame:
        """Read a table's CSV export, or return an empty DataFrame if it has not been exported yet."""
        export, table = self.export(name), self.scan(name)
        return export.read(table.schema) if export.current() else table.limit(0)

    def snapshots(self) -> list[Snapshots | CsvExport]:
        """Return the snapshot stores of all tables and exports."""
        tables = [
            Snapshots(self.folder / f"tables/{name}")
            for name in (self.folder / "tables").names()
        ]
        return tables + [
            self.export(name) for name in (self.folder / "export_history").names()
        ]

    def qualified(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view."""
        return sql_name(self.name, name)


class Table:
    """A catalog table that points to its latest committed snapshot.

    A failed write leaves the table unchanged. The previous snapshot is retained so that
    in-flight queries can finish. Partition columns hold non-null integers. Each file is
    sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
    ):
        if not all(
            isinstance(schema[column].dataType, IntegralType) for column in partition_by
        ):
            raise TypeError("partition columns must be integers")
        self.spark = database.spark
        self.name = database.qualified(name)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._snapshots = Snapshots(database.folder / f"tables/{name}")
        self._commit = self._snapshots.latest()
        self._attach()

    @property
    def notes(self) -> dict:
        """The metadata stored with the current commit."""
        return dict(self._commit.notes)

    @property
    def partitions(self) -> list[str]:
        """The partitions that have files, such as ``ano=2020/mes=1``."""
        return list(self._commit.snapshots)

    @property
    def has_files(self) -> bool:
        """Whether the current commit references any files. If not, the table is known to be empty without a scan."""
        return bool(self._commit.snapshots)

    def scan(self) -> DataFrame:
        """Read the table's current data."""
        return self.spark.table(self.name).select(*self.schema.names)

    def overwrite(
        self, df: DataFrame, export: CsvExport | None = None, **notes
    ) -> None:
        """Overwrite the table and optional ``export`` with ``df``. Both are written before either is published."""
        snapshot = self.draft(df)
        export_snapshot = export and export.draft(
            self.spark.read.schema(self.schema).parquet(snapshot.uri)
        )
        self.publish(snapshot, self.partitions, notes)
        if export:
            export.publish(export_snapshot)

    def overwrite_partitions(
        self, df: DataFrame, drop_partitions: Iterable[str] = (), **notes
    ) -> None:
        """Overwrite the partitions present in ``df``, clear ``drop_partitions``, and leave the rest unchanged."""
        self.publish(self.draft(df), drop_partitions, notes)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        No other partition is read or written. Spark splits a skewed partition across several tasks.
        """

        def rewrite_partitions(partitions: Sequence[str], changes: DataFrame) -> None:
            merged = merge_fn(
                self.scan().filter(self._partition().isin(*partitions)), changes
            )
            self.overwrite_partitions(
                repartition_for_write(merged, *self.partition_by), partitions, **notes
            )

        if not self.has_files:
            rewrite_partitions([], changes)
            return
        with materialized(changes) as changes:
            affected_partitions = (
                changes.select(*self.partition_by)
                .distinct()
                .select(self._partition())
                .collect()
            )
            rewrite_partitions([row[0] for row in affected_partitions], changes)

    def draft(self, df: DataFrame) -> ManagedFolder:
        """Write ``df`` as an uncommitted snapshot that is not visible to readers until it is published."""
        df = df.select(*self.schema.names).to(self.schema)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return self._snapshots.write(df.write.partitionBy(*self.partition_by).parquet)

    def publish(
        self, snapshot: ManagedFolder, drop_partitions: Iterable[str], notes: dict
    ) -> None:
        """Clear ``drop_partitions``, swap in the partitions of ``snapshot`` and record ``notes`` in one commit."""
        dropped = set(drop_partitions)
        retained = {
            partition: name
            for partition, name in self._commit.snapshots.items()
            if partition not in dropped
        }
        written = dict.fromkeys(self._partitions_in(snapshot), snapshot.name)
        previous_commit, self._commit = self._commit, self._snapshots.commit(
            self._commit, retained | written, notes
        )
        self._repoint(previous_commit)

    def _partition(self) -> Column:
        segments = [
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def _partitions_in(self, snapshot: Folder) -> list[str]:
        paths = [""]
        for _ in self.partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in (snapshot / path).names()
                if "=" in name
            ]
        return [path.lstrip("/") for path in paths]

    def _attach(self) -> None:
        table_folder = self._snapshots.folder
        if self.spark.catalog.tableExists(self.name):
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if properties.get(_HOME_PROPERTY) != table_folder.uri:
                raise ValueError(
                    f"{self.name} exists already, and its files are not kept in {table_folder.uri}"
                )
            expected_dtypes = {
                field.name: field.dataType.simpleString() for field in self.schema
            }
            if (
                actual_dtypes := dict(self.spark.table(self.name).dtypes)
            ) != expected_dtypes:
                raise ValueError(
                    f"{self.name} exists already, with other columns: {actual_dtypes}"
                )
            # The last writer may have used another catalog, or stopped between its commit and the catalog update.
            self._repoint(self._snapshots.get(int(properties.get(_COMMIT_PROPERTY, 0))))
            return
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(sql_name, self.partition_by))})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet {partitioning} "
            f"LOCATION {quote_sql_string((table_folder / 'empty').create().uri)} "
            f"TBLPROPERTIES ({quote_sql_string(_HOME_PROPERTY)} = {quote_sql_string(table_folder.uri)})"
        )
        self._repoint(Commit())

    def _repoint(self, previous_commit: Commit) -> None:
        """Update the catalog entry from ``previous_commit`` to the current commit."""
        old = previous_commit.snapshots
        new = self._commit.snapshots

        def spec(partition: str) -> str:
            return f"PARTITION ({partition.replace('/', ', ')})" if partition else ""

        def location(partition: str) -> str:
            return "LOCATION " + quote_sql_string(
                f"{self._snapshots.folder.uri}/{new[partition]}/{partition}".rstrip("/")
            )

        changed = [
            partition for partition in new if new[partition] != old.get(partition)
        ]
        added = {
            partition for partition in changed if partition and partition not in old
        }
        clauses = [
            f"{spec(partition)} SET {location(partition)}"
            for partition in changed
            if partition not in added
        ]
        if added:
            clauses.append(
                "ADD IF NOT EXISTS "
                + " ".join(f"{spec(part)} {location(part)}" for part in sorted(added))
            )
        if dropped := sorted(old.keys() - new.keys()):
            clauses.append("DROP IF EXISTS " + ", ".join(map(spec, dropped)))
        if clauses and self.partition_by:
            clauses.append(
                f"SET TBLPROPERTIES ({quote_sql_string(_COMMIT_PROPERTY)} = {self._commit.number})"
            )
        for clause in clauses:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")
