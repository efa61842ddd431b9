"""Portable CSV exports: UTF-8, a header in every file, and embedded quotes escaped by doubling."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.sinks.files import Folder, ManagedFolder
from shelfcast.sources.csv_files import CSV_DIALECT, scan_csv

# Stores the export's id and notes alongside its data files. CSV directory readers ignore it.
_MARKER_FILE = "_export.json"

# Exports written by this process, keyed by id. Only these may be deleted after being replaced.
_written_exports: dict[str, ManagedFolder] = {}


class CsvExport:
    """A CSV export at a fixed path, ``folder``, which contains exactly one complete export.

    Each new export is staged under ``history`` and then swapped with the current one.
    """

    def __init__(self, folder: Folder, history: Folder):
        self.uri = folder.uri
        self._folder, self._history = folder, history

    @property
    def notes(self) -> dict:
        """The metadata published with the current export."""
        return self._label()["notes"] if self.current() else {}

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), **notes) -> None:
        """Overwrite the export with ``df``, partitioned by the ``partition_by`` columns."""
        self.publish(self.draft(df, partition_by, **notes))

    def draft(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> ManagedFolder:
        """Write ``df`` to a staging folder that is not visible to readers until published."""
        staging_folder = ManagedFolder(self._history, "export")
        try:
            df.write.options(**CSV_DIALECT, header=True).partitionBy(*partition_by).csv(
                staging_folder.uri
            )
            staging_folder.write_text(
                _MARKER_FILE, json.dumps({"id": staging_folder.name, "notes": notes})
            )
        except Exception:
            staging_folder.remove()
            raise
        return staging_folder

    def publish(self, staging_folder: ManagedFolder) -> None:
        """Publish a staged export. An export from an earlier run is archived under ``history``."""
        previous_id = self._label()["id"] if self.current() else None
        if previous_id:
            self._folder.move_to(self._history / previous_id)
        staging_folder.move_to(self._folder)
        _written_exports[staging_folder.name] = staging_folder
        if previous_id in _written_exports:
            _written_exports.pop(previous_id).remove()

    def read(self, schema: StructType) -> DataFrame:
        """Read the current export with ``schema``. CSV cannot distinguish an empty string from null."""
        if not self.current():
            raise FileNotFoundError(f"no finished export in {self.uri}")
        return scan_csv(self._folder.spark, self.uri, schema)

    def current(self) -> list[str]:
        """Return a list containing the export's URI, or an empty list if it does not exist yet."""
        return [self.uri] if self._folder.exists() else []

    def superseded(self) -> list[str]:
        """Return the URIs of replaced and unpublished exports. Call only while no job is writing this export."""
        return [(self._history / name).uri for name in self._history.names()]

    def _label(self) -> dict:
        if not (self._folder / _MARKER_FILE).exists():
            raise FileExistsError(
                f"{self.uri} exists already and is not an export of this library"
            )
        return json.loads(self._folder.read_text(_MARKER_FILE))
