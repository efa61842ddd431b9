"""Lightweight metadata operations on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


class Folder:
    """A folder on a Hadoop file system (local, HDFS or an object store), which may not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(uri))
        self.spark = spark
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)
        return self

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f"/.{uuid.uuid4().hex}")
        target_path = self._path.suffix(f"/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target_path.toString())


class ManagedFolder(Folder):
    """A folder with a unique, randomly generated name. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the folder and the files this run wrote to it."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._path)
