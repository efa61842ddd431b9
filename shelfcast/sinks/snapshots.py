"""Atomic file publishing using snapshots and a commit log.

Spark's overwrite mode clears its target before writing, so a failed job would destroy the last
good result. Instead, every write goes to a new folder, and a small commit file then records which
folders are current. Each location supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from shelfcast.sinks.files import Folder, ManagedFolder

COMMITS = "_commits"
_SNAPSHOT = "snapshot"

# Snapshots written by this process, keyed by location. Only these may be deleted.
_written_snapshots: dict[str, list[ManagedFolder]] = defaultdict(list)


@dataclass(frozen=True)
class Commit:
    """The state of a location at one version. Number 0 means that nothing has been published yet."""

    number: int = 0
    # Maps each partition, such as "ano=2020/mes=1", to its snapshot. Unpartitioned data uses the key "".
    snapshots: Mapping[str, str] = field(default_factory=dict)
    # Job metadata that must be committed atomically with the data.
    notes: Mapping[str, object] = field(default_factory=dict)


class Snapshots:
    """The snapshots and commit log of one location.

    The last two commits remain readable. Older snapshots are deleted if this process wrote
    them; those from earlier runs are retained and reported by :meth:`superseded`.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._commits = folder / COMMITS

    def get(self, version: int) -> Commit:
        """Return the commit with the given version number."""
        return (
            Commit(**json.loads(self._commits.read_text(f"{version:010}.json")))
            if version > 0
            else Commit()
        )

    def latest(self) -> Commit:
        """Return the latest commit, which readers should use."""
        versions = [
            int(name.removesuffix(".json"))
            for name in self._commits.names()
            if name.endswith(".json")
        ]
        return self.get(max(versions, default=0))

    def write(self, write_fn: Callable[[str], None]) -> ManagedFolder:
        """Write a new snapshot with ``write_fn``. It is not visible to readers until committed."""
        snapshot = ManagedFolder(self.folder, _SNAPSHOT)
        try:
            write_fn(snapshot.uri)
        except Exception:
            snapshot.remove()
            raise
        _written_snapshots[self.folder.uri].append(snapshot)
        return snapshot

    def commit(
        self, base: Commit, snapshots: Mapping[str, str], notes: Mapping[str, object]
    ) -> Commit:
        """Commit the version after ``base``. Raises ``FileExistsError`` if another writer committed it first."""
        commit = Commit(base.number + 1, snapshots, notes)
        self._commits.write_text(
            f"{commit.number:010}.json", json.dumps(asdict(commit))
        )
        in_use = self._in_use(commit)
        written = _written_snapshots[self.folder.uri]
        for snapshot in [
            snapshot for snapshot in written if snapshot.name not in in_use
        ]:
            written.remove(snapshot)
            snapshot.remove()
        return commit

    def current(self) -> list[str]:
        """Return the latest commit's data folder URIs: one per partition, or just one if unpartitioned."""
        partitions = sorted(self.latest().snapshots.items())
        return [
            f"{self.folder.uri}/{snapshot}/{partition}".rstrip("/")
            for partition, snapshot in partitions
        ]

    def superseded(self) -> list[str]:
        """Return snapshot URIs unreferenced by the last two commits. Call only while no job writes to this location."""
        in_use = self._in_use(self.latest())
        names = [
            name
            for name in self.folder.names()
            if name.startswith(_SNAPSHOT) and name not in in_use
        ]
        return [f"{self.folder.uri}/{name}" for name in names]

    def _in_use(self, latest: Commit) -> set[str]:
        return {
            name
            for commit in (latest, self.get(latest.number - 1))
            for name in commit.snapshots.values()
        }
