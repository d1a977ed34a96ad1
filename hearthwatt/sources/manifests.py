"""Versioned JSON manifests that list the Parquet folders of each warehouse table."""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import asdict, dataclass, field
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession

from hearthwatt.sources.table import Table

_PUBLISH_LOCK = threading.Lock()


class Folder(NamedTuple):
    """An immutable folder of Parquet files."""

    path: str
    first_day: int | None
    unique_keys: bool


@dataclass
class Manifest:
    """Metadata for one warehouse version: its tables, their folders, and each stream's last committed batch."""

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    folders: dict[str, list[Folder]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        """Deserialize a manifest from a JSON string."""
        content = json.loads(text)
        tables = {
            name: Table(
                **{**spec, "key": tuple(spec["key"]), "version": tuple(spec["version"])}
            )
            for name, spec in content["tables"].items()
        }
        folders = {
            name: [Folder(*folder) for folder in entries]
            for name, entries in content["folders"].items()
        }
        return cls(content["number"], tables, folders, content["batches"])

    def followed_by(
        self, changes: dict[Table, list[Folder]], batches: dict[str, int]
    ) -> Manifest:
        """Build the next manifest version, replacing the changed tables' folders and updating the batch ids."""
        return Manifest(
            self.number + 1,
            self.tables | {table.name: table for table in changes},
            self.folders | {table.name: folders for table, folders in changes.items()},
            self.batches | batches,
        )


class ManifestLog:
    """The log of manifests under a warehouse root, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = root
        self._files = self._new_path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def latest(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing has been published."""
        version = self._latest_number()
        if version == 0:
            return Manifest()
        stream = self._files.open(self._manifest_path(version))
        try:
            return Manifest.from_json(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def publish(self, manifest: Manifest) -> bool:
        """Commit ``manifest`` with a single rename. Return False if another writer committed that version first."""
        temp_path = self._path(f"_manifests/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(manifest)).encode())
        finally:
            stream.close()
        final_path = self._manifest_path(manifest.number)
        with _PUBLISH_LOCK:
            return not self._files.exists(final_path) and self._files.rename(
                temp_path, final_path
            )

    def find(self, folder: str, pattern: str = "*") -> list[str]:
        """List the paths directly under a warehouse folder whose names match the glob ``pattern``."""
        if not self._files.exists(self._path(folder)):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )
        return sorted(
            f"{folder}/{name}" for name in names if fnmatchcase(name, pattern)
        )

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _manifest_path(self, version: int):
        return self._path(f"_manifests/{version:012d}.json")

    def _path(self, relative_path: str):
        return self._new_path(f"{self._root}/{relative_path}")
