"""Versioned manifests that record which directories make up each output table.

Publishing renames one small directory. Concurrent writers require a file system with atomic
renames; a single writer is safe on any file system.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from taskloom.files import Folder


class ConcurrentUpdateError(RuntimeError):
    """Raised when another writer has published a version since this writer last read."""


@dataclass(frozen=True)
class Version:
    """A manifest: the write id of each table partition, plus job progress markers (`marks`)."""

    number: int = 0
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)


class VersionLog:
    """The published versions of one output directory, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/_versions")

    def latest(self, min_version: int = 0) -> Version:
        """Return the latest version, using exponential search to avoid listing the directory."""
        number, stride = min_version, 1
        while stride:
            if self._folder.has(_manifest_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number == 0:
            return Version()
        manifest = json.loads(self._folder.read_text(_manifest_path(number)))
        return Version(number, manifest["tables"], manifest["marks"])

    def publish(self, version: Version) -> None:
        """Commit a version. If several writers race, all but one get `ConcurrentUpdateError`.

        Renaming a directory onto an existing one does not replace its manifest, so the commit
        succeeded only if the writer reads back its own manifest.
        """
        staging_dir = f"_{uuid.uuid4().hex}"
        manifest_json = json.dumps(asdict(version) | {"draft": staging_dir})
        self._folder.write(f"{staging_dir}/tables.json", manifest_json.encode())
        self._folder.rename(staging_dir, f"{version.number:09d}")
        if self._folder.read_text(_manifest_path(version.number)) != manifest_json:
            raise ConcurrentUpdateError(
                f"{self._folder.path} already has a version {version.number}"
            )


def _manifest_path(version_number: int) -> str:
    return f"{version_number:09d}/tables.json"
