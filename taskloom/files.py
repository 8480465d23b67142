"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# On local disks, skip the checksum file that Hadoop writes next to every data file. Parquet pages
# have their own checksums, and file creation dominates the cost of writing many small partitions.
WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def unique_name(prefix: str) -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._folder.getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        apache = self._jvm.org.apache
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(
            apache.hadoop.fs.Path(f"{escaped_path}/{pattern}")
        )
        # Fetch all paths as a single string, `{a,b}`, to avoid a JVM round trip per path.
        paths_str = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return f",{paths_str[1:-1]}".split(
            f",{self._files.makeQualified(self._folder)}/"
        )[1:]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        self._files.rename(self._child(name), self._child(new_name))


class ScratchFolder(Folder):
    """A uniquely named temporary directory. This is the only `Folder` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{unique_name('scratch')}")
        self._files.mkdirs(self._folder)

    def remove(self) -> None:
        self._files.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._folder)
