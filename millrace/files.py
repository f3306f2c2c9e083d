"""File system operations that Spark's readers and writers do not provide."""

import copy
import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on any file system that Spark can write to, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _target(self):
        return self._hadoop_path(self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that are unaware of Hadoop's default file system."""
        return self._files.makeQualified(self._target).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._target)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._target).isFile()

    def numbered(self, prefix: str) -> list[int]:
        """Return the integer suffixes of directory entries named ``<prefix><n>``, in ascending order."""
        if not self.exists():
            return []
        # Fetch the listing as a single string; one JVM call per entry would take minutes on a large directory.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._target)
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            map(int, re.findall(rf"/{re.escape(prefix)}(-?\d+)[,}}]", listing))
        )

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._target)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new UTF-8 file. Fails if the file already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small payload to a new file. Fails if the file already exists."""
        stream = self._files.create(self._target, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def draft(self) -> "Draft":
        """Return a unique staging path under this directory that Spark's readers ignore."""
        return Draft(self / "_drafts" / uuid.uuid4().hex)


class Draft:
    """A staging directory written by this process. It is the only kind of path this module can delete.

    Publishing renames the directory, so readers never see partial output. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, location: Location):
        self.location = location

    def part(self, name: str) -> "Draft":
        """Return a subdirectory that can be published independently."""
        return Draft(self.location / name)

    def publish(self, destination: Location) -> None:
        """Move the directory to ``destination``, which must not exist."""
        if destination.exists() or not self.location._files.rename(
            self.location._target, destination._target
        ):
            raise OSError(
                f"cannot publish {destination.path}; is a second job writing there?"
            )
        self.location = destination

    def delete(self) -> None:
        """Recursively delete the directory, even if it has been published."""
        self.location._files.delete(self.location._target, True)
