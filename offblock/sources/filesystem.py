"""Small-file I/O and directory listings on any Hadoop-compatible file system (local, HDFS, S3)."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_HIDDEN_NAME = re.compile(r"/(?!_SUCCESS\Z)(?:_[^/=]*|\.[^/]*)\Z")
_PATH_SEPARATOR = re.compile(r",(?=[\w+.-]+:/)")


class Folder:
    """A directory accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.location = str(location).rstrip("/")
        self._fs = self._path(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def create(self, name: str = ".") -> None:
        """Create this directory, or the subdirectory ``name``."""
        self._fs.mkdirs(self._path(name))

    def names(self, name: str = ".") -> list[str]:
        """Return sorted entry names for this directory or a subdirectory, or ``[]`` if missing."""
        if not self._fs.exists(self._path(name)):
            return []
        paths = self._paths_of(self._fs.listStatus(self._path(name)))
        return sorted(path.rpartition("/")[2] for path in paths)

    def hidden_paths(self) -> list[str]:
        """Recursively list the paths Spark's readers skip at this location, which may be a glob.

        These are files and directories whose names start with ``_`` or ``.``, excluding the
        ``_SUCCESS`` marker that Spark writes.
        """
        pattern, hidden = self.location, set()
        while paths := self._paths_of(self._fs.globStatus(self._hadoop_path(pattern))):
            for path in filter(_HIDDEN_NAME.search, paths):
                # Spark does read a hidden directory when it is passed explicitly.
                if pattern != self.location or self._fs.isFile(self._hadoop_path(path)):
                    hidden.add(path)
            pattern += "/*"
        return sorted(hidden)

    def size(self) -> int:
        """Return the total size in bytes of all files in this directory and its subdirectories."""
        return self._fs.getContentSummary(self._path(".")).getLength()

    def _paths_of(self, statuses) -> list[str]:
        """Extract the paths from file statuses in bulk, avoiding one JVM call per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return _PATH_SEPARATOR.split(joined_paths[1:-1])

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_unfinished-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if ``target`` exists."""
        if self._fs.exists(self._path(target)):
            raise FileExistsError(f"{self.location}/{target}")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target} in {self.location}")
