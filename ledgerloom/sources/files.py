"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. All method paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = path
        self._system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._new_path(f"{self._path}/{name}")

    def address(self) -> str:
        """Return the directory's fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._locate("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory ``name`` exists. Checks this directory by default."""
        return self._system.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """List the entry names in directory ``name``, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under directory ``name``."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self._path}/{name}")
