"""Directory utilities for any Hadoop-compatible file system. This module never deletes files."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(f"{self.path}/{name}"))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or the given subdirectory."""
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._to_path(f"{self.path}/{subdir}"))
        if not (
            paths := getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                statuses
            )
        ):
            return []
        # Fetch the listing from the JVM as one string to avoid three Py4J calls per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def touch(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._to_path(f"{self.path}/{name}"))

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority, as Spark resolves it."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def write(self, name: str, content: bytes) -> str:
        """Write a small file and return its URI. The file must not already exist."""
        stream = self._files.create(self._to_path(f"{self.path}/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri()}/{name}"
