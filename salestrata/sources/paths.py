"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on any file system available through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, for code that does not know the default file system."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        # Join the paths into one string in the JVM to avoid several Py4J calls per entry.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if self._files.exists(target._path):
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        with closing(self._files.create(temp_path._path, False)) as stream:
            stream.write(content)
        temp_path.move_to(self)


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory, deleted on Spark exit unless removed earlier.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
