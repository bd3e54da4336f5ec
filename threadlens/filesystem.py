"""Directory operations via the Hadoop FileSystem API, using the session's Hadoop configuration."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _as_strings(spark: SparkSession, java_array: JavaObject) -> list[str]:
    """Convert a JVM array to a list of strings, avoiding a Py4J round trip per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._created: set[str] = set()
        self.path: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop.Path(f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or in `subdir`, non-recursively."""
        if not self.contains(subdir):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._child(subdir))
        )
        return sorted(
            path.rpartition("/")[2] for path in _as_strings(self._spark, paths)
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def rename(self, old_name: str, new_name: str) -> None:
        if not self._files.rename(self._child(old_name), self._child(new_name)):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        if not self._files.mkdirs(self._child(name)):
            raise OSError(f"could not create {name} in {self.path}")

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        if self.contains(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        self._created.add(name)
        return f"{self.path}/{name}"

    def discard_temporary(self, name: str) -> None:
        """Delete a temporary subdirectory now. It must have been created by `create_temporary` on this instance."""
        if name not in self._created:
            raise ValueError(
                f"{self.path}/{name} is not a temporary folder of this run"
            )
        self._created.remove(name)
        self._files.delete(self._child(name), True)
        self._files.cancelDeleteOnExit(self._child(name))
