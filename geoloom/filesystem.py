"""List, read and atomically write small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves the same way on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named temporary directory that is deleted when the JVM exits."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove(self, directory: str) -> None:
        """Recursively delete a directory created by this application."""
        self._hadoop.delete(self._path(directory), True)

    def read(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        directory, filename = path.rsplit("/", 1)
        temp_path = self._path(f"{directory}/.{filename}.{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)) and not self.exists(
            path
        ):
            raise OSError(f"Could not publish {path}")


def hadoop_settings(spark: SparkSession) -> bytes:
    """Serialize the session's Hadoop configuration for executors that open files directly."""
    java_io = spark._jvm.java.io
    buffer = java_io.ByteArrayOutputStream()
    spark._jsparkSession.sessionState().newHadoopConf().write(
        java_io.DataOutputStream(buffer)
    )
    return bytes(buffer.toByteArray())
