"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(location).toString()

    def child(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a subdirectory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries matching a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        target_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))

    def _matches(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or []
