"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class RemotePath:
    """A path on any file system that the session can read, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self, pattern: str = "*") -> Sequence[str]:
        """List the sorted names in this directory that match a glob, fetching each lazily."""
        return _JvmFileNames(
            self._files.globStatus(self._new_path(self._path, pattern)) or []
        )

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths the caller wrote in the current run."""
        self._files.delete(self._path, True)


class _JvmFileNames(Sequence):
    """A lazy sequence of file names backed by a FileStatus array in the JVM."""

    def __init__(self, statuses: Sequence):
        self._statuses = statuses

    def __len__(self) -> int:
        return len(self._statuses)

    def __getitem__(self, index: int) -> str:
        return self._statuses[index].getPath().getName()
