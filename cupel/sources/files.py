"""File system operations that Spark's readers and writers don't provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark's partition value for an empty string, which it reads back as null.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parse_partition_value(path: str) -> str:
    """Decode the partition value from a path ending in `<column>=<escaped value>`."""
    value = unquote(path.rpartition("/")[2].partition("=")[2])
    return "" if value == _EMPTY_PARTITION else value


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        if not path or not path.strip():
            raise ValueError("A folder's path must not be empty")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self._path}/{name}")

    def _matches(self, pattern: str):
        glob_path = self._hadoop_path(f"{escape_glob(self._path)}/{pattern}")
        return self._file_system.globStatus(glob_path) or ()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its child `name`, exists. I/O errors propagate."""
        return self._file_system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of entries matching a glob relative to this directory."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob relative to this directory."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the base names of entries matching a glob relative to this directory."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def mark(self, name: str) -> None:
        """Create an empty marker file called `name`."""
        self._file_system.create(self._child(name)).close()

    def move_in(self, source_path: str, name: str) -> None:
        """Move a file or directory to the relative path `name`, which must not exist."""
        target_path = self._child(name)
        if self._file_system.exists(target_path):
            raise FileExistsError(f"{self._path}/{name}")
        self._file_system.mkdirs(target_path.getParent())
        if not self._file_system.rename(self._hadoop_path(source_path), target_path):
            raise OSError(f"Could not move {source_path} to {self._path}/{name}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory path and delete it when the block succeeds.

        The directory is kept on failure because it may hold the only copy of some rows.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        yield f"{self._path}/{name}"
        self._file_system.delete(self._child(name), True)
