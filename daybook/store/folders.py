"""Directory listing and small-file I/O via the Hadoop FileSystem API, for any storage Spark supports."""

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition directory names.
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
# Placeholder that Spark uses for an empty-string partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: object) -> str:
    """Return the Hive-style directory name that Spark uses for a partition value."""
    escaped = _RESERVED_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is an existing file rather than a directory."""
        return self._files.isFile(self._path(path))

    def make(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path(directory))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def first_name(self, pattern: str) -> str | None:
        """Return the base name of the first path that matches a glob pattern, or `None`."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[0].getPath().getName() if statuses else None

    def partition_values(self, parent: str, column: str) -> list[str]:
        """Return the values of `column` that have a partition directory directly under `parent`."""
        encoded_values = (
            path.rpartition("=")[2] for path in self.matching(f"{parent}/{column}=*")
        )
        return [
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for value in encoded_values
        ]

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a small file, overwriting any existing content."""
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(text.encode())
