"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _decode_uri_path(uri_path: Column) -> Column:
    """Percent-decode a URI path, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))


class HadoopFileSystem:
    """Wrapper for the file system at ``location``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(folder):
            return []
        entry_names = [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def last_name(self, folder: str) -> str | None:
        """Return the lexicographically last name starting with a digit, without fetching all names."""
        statuses = self._system.globStatus(self._path(f"{escape_glob(folder)}/[0-9]*"))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def scanned_path_below(self, folder: str) -> Column:
        """Return a column with each row's source file path, relative to the scanned ``folder``."""
        if self.is_file(folder):
            return _decode_uri_path(F.col("_metadata.file_name"))
        root = (
            self._system.makeQualified(self._path(folder)).toUri().getPath().rstrip("/")
        )
        path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        return F.substr(_decode_uri_path(path), F.lit(len(root) + 2))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` instead of overwriting."""
        temp_path = self._path(self._path(path).getParent(), f"_pending-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"another writer has published {path}")

    def make_temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary folder under ``parent``."""
        return TemporaryFolder(
            self._system, self._path(f"{parent}/{prefix}-{uuid4().hex}")
        )


class TemporaryFolder:
    """A folder owned by this run, deleted by ``remove`` or when Spark shuts down."""

    def __init__(self, fs, path) -> None:
        self._system, self._path = fs, path
        self.location: str = path.toString()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
