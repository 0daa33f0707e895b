"""Basic file operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(path)
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(jvm_path)
        self.url: str = self._root.toString()

    def url_stem(self) -> str:
        """Return the encoded URL prefix of all files in the directory, without the scheme."""
        uri = self._root.toUri()
        return f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files at this path."""
        return self._files.getContentSummary(self._root).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries whose name matches a glob pattern."""
        return len(self._files.globStatus(self._entry(pattern)) or ())

    def names(self) -> list[str]:
        """List the names of all entries."""
        statuses = self._files.globStatus(self._entry("*")) or ()
        return [status.getPath().getName() for status in statuses]

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def make(self, name: str) -> "Folder":
        """Return a subdirectory, creating it if it does not exist."""
        self._files.mkdirs(self._entry(name))
        return Folder(self._spark, f"{self.url}/{name}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the URL of a new temporary subdirectory and delete it on exit."""
        temp_path = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            recursive = True
            self._files.delete(temp_path, recursive)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, contents: bytes) -> None:
        """Write a small file, failing if it already exists."""
        overwrite = False
        stream = self._files.create(self._entry(name), overwrite)
        try:
            stream.write(contents)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; raise ``FileExistsError`` if the destination already exists."""
        if not self.has(new_name) and self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            return
        if self.has(new_name):
            raise FileExistsError(f"{self.url}/{new_name}")
        raise OSError(f"could not rename {name} to {new_name} in {self.url}")

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)
