"""File system operations that jobs need beyond DataFrame reads and writes.

They use the session's Hadoop configuration, so they work on any storage Spark can write to.
"""

from copy import copy

from pyspark.sql import SparkSession


class StoragePath:
    """A path to a file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self._is_own = False

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        child = copy(self)
        child._path, child._is_own = self._hadoop.Path(self._path, name), False
        return child

    def __eq__(self, other: object) -> bool:
        return isinstance(other, StoragePath) and self._path.equals(other._path)

    def mounted_at(self) -> str | None:
        """Return the local file system path, or None if this is not a ``file:`` URI."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def children(self, pattern: str = "*") -> set[str]:
        """Return direct child names matching a glob, or an empty set if the folder is missing."""
        glob_filter = self._hadoop.GlobFilter(pattern)
        statuses = (
            self._files.listStatus(self._path, glob_filter) if self.exists() else []
        )
        return {status.getPath().getName() for status in statuses}

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing contents."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "StoragePath") -> None:
        """Rename this file or folder. The target must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already.")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"{self} could not be renamed to {target}.")

    def make_folder(self) -> None:
        """Create a folder at this path, which must not already exist."""
        if self.exists():
            raise FileExistsError(f"{self} exists already.")
        self._files.mkdirs(self._path)
        self._is_own = True

    def make_temporary_folder(self) -> None:
        """Create a folder at this path that is deleted when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete the folder. Only the instance that created it may delete it."""
        if not self._is_own:
            raise PermissionError(f"{self} was not made here, and is left alone.")
        self._files.delete(self._path, True)
