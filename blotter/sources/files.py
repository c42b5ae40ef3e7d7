"""File operations used by the jobs, for any Hadoop-compatible file system."""

import posixpath

from pyspark.sql import SparkSession

# By default, the file stream source ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._uri = getattr(spark._jvm, "java.net.URI")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """The path as a scan reports it in ``_metadata.file_path``."""
        return self._path(self.qualified(path)).toUri().toString()

    def from_uri(self, uri: str) -> str:
        """Convert a file URI reported by a scan to a fully qualified path."""
        return self.qualified(self._path(self._uri(uri)).toString())

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def data_files(self, directory: str) -> list[str]:
        """List a directory's entries, excluding the hidden ones that Spark scans ignore."""
        paths = [
            status.getPath().toString()
            for status in self._system.listStatus(self._path(directory))
        ]
        return [
            path
            for path in paths
            if not posixpath.basename(path).startswith((".", "_"))
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        return self._system.isFile(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in sorted order."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path that matches a glob pattern, or None if there are no matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit. Fails if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        if not self.is_file(path):
            raise FileNotFoundError(f"there is no file {path}")
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a file that does not exist yet."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)
