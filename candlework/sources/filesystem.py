"""File and directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import copy
import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
# Matches the files left by a completed or aborted Spark write: part files, markers and checksums.
_OUTPUT_FILE_GLOB = "{part-*,_*,.*.crc,.spark-staging-*}"


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(self._settings)
        self.path = path

    def child(self, name: str) -> "Location":
        """Return a child path, reusing this location's file system handle to avoid another lookup."""
        child = copy.copy(self)
        child._path, child.path = self._path.suffix(f"/{name}"), f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._file_system.isDirectory(self._path)

    def is_complete(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.child(_SUCCESS_MARKER).exists()

    def is_replaceable(self) -> bool:
        """Return whether the path is safe to overwrite: missing, empty or containing only Spark output files."""
        if not self.exists():
            return True
        output_files = self._file_system.listStatus(
            self._path, self._jvm.org.apache.hadoop.fs.GlobFilter(_OUTPUT_FILE_GLOB)
        )
        return len(output_files) == len(self._file_system.listStatus(self._path))

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(Location):
    """A directory that this instance creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._file_system.mkdirs(self._path)

    def discard(self, name: str | None = None) -> None:
        """Recursively delete the directory, or only its child ``name`` if given."""
        self._file_system.delete(self.child(name)._path if name else self._path, True)


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its glob characters so that readers match it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
