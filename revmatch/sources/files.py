"""Small-file I/O and directory listings on any Spark-accessible storage, via Hadoop FileSystem."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding hidden and Spark marker files."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(filter(_is_visible, names))

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each zero-byte file's URI and modification time in epoch seconds."""
        pending = [self._path]
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                is_dir = status.isDirectory()
                if (not is_dir and status.getLen()) or not _is_visible(
                    status.getPath().getName()
                ):
                    continue
                if is_dir:
                    pending.append(status.getPath())
                else:
                    yield status.getPath().toUri().toString(), status.getModificationTime() // 1000

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target} already exists")

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent()}/.draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(SharedPath):
    """A uniquely named directory, created on construction and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def _is_visible(name: str) -> bool:
    return "=" in name or not name.startswith((".", "_"))
