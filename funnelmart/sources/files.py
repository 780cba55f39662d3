"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(str(path))
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str):
        return self._hadoop.Path(self._root, name)

    def full_path(self) -> str:
        """Return the fully qualified path, with its scheme, so it resolves the same on any node."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def parents_of(self, name: str) -> list[str]:
        """List the subfolders that directly contain an entry called ``name``."""
        matches = self._files.globStatus(self._path(f"*/{name}")) or []
        return [match.getPath().getParent().getName() for match in matches]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. Only these folders are ever deleted."""

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


class TemporaryFolder(OwnedFolder):
    """A new folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._root)
