"""File operations that the DataFrame API lacks, backed by the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_of(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.isDirectory(self._root)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on exit; raise if it already exists."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to the folder, that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, name: str) -> None:
        """Rename a file or subfolder within the folder; raise if the target already exists."""
        target = self._child(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(source), target):
            raise OSError(f"could not create {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subfolder. Callers must only delete what they wrote."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_of(self._root, name)
