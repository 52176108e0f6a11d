"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(root).getFileSystem(hadoop_conf)
        self.root = self._fs.makeQualified(self._path_class(root)).toString()

    def resolve(self, path: str) -> str:
        """Return the fully qualified path."""
        return f"{self.root}/{path}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.root) + 1 :] for match in matches
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make(self, path: str = "") -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a directory, ignoring a source that is missing or was moved by a concurrent job."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        with suppress(Py4JJavaError):
            if self._fs.rename(source_path, target_path):
                return
        if self._fs.exists(source_path):
            raise OSError(
                f"cannot move {self.resolve(source)} to {self.resolve(target)}"
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.resolve(path))

    def _path(self, path: str):
        return self._path_class(self.resolve(path))


class RunScopedFolder(Folder):
    """A uniquely named directory owned by the current run, so its contents are safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, make_unique_path(parent, prefix))

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
