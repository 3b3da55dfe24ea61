"""A minimal wrapper around the Hadoop FileSystem API, so file operations work wherever Spark can write."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def holds(self, other: HadoopPath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri().rstrip('/')}/")

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def touch(self) -> None:
        """Create an empty file."""
        self._fs.create(self._path, True).close()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def delete(self) -> None:
        self._fs.delete(self._path, True)
