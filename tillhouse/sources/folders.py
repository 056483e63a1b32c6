"""File system operations missing from the DataFrame API, for any storage Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def create(self) -> None:
        self._files.mkdirs(self._path(""))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the names matching `pattern` in sorted order."""
        return [self._name(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._name(matches[len(matches) - 1]) if matches else None

    def total_bytes(self, name: str) -> int:
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a UTF-8 text file, stripping any byte order mark."""
        if not self.exists(name):
            raise FileNotFoundError(f"There is no file {self / name}")
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(self / name)

    def _path(self, name: str):
        return self._path_type(self / name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]
