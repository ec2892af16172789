"""Hadoop FileSystem helpers for small metadata files, on any storage the session can write tables to."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed with the Spark session's credentials and connectors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        return (
            [child.getPath().getName() for child in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"another writer has already published {self._path.toString()}"
            )


class TemporaryFolder(HadoopPath):
    """A new folder with a random name, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, inside: str) -> None:
        self.location = f"{inside}/mailcellar-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def get_file_sizes(spark: SparkSession, uris: Iterable[str]) -> list[int]:
    """Return the size in bytes of each file, given URIs in the format of ``DataFrame.inputFiles``."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (path_class(unquote(uri)) for uri in uris)
    return [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    ]
