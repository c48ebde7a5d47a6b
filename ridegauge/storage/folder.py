"""Folder operations via the Hadoop FileSystem API, supporting any URI that Spark can read."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.location = self._to_path(self.path)
        self.filesystem = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def arrow_uri(self) -> str:
        """Return the fully qualified URI for PyArrow on executors, which expects ``s3`` for ``s3a`` and ``s3n``."""
        return re.sub(
            "^s3[an]:",
            "s3:",
            self.filesystem.makeQualified(self.location).toUri().toASCIIString(),
        )

    def exists(self) -> bool:
        return self.filesystem.exists(self.location)

    def has(self, name: str) -> bool:
        return self.filesystem.exists(self._child(name))

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subfolders, or an empty list if this folder does not exist."""
        if not self.exists():
            return []
        entries = self.filesystem.listStatus(self.location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self.filesystem.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self.filesystem.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self.filesystem.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")
