"""File operations for sinks, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder given as a path or URI. Nothing in it is ever overwritten or removed."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = self._system.listStatus(self._child(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file via a staging path."""

        def write(path: str) -> None:
            stream = self._system.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write)

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call `write` with a hidden staging path, then rename that path to `name`."""
        self.release(self.draft(write), name)

    def draft(self, write: Callable[[str], None]) -> str:
        """Call `write` with a new staging path that readers ignore, and return its name."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write(f"{self.path}/{staging_name}")
        return staging_name

    def release(self, staging_name: str, name: str) -> None:
        """Rename a staging path, or one of its subfolders, to `name`, which must not exist."""
        target = self._child(name)
        self._system.mkdirs(target.getParent())
        if self.has(name) or not self._system.rename(self._child(staging_name), target):
            raise FileExistsError(
                f"another job has written {self.path}/{name} meanwhile"
            )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
