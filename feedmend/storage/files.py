"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="feedmend-"))
    return context.getCheckpointDir()


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._system.makeQualified(self._location).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, as required by libraries other than Spark."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List the names of the directory's direct children."""
        if not self._system.exists(self._location):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._location).getLength()

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def walk(self) -> Iterator[tuple[str, datetime]]:
        """Recursively yield the relative path and UTC modification time of every file, including empty files."""
        prefix_length = len(self.absolute_path()) + 1
        file_statuses = self._system.listFiles(self._location, True)
        while file_statuses.hasNext():
            status = file_statuses.next()
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield status.getPath().toUri().getPath()[
                prefix_length:
            ], modified_at.replace(tzinfo=None)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")


class TempFolder(Folder):
    """A uniquely named directory. Unlike a plain ``Folder`` it can be deleted, as it holds only this run's output."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        slug = re.sub("[^A-Za-z0-9]+", "-", label)[-80:].strip("-")
        self.name = f"{slug}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    @classmethod
    def shared(cls, spark: SparkSession, label: str) -> Self:
        return cls(spark, shared_root(spark), label)

    def discard(self) -> None:
        self._system.delete(self._location, True)
