"""Directory listing and small metadata file I/O for any Hadoop-compatible file system.

Table data never passes through this module; Spark's data sources read and write it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
TEMP_DIR = "_temporary"
# Overwritten output is backed up to this sibling folder, which Spark's readers ignore.
BACKUP_DIR = "_superseded"


def save_replacing(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Save a table with a success marker, replacing existing output only if the write succeeds."""
    with Storage(spark).replacing(path) as temp_path:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            temp_path
        )
    spark.catalog.refreshByPath(path)


class Storage:
    """Hadoop FileSystem wrapper that uses a Spark session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_complete(self, folder: str) -> bool:
        """Return whether ``folder`` has the success marker of a completed Spark write."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def is_half_written(self, path: str) -> bool:
        """Return whether a Spark write to ``path`` is in progress or was interrupted.

        Partial writes by other tools cannot be detected.
        """
        return self.exists(f"{path}/{TEMP_DIR}") and not self.is_complete(path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, so that equivalent paths compare equal."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in ``folder``, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing and renaming a temporary file."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, raising :class:`FileExistsError` if ``target`` exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._hadoop.fs.Path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a hidden temporary path and move it to ``path`` if the block succeeds.

        Existing output is backed up, never deleted, and is restored if the move fails.
        """
        folder, _, name = self.qualified(path).rpartition("/")
        unique_name = f"{quote(name, safe='')}.{uuid.uuid4().hex}"
        temp_path = f"{folder}/_{unique_name}"
        backup_path = f"{folder}/{BACKUP_DIR}/{unique_name}"
        yield temp_path
        if not self.exists(path):
            self.move(temp_path, path)
            return
        self.move(path, backup_path)
        try:
            self.move(temp_path, path)
        finally:
            if not self.exists(path):
                self.move(backup_path, path)

    def superseded(self, folder: str) -> list[str]:
        """Return the backup paths of output overwritten in ``folder``."""
        return [
            f"{folder}/{BACKUP_DIR}/{name}"
            for name in self.names(f"{folder}/{BACKUP_DIR}")
        ]

    def _locate(self, path: str):
        hadoop_path = self._hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
