"""Path and marker file utilities for any Hadoop file system configured in the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A handle to a folder that may not exist yet. File and subfolder names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_path = self._file_system.makeQualified(hadoop_path)
        self.path: str = qualified_path.toString().rstrip("/")
        self.depth: int = qualified_path.depth()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return a file's URI in the format used by Spark's ``_metadata.file_path``."""
        return self._new_path(self / name).toUri().toString()

    def aliases(self, names: Iterable[str]) -> tuple[dict[str, str], dict[str, str]]:
        """Return alias URIs for files that Spark would skip as hidden, and the reader options that resolve them.

        The aliases are Hadoop ViewFs mount links, so nothing is copied or renamed.
        """
        mount_id = uuid.uuid4().hex
        hidden = [
            name for name in names if name.rpartition("/")[2].startswith(("_", "."))
        ]
        links = {
            f"fs.viewfs.mounttable.{mount_id}.link./{index}": self.uri(name)
            for index, name in enumerate(hidden)
        }
        return {
            name: f"viewfs://{mount_id}/{index}" for index, name in enumerate(hidden)
        }, links

    def exists(self, name: str = "") -> bool:
        """Check whether a file or subfolder exists. Defaults to checking this folder."""
        return self._file_system.exists(self._new_path(self / name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the direct children of ``subfolder``, or return an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._file_system.listStatus(self._new_path(self / subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def walk(self, prefix: str = "") -> Iterator[str]:
        """Recursively yield the relative path of each file."""
        for entry in self._file_system.listStatus(self._new_path(self / prefix)):
            name = prefix + entry.getPath().getName()
            if entry.isDirectory():
                yield from self.walk(f"{name}/")
            else:
                yield name

    def first_line(self, name: str, prefix: str = "") -> str:
        """Return the first non-blank line of a UTF-8 file that starts with ``prefix``, or an empty string if none."""
        stream = self._file_system.open(self._new_path(self / name))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = (
                line.removeprefix("\ufeff")
                for line in iter(reader.readLine, None)
                if line.strip()
            )
            return next((line for line in lines if line.startswith(prefix)), "")
        finally:
            stream.close()

    def parquet_rows(self, name: str) -> int:
        """Read the row count from a Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(
            self._new_path(self / name), self._file_system.getConf()
        )
        reader = parquet.ParquetFileReader.open(file)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def create(self, subfolder: str = "") -> None:
        """Create this folder or the given subfolder if it does not exist."""
        self._file_system.mkdirs(self._new_path(self / subfolder))

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._file_system.create(self._new_path(self / name), True).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file."""
        stream = self._file_system.create(self._new_path(self / name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, name: str, epoch_ms: int) -> None:
        """Set a file's modification time."""
        self._file_system.setTimes(self._new_path(self / name), epoch_ms, -1)

    def temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted recursively when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self.create(name)
        self._file_system.deleteOnExit(self._new_path(self / name))
        return self / name

    @staticmethod
    def staging_name() -> str:
        """Return a unique relative path for staging data before publishing it with :meth:`move_in`."""
        return f"incoming/{uuid.uuid4().hex}"

    def move_in(self, source: str, name: str) -> None:
        """Publish a completed file or folder as ``name`` with a single rename. Never overwrites an existing path."""
        if self.exists(name):
            raise FileExistsError(self / name)
        target = self._new_path(self / name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._new_path(source), target):
            raise OSError(f"could not move {source} to {self / name}")
