"""Metadata operations on any file system that Spark can read."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Use for markers, small configs and renames, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._hadoop_path(str(path))
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path uses the ``file`` scheme (local disk or a network mount)."""
        return self._files.getScheme() == "file"

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small new file, creating parent directories. Fails if the file exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self) -> bool:
        """Create an empty lock file if absent. Returns True for exactly one concurrent caller."""
        try:
            if self.is_mounted():
                # Hadoop's check-then-create is not atomic, so two callers could both succeed.
                self._files.mkdirs(self._path.getParent())
                Path(self._path.toUri().getPath()).touch(exist_ok=False)
            else:
                self.create()
        except (FileExistsError, Py4JJavaError) as error:
            if not isinstance(error, FileExistsError) and not self.exists():
                raise
            return False
        return True

    def move_to(self, target: Location, replace: bool = False) -> None:
        """Rename this path to ``target``, atomically if the file system supports it."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._path.toUri(), self._spark._jsc.hadoopConfiguration()
        )
        options = self._java_array(
            rename_enum, [rename_enum.OVERWRITE if replace else rename_enum.NONE]
        )
        file_context.rename(self._path, target._path, options)

    def can_absorb(self) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS can."""
        return not self.is_mounted() and self._files.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )

    def absorb(self, sources: Sequence[Location]) -> None:
        """Concatenate files from the same directory onto this file by moving their blocks."""
        paths = self._java_array(
            self._hadoop_path, [source._path for source in sources]
        )
        self._files.concat(self._path, paths)

    def discard(self) -> None:
        """Recursively delete this path. Use only for temporary data created by the current run."""
        self._files.delete(self._path, True)

    def _java_array(self, java_class: object, items: Sequence[object]) -> object:
        array = self._spark.sparkContext._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
