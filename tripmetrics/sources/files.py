"""File and directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory with an interface similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether this path is on a locally mounted file system, as opposed to HDFS or an object store."""
        return self._file_system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def state(self) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of this file or each directory entry, for change detection."""
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in entries
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Move this entry to ``target``, which must not exist, and update this object to point to it."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"could not create {target.path}; is another job writing there?"
            )
        self.path, self._hadoop_path = target.path, target._hadoop_path

    @contextmanager
    def scratch(self) -> Iterator["Draft"]:
        """Yield a hidden staging location in this directory, deleted on exit unless it has been renamed."""
        if self.is_file():
            raise NotADirectoryError(
                f"cannot add to {self.path}, which is a single file; choose another output folder"
            )
        staging = Draft(self, f"_draft-{uuid.uuid4().hex}")
        original_path = staging.path
        try:
            yield staging
        finally:
            if staging.path == original_path:
                staging.discard()

    @contextmanager
    def staged(self, name: str) -> Iterator["Draft"]:
        """Create ``name`` atomically: yield a hidden staging location and rename it on success unless discarded."""
        with self.scratch() as staging:
            yield staging
            if staging.exists():
                staging.rename(self / name)


class Draft(Location):
    """A file or directory created by this process, and the only kind of location it may delete."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(
                f"{self.path} is there already; is another job writing there?"
            )

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
