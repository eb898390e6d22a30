"""Directory operations through the Hadoop FileSystem API, using the cluster's Hadoop configuration."""

import re
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_hadoop(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def require(self) -> "Folder":
        """Return this folder, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"no such folder: {self.path}")
        return self

    def absolute(self) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._system.makeQualified(self._location).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._location).toString()

    def resolve(self, path: str) -> "Folder":
        """Resolve a relative or absolute path against this folder."""
        return Folder(
            self._spark, self._to_hadoop(self._location, str(path)).toString()
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._system.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the immediate children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._location).getLength()

    def move_to(self, path: str) -> None:
        """Rename the folder. Raise ``OSError`` if the destination already exists or the rename fails."""
        target = self._to_hadoop(path)
        if self._system.exists(target) or not self._system.rename(
            self._location, target
        ):
            raise OSError(f"could not rename {self.path} to {path}")


class OwnFolder(Folder):
    """A managed folder with a unique random name. This package never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def moved_to(self, path: str) -> "OwnFolder":
        """Rename the folder and return an instance pointing to the new path."""
        self.move_to(path)
        moved = copy(self)
        Folder.__init__(moved, self._spark, path)
        return moved

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
