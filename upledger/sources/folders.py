"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        with all_or_nothing(self.spark, (self / name).path) as staging_path:
            with closing(
                self._fs.create(Folder(self.spark, staging_path)._path, False)
            ) as file:
                file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._fs.open((self / name)._path)) as file:
            return bytes(file.readAllBytes()).decode()

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist."""
        target.require_absent()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def qualified(self) -> str:
        """Return the path with its scheme and authority, so it resolves the same on every node."""
        return self._fs.makeQualified(self._path).toString()

    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )


class WorkFolder(Folder):
    """A new, uniquely named folder. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.create()

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


@contextmanager
def all_or_nothing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` only if the block succeeds.

    Raises ``FileExistsError`` before any work is done if ``path`` already exists.
    """
    target = Folder(spark, path)
    target.require_absent()
    staging_folder = WorkFolder(target.parent(), "_pending")
    try:
        yield (staging_folder / "result").path
        (staging_folder / "result").move_to(target)
    finally:
        staging_folder.discard()
