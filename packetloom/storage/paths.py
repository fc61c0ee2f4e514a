"""Path utilities for any file system accessible to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    def unique_child(self, prefix: str) -> SharedPath:
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def store_and_path(self) -> tuple[str, str]:
        """Return the file system URI (``scheme://authority``) and the path within it."""
        uri = self._path.toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()

    def file_system_settings(self) -> dict[str, str]:
        """Return the Hadoop file system and security settings used by the session's readers and writers."""
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return dict(hadoop_conf.getValByRegex(r"^(fs|dfs|hadoop\.security)\."))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._files.getContentSummary(self._path).getFileCount()

    def partition_values(self, column: str) -> list[str]:
        """List the values of the ``column=value`` partition directories directly under this path."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class WorkFolder(SharedPath):
    """A uniquely named directory owned by this run, and therefore the only kind of path that can be deleted."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: SharedPath) -> None:
        """Rename the directory and track its new location, so this run retains ownership."""
        super().move_to(target)
        self._path, self._location = target._path, target._location

    def remove(self) -> None:
        self._files.delete(self._path, True)
