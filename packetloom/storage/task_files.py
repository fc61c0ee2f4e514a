"""Read and write binary files directly from tasks, for formats that have no Spark writer."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from packetloom.storage.paths import SharedPath


@dataclass(frozen=True)
class TaskFolder:
    """A serializable reference to a shared directory, for use in tasks.

    Mounted directories are accessed directly. All others use the Hadoop client (libhdfs) with the session's
    file system settings, so every scheme and credential that works for Spark's readers also works here.
    """

    store: str
    path: str
    settings: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> TaskFolder:
        folder = SharedPath(spark, location)
        fs_uri, path = folder.store_and_path()
        return cls(
            fs_uri,
            path,
            {} if fs_uri.startswith("file:") else folder.file_system_settings(),
        )

    @property
    def is_mounted(self) -> bool:
        return self.store.startswith("file:")

    def _files(self) -> fs.FileSystem:
        if self.is_mounted:
            return fs.LocalFileSystem(use_mmap=True)
        return fs.HadoopFileSystem(self.store, port=0, extra_conf=self.settings)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` on success. A retried task may write it again."""
        file_system = self._files()
        target = f"{self.path}/{name}"
        temp_path = f"{os.path.dirname(target)}/.unfinished-{uuid.uuid4().hex}"
        file_system.create_dir(os.path.dirname(target))
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(temp_path, target)

    def read(self, name: str) -> pa.Buffer:
        """Return a file's bytes. Files in a mounted directory are memory-mapped, so only accessed pages are read."""
        with self._files().open_input_file(f"{self.path}/{name}") as file:
            return file.read_buffer()
