"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from packetloom.session import is_local
from packetloom.storage.paths import SharedPath, WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="packetloom-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized in scratch space, so its size is known."""

    rows: DataFrame
    folder: WorkFolder

    def release(self) -> None:
        """Delete the backing files. Call this only when ``rows`` is no longer in use."""
        self.folder.remove()


class ScratchScope:
    """Track the scratch directories created within a ``scratch_scope`` block."""

    def __init__(self, outer: ScratchScope | None):
        self.folders: list[WorkFolder] = []
        self._outer = outer

    def keep(self, result: MaterializedFrame) -> MaterializedFrame:
        """Exclude ``result`` from this scope's cleanup and transfer ownership to the enclosing scope, if any."""
        self.folders.remove(result.folder)
        if self._outer:
            self._outer.folders.append(result.folder)
        return result


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """On exit, delete the scratch directories this thread created within the block or decorated function.

    Operators return DataFrames that lazily read their scratch tables, so write or collect them inside the block.
    """
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def _new_folder(spark: SparkSession, prefix: str) -> WorkFolder:
    folder = WorkFolder(shared_root(spark), prefix)
    if scope := _current_scope.get():
        scope.folders.append(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return str(_new_folder(spark, prefix))


def store(df: DataFrame, compression: str | None = None) -> MaterializedFrame:
    """Materialize ``df`` as Parquet and truncate its lineage. Later scans benefit from column pruning."""
    spark = df.sparkSession
    folder = _new_folder(spark, "stored")
    df.write.parquet(str(folder), compression=compression)
    return MaterializedFrame(spark.read.schema(df.schema).parquet(str(folder)), folder)
