"""Make this package importable on executors that do not have it installed."""

from __future__ import annotations

import io
import uuid
import zipfile
from importlib import resources
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from packetloom.storage.scratch import shared_root

_PACKAGE = "packetloom"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _zipped_sources() -> bytes:
    buffer = io.BytesIO()
    pending = [(_PACKAGE, resources.files(_PACKAGE))]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the sources to all current and future executors, once per application. Call this before planning a task."""
    sc = spark.sparkContext
    if sc not in _shipped_contexts:
        archive = shared_root(spark) / f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
        archive.write_bytes(_zipped_sources())
        sc.addPyFile(str(archive))
        _shipped_contexts.add(sc)
