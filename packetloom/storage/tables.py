"""Single-writer append and snapshot tables over Parquet or JSON files that stay consistent under retries.

Spark writes each change to a hidden staging directory, which is committed by renaming it. Data files are
immutable, and files from earlier runs are never deleted. Renames must be atomic, as Structured Streaming
checkpoints already require.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from packetloom.functions.columns import named
from packetloom.plans.parallel import run_concurrently
from packetloom.sources.files import file_stream_reader
from packetloom.storage.paths import SharedPath, WorkFolder

BUCKETS_PER_DAY = 16
_FEW_PARTITIONS = 4
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _FolderTable:
    """Base class for file-backed tables. ``partition_by`` names a non-null, low-cardinality date or integer column.

    ``lots`` is the number of salt buckets, for writes skewed toward a few large partitions. Salting spreads each
    partition's new rows across tasks, because Spark never subdivides one input split's rows for a single partition.
    The largest partitions are then written separately, without sorting. This scans the new rows several times, so
    materialize or cache them first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        lots: int = 1,
    ):
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._format = file_format
        self._options = dict(options or {})
        self._lots = lots

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            str(row[0]) for row in df.select(self.partition_by).distinct().collect()
        ]

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*map(named, self.schema.names))

    def _stage(self, df: DataFrame, partition_count: int | None) -> WorkFolder:
        """Write ``df`` to a new staging directory.

        A task that may write to multiple partitions sorts all its rows, so large partitions are written separately.
        """
        staging, df = WorkFolder(self.root, "_staging"), self._own_columns(df)
        if self._lots == 1 or not self.partition_by:
            self._write_all(df, staging, partition_count)
            return staging
        key = named(self.partition_by)
        row_counts = Counter(
            dict(df.groupBy(key).count().select(key.cast("string"), "count").collect())
        )
        largest = [
            value
            for value, _ in row_counts.most_common(_FEW_PARTITIONS)
            if value is not None
        ]
        if len(largest) < len(row_counts):
            self._write_all(
                df.filter(key.isNull() | ~key.isin(largest)), staging, partition_count
            )
        else:
            staging.make_folder()
        if part_dfs := {
            value: self._rebalanced(df.filter(key == value)) for value in largest
        }:
            writes = (
                partial(self._write_partition, part_df, staging, value)
                for value, part_df in part_dfs.items()
            )
            run_concurrently(df.sparkSession, *writes)
        return staging

    def _write_all(
        self, df: DataFrame, staging: WorkFolder, partition_count: int | None
    ) -> None:
        """Write all partitions, rebalancing first unless the partition count is known to be small.

        Each task writes one file per partition it holds, so rebalancing avoids many small files.
        """
        if self.partition_by and (
            partition_count is None or partition_count > _FEW_PARTITIONS
        ):
            df = self._rebalanced(df)
        df.write.save(
            str(staging), self._format, partitionBy=self.partition_by, **self._options
        )

    def _write_partition(self, df: DataFrame, staging: WorkFolder, value: str) -> None:
        # Skip the _SUCCESS marker, which would count as another small file in the partition.
        writer = df.drop(self.partition_by).write.option(_SUCCESS_MARKER, False)
        writer.save(
            f"{staging}/{self.partition_by}={value}", self._format, **self._options
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        if self._lots == 1:
            return df.hint("rebalance", self.partition_by)
        salted_df = df.withColumn("_lot", pmod(xxhash64("*"), lit(self._lots)))
        return salted_df.hint("rebalance", self.partition_by, "_lot").drop("_lot")

    def _scan(self, folders: list[str], version_column: str) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(version_column, LongType())]
        )
        reader = (
            self.spark.read.format(self._format).schema(schema).options(**self._options)
        )
        if not folders:
            return reader.load([]).limit(0)
        return reader.option("basePath", str(self.root)).load(folders)


class AppendTable(_FolderTable):
    """An append-only table at ``<path>/[<partition>=<value>/]batch_no=<n>/``, queryable by any Spark or SQL reader."""

    def append(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        partition_count: int | None = None,
    ) -> None:
        """Append ``df`` as the next batch, or as batch ``batch_no``, which makes replays idempotent."""
        if batch_no is None:
            batch_no = self.next_batch_no()
        staging = self._stage(df, partition_count)
        for folder in self._folders(staging):
            target = self.root / f"{folder}batch_no={batch_no}"
            if not target.exists():
                (staging / folder).move_to(target)
        staging.remove()

    def next_batch_no(self) -> int:
        folders = (self.root / folder for folder in self._folders(self.root))
        return 1 + max(
            (int(n) for folder in folders for n in folder.partition_values("batch_no")),
            default=-1,
        )

    def read(
        self, partitions: Iterable[Any] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others."""
        if partitions is None:
            folders = [self.root]
        else:
            folders = [
                self.root / f"{self.partition_by}={value}" for value in set(partitions)
            ]
        df = self._scan(
            [str(folder) for folder in folders if folder.exists()], "batch_no"
        )
        if before_batch is not None:
            df = df.filter(col("batch_no") < before_batch)
        return self._own_columns(df)

    def read_batches(self, batch_numbers: Iterable[int]) -> DataFrame:
        """Read the given batches of an unpartitioned table without listing any others."""
        folders = (self.root / f"batch_no={batch_no}" for batch_no in batch_numbers)
        return self._own_columns(
            self._scan(
                [str(folder) for folder in folders if folder.exists()], "batch_no"
            )
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read an unpartitioned table as a stream, starting from its first batch."""
        self.root.make_folder()
        reader = (
            file_stream_reader(self.spark, files_per_batch)
            .format(self._format)
            .schema(self.schema)
        )
        return reader.options(recursiveFileLookup=True, **self._options).load(
            str(self.root)
        )

    def _folders(self, parent: SharedPath) -> list[str]:
        if not self.partition_by:
            return [""]
        return [
            f"{self.partition_by}={value}/"
            for value in parent.partition_values(self.partition_by)
        ]


class SnapshotTable(_FolderTable):
    """A table that atomically overwrites or appends to multiple partitions by renaming one ``snapshot=<n>`` directory.

    That directory contains the new files and a manifest. The manifest maps each partition to its snapshots and stores
    writer metadata (``notes``), such as the loads applied so far. Data and metadata are committed atomically.
    """

    _MANIFEST = "_manifest.json"
    _WHOLE = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        lots: int = 1,
    ):
        super().__init__(spark, path, schema, partition_by, lots=lots)
        self._newest_seen: int | None = None
        self._written: dict[int, WorkFolder] = {}

    @property
    def notes(self) -> dict[str, Any]:
        return self._manifest()["notes"]

    def locations(self) -> dict[str, list[str]]:
        """Return the current data directories for each partition."""
        return self._locations(self._manifest())

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        return self.read_with_notes(partitions)[0]

    def read_with_notes(
        self, partitions: Iterable[Any] | None = None
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Read the data and ``notes`` from the same snapshot, even during a concurrent write."""
        manifest = self._manifest()
        locations = self._locations(manifest)
        values = (
            locations.keys()
            if partitions is None
            else locations.keys() & map(str, partitions)
        )
        return (
            self.read_folders(
                [folder for value in sorted(values) for folder in locations[value]]
            ),
            manifest["notes"],
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read a subset of the table's ``locations``."""
        return self._own_columns(self._scan(folders, "snapshot"))

    def replace(
        self,
        df: DataFrame,
        emptied: Iterable[Any] = (),
        partition_count: int | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in ``df``. Those in ``emptied`` are cleared even if they get no new rows."""
        self.prepare_replacement(df, emptied, partition_count, **notes)()

    def prepare_replacement(
        self,
        df: DataFrame,
        emptied: Iterable[Any] = (),
        partition_count: int | None = None,
        **notes: Any,
    ) -> Callable[[], None]:
        """Stage the files for a ``replace`` and return a function that commits them."""
        staging = self._stage(df, partition_count)
        locations = self.locations()
        replaced_partitions = (*self._partitions_in(staging), *map(str, emptied))
        dropped_folders = {
            folder
            for value in replaced_partitions
            for folder in locations.get(value, ())
        }
        return lambda: self._commit(staging, dropped_folders, notes)

    def add(
        self,
        df: DataFrame,
        instead_of: Collection[str] = (),
        partition_count: int | None = None,
        **notes: Any,
    ) -> None:
        """Append ``df`` and drop the ``instead_of`` locations from the table in a single commit."""
        self._commit(self._stage(df, partition_count), set(instead_of), notes)

    def compact(
        self, partition: str, folders: list[str], file_count: int, **notes: Any
    ) -> None:
        """Compact a subset of a partition's ``locations`` into ``file_count`` files of roughly equal size.

        Rows are hash-partitioned by source file and row index, then written directly to the partition directory.
        Round-robin repartitioning or writing with ``partitionBy`` would make each task sort all its rows first.
        """
        staging = WorkFolder(self.root, "_staging")
        df = self.read_folders(folders).repartition(
            file_count, "_metadata.file_name", "_metadata.row_index"
        )
        self._write_partition(df, staging, partition)
        self._commit(staging, set(folders), notes)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite only the partitions affected by ``changes``, applying ``merge_fn`` to their existing and new rows.

        Finding those partitions scans one column of ``changes``, which should be cheap to compute or cached.
        """
        changes = self._own_columns(changes)
        affected = self.partitions_of(changes) if self.partition_by else [self._WHOLE]
        self.replace(
            merge_fn(changes.unionByName(self.read(affected))),
            affected,
            len(affected),
            **notes,
        )

    def superseded(self) -> list[str]:
        """List the paths of unreferenced snapshots. Deleting them is left to the owner's retention policy."""
        versions = sorted(
            set(map(int, self.root.partition_values("snapshot"))) - self._needed()
        )
        return [f"{self.root}/snapshot={version}" for version in versions]

    def discard_own_superseded(self, spared: int = 0) -> None:
        """Delete unreferenced snapshots written by this instance.

        Snapshots within ``spared`` versions of the latest are retained because readers may still be using them.
        """
        if len(self._written) <= spared:
            return
        for version in self._written.keys() - self._needed():
            if version < self._newest_seen - spared:
                self._written.pop(version).remove()

    def _needed(self) -> set[int]:
        return {self._newest()}.union(*self._manifest()["partitions"].values())

    def _folder(self, value: str, version: int) -> str:
        return f"{self.root}/snapshot={version}" + (
            f"/{self.partition_by}={value}" if value else ""
        )

    def _locations(self, manifest: dict[str, Any]) -> dict[str, list[str]]:
        return {
            value: [self._folder(value, n) for n in versions]
            for value, versions in manifest["partitions"].items()
        }

    def _partitions_in(self, staging: WorkFolder) -> list[str]:
        return (
            staging.partition_values(self.partition_by)
            if self.partition_by
            else [self._WHOLE]
        )

    def _commit(
        self, staging: WorkFolder, dropped_folders: set[str], notes: Mapping[str, Any]
    ) -> None:
        manifest = self._manifest()
        new_version = self._newest() + 1
        partitions = {}
        for value, versions in manifest["partitions"].items():
            if retained_versions := [
                n for n in versions if self._folder(value, n) not in dropped_folders
            ]:
                partitions[value] = retained_versions
        for value in self._partitions_in(staging):
            partitions.setdefault(value, []).append(new_version)
        new_manifest = {
            "partitions": partitions,
            "notes": {**manifest["notes"], **notes},
        }
        (staging / self._MANIFEST).write_text(json.dumps(new_manifest))
        staging.move_to(self.root / f"snapshot={new_version}")
        self._written[new_version] = staging

    def _newest(self) -> int:
        """Return the latest snapshot version.

        Snapshots are listed once. Later calls only check for newer versions, so cost does not grow with table history.
        """
        if self._newest_seen is None:
            self._newest_seen = max(
                map(int, self.root.partition_values("snapshot")), default=0
            )
        while (self.root / f"snapshot={self._newest_seen + 1}").exists():
            self._newest_seen += 1
        return self._newest_seen

    def _manifest(self) -> dict[str, Any]:
        version = self._newest()
        if not version:
            return {"partitions": {}, "notes": {}}
        return json.loads(
            (self.root / f"snapshot={version}/{self._MANIFEST}").read_text()
        )
