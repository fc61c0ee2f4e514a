"""An incrementally loaded packet table with retention and small-file compaction."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from packetloom.functions.columns import zero_if_null
from packetloom.functions.packet_fields import parse_length
from packetloom.sources.tables import SCHEMAS
from packetloom.storage.paths import SharedPath
from packetloom.storage.tables import BUCKETS_PER_DAY, SnapshotTable

TARGET_FILE_BYTES = 256 * 1024 * 1024
_DAY_AND_SENSOR = ("capture_date", "sensor")


class MaintainedPacketTable:
    """Packet records partitioned by ``capture_date``. Each ``maintain`` step is atomic, so it is safe to interrupt."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        records_schema = SCHEMAS["packet_records"]
        self.records = SnapshotTable(
            spark, f"{folder}/records", records_schema, "capture_date", BUCKETS_PER_DAY
        )
        totals_schema = "capture_date DATE, sensor STRING, packets BIGINT, bytes BIGINT"
        self._retired = SnapshotTable(
            spark, f"{folder}/retired_totals", totals_schema, "capture_date"
        )

    def append(self, batch_df: DataFrame) -> None:
        self.records.add(batch_df, merged_days=[])

    def maintain(
        self, keep_from: date, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Expire partitions before ``keep_from``, preserving their totals, and compact small files in the rest.

        Superseded files written by this instance are deleted. Superseded folders from earlier runs are returned
        for the caller to remove.
        """
        partitions = self.records.locations()
        self._retire(
            [
                folder
                for day, folders in partitions.items()
                if day < keep_from.isoformat()
                for folder in folders
            ]
        )
        for day, folders in self.records.locations().items():
            self._merge_small_files(day, folders, target_file_bytes)
        self.records.discard_own_superseded()
        return self.records.superseded()

    def daily_totals(self, keep_from: date) -> DataFrame:
        """Return ``expired``, ``stored_rows``, and total ``packets`` and ``bytes`` for each day and sensor."""
        retired_df, metadata = self._retired.read_with_notes()
        folders = {
            folder
            for folders in self.records.locations().values()
            for folder in folders
        }
        stored_df = _select_traffic_metrics(
            self.records.read_folders(
                sorted(folders.difference(metadata.get("counted", ())))
            )
        )
        return (
            stored_df.withColumn("stored_rows", col("packets"))
            .unionByName(retired_df, allowMissingColumns=True)
            .groupBy(
                *_DAY_AND_SENSOR, (col("capture_date") < keep_from).alias("expired")
            )
            .agg(
                *(
                    zero_if_null(F.sum(name)).alias(name)
                    for name in ("stored_rows", "packets", "bytes")
                )
            )
        )

    def _retire(self, folders: list[str]) -> None:
        """Roll folders up into the totals and drop them. Counted folders are tracked so retries don't double-count."""
        if uncounted := sorted(
            set(folders).difference(self._retired.notes.get("counted", ()))
        ):
            self._retired.merge(
                _select_traffic_metrics(self.records.read_folders(uncounted)),
                _aggregate_daily_totals,
                counted=folders,
            )
        if folders:
            self.records.add(self.records.read([]), instead_of=folders)

    def _merge_small_files(
        self, day: str, folders: list[str], target_file_bytes: int
    ) -> None:
        """Compact a day's small files. The output may shrink, so compacted days are skipped until the next load."""
        merged_days = self.records.notes.get("merged_days", [])
        paths = {folder: SharedPath(self.spark, folder) for folder in folders}
        undersized = {
            name: path
            for name, path in paths.items()
            if path.size() < path.file_count() * target_file_bytes / 2
        }
        target_file_count = math.ceil(
            sum(path.size() for path in undersized.values()) / target_file_bytes
        )
        if [day, target_file_bytes] not in merged_days and sum(
            path.file_count() for path in undersized.values()
        ) > target_file_count:
            self.records.compact(
                day,
                list(undersized),
                target_file_count,
                merged_days=[*merged_days, [day, target_file_bytes]],
            )


def _select_traffic_metrics(records_df: DataFrame) -> DataFrame:
    packet_count = lit(1).cast("long").alias("packets")
    byte_count = zero_if_null(parse_length("length")).alias("bytes")
    return records_df.select(*_DAY_AND_SENSOR, packet_count, byte_count)


def _aggregate_daily_totals(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*_DAY_AND_SENSOR).agg(
        *(F.sum(name).alias(name) for name in ("packets", "bytes"))
    )
