"""Incrementally ingest a folder of binary capture files into a packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from packetloom.operators.frames import PACKET_COLUMNS, audit_files, decode_headers
from packetloom.session import default_settings
from packetloom.sources.pcap import (
    RANGE_BYTES,
    capture_files,
    find_empty_files,
    split_frames,
    split_large_files,
)
from packetloom.storage.tables import BUCKETS_PER_DAY, AppendTable
from packetloom.streaming.deliveries import filtered_writer
from packetloom.streaming.job import BatchwiseJob, cached, fan_out


class PcapIngest(BatchwiseJob):
    """Decode capture files into ``<folder>/packets``, partitioned by ``packet_date``.

    The checkpoint tracks processed files, so a rerun loads only new ones. Files that are unreadable or end in
    a truncated record are reported by :meth:`problem_files`; packets before the truncation are kept.
    """

    SCHEMA = """
        file_id BIGINT, record_no BIGINT, sensor STRING, ts TIMESTAMP_NTZ, wire_length BIGINT, ether_type INT,
        protocol INT, src_ip STRING, dst_ip STRING, src_port INT, dst_port INT, flags STRING, length BIGINT,
        file STRING, packet_date DATE"""

    def __init__(
        self, spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
    ):
        super().__init__(spark, folder)
        self._range_bytes = range_bytes
        self.packets = AppendTable(
            spark, f"{folder}/packets", self.SCHEMA, "packet_date", lots=BUCKETS_PER_DAY
        )
        self.files = AppendTable(
            spark, f"{folder}/files", "file STRING, status STRING, records BIGINT"
        )

    def load(self, capture_folder: str) -> DataFrame:
        """Load new files under ``capture_folder`` and return all stored packets."""
        # Cap listing parallelism. By default, Spark would start one task per file just to look up its size.
        listing_tasks = str(2 * self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return self.drain(
                *capture_files(self.spark, capture_folder, True, self._range_bytes)
            )

    def problem_files(self) -> DataFrame:
        """Return files whose ``status`` is not ``ok``, with the number of ``records`` saved. Call between runs."""
        # Empty files appear only in the checkpoint's file source log.
        seen_files = (
            self.spark.read.schema("path STRING")
            .json(f"{self.folder}/checkpoint/sources/0")
            .dropna()
        )
        empty_files = find_empty_files(
            seen_files, self.files.read().select("file")
        ).selectExpr("file", "'empty'", "0L")
        return self.files.read().filter(col("status") != "ok").union(empty_files)

    def prepare(self, small_files: DataFrame, large_files: DataFrame) -> DataFrame:
        """Decode small files in the stream. Pass each large file through as one row with a null ``file_status``."""
        return self._decode(split_frames(small_files)).unionByName(
            large_files, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            large_files = batch.filter(isnull("file_status")).select(
                "file", "file_id", "sensor", "file_size"
            )
            decoded_df = batch
            if not large_files.isEmpty():
                large_decoded_df = self._decode(
                    split_large_files(large_files, range_bytes=self._range_bytes)
                )
                decoded_df = batch.filter(isnotnull("file_status")).unionByName(
                    large_decoded_df
                )
            fan_out(
                filtered_writer(isnotnull("record_no"), self.packets),
                self._record_files,
            )(decoded_df, batch_no)

    def result(self) -> DataFrame:
        return self.packets.read()

    def _decode(self, frames: DataFrame) -> DataFrame:
        packet_date = col("ts").cast("date").alias("packet_date")
        return decode_headers(frames).select(
            *PACKET_COLUMNS,
            packet_date,
            "file",
            "file_status",
            "file_size",
            "captured_length",
        )

    def _record_files(self, decoded_df: DataFrame, batch_no: int) -> None:
        self.files.append(audit_files(decoded_df, "file"), batch_no)
