"""Assemble packets from a live verbose feed across micro-batch boundaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from packetloom.operators.verbose import (
    assemble_packets,
    assign_packet_numbers,
    is_packet_start,
)
from packetloom.plans.parallel import run_concurrently
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import store
from packetloom.storage.tables import AppendTable, SnapshotTable
from packetloom.streaming.deliveries import filtered_writer
from packetloom.streaming.job import BatchwiseJob, cached
from packetloom.streaming.settling import OPEN_VERSIONS


class VerboseAssemblyStream(BatchwiseJob):
    """Append each packet to ``packets`` once, when the next packet starts or its capture becomes idle.

    Until then its lines are buffered in a small state table, so a batch processes only its own lines and the buffered
    lines of captures active in the last ``quiet_batches`` batches. A capture whose lines arrive out of order, or after
    it became idle, is flagged as irregular. Those captures are reassembled at read time from the job's full line log.
    """

    _LINE = "capture_id BIGINT, line_no BIGINT, line STRING"
    _PACKET = "capture_id BIGINT, first_line_no BIGINT, last_line_no BIGINT, header STRING, payload_lines BIGINT"

    def __init__(self, spark: SparkSession, folder: str, quiet_batches: int = 6):
        super().__init__(spark, folder)
        self._quiet_batches = quiet_batches
        self.packets = AppendTable(spark, f"{folder}/packets", self._PACKET)
        self._log = AppendTable(spark, f"{folder}/lines", self._LINE)
        self._held = SnapshotTable(
            spark, f"{folder}/held_lines", f"{self._LINE}, came_in BIGINT"
        )
        self._irregular = AppendTable(
            spark, f"{folder}/irregular_captures", "capture_id BIGINT"
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.select(self._log.schema.names)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        buffered_lines, metadata = self._held.read_with_notes()
        if metadata.get("batch_no", -1) >= batch_no:
            return
        with cached(batch):
            lines = batch.withColumn("came_in", lit(batch_no).cast("long")).unionByName(
                buffered_lines
            )
            captures = store(self._summarize_captures(lines, batch_no))
            enriched_lines = lookup_join(lines, captures, ["capture_id"])
            is_idle = col("last_heard") <= batch_no - self._quiet_batches
            is_complete = is_idle | (col("line_no") < col("last_opening")).eqNullSafe(
                True
            )
            run_concurrently(
                batch.sparkSession,
                partial(
                    self.packets.append,
                    self._fold(enriched_lines.filter(is_complete)),
                    batch_no,
                ),
                partial(self._log.append, batch, batch_no),
                partial(
                    filtered_writer(col("is_irregular"), self._irregular),
                    captures.rows,
                    batch_no,
                ),
            )
            # This write must come last because it marks the batch as committed.
            self._held.replace(
                enriched_lines.filter(~is_complete).hint("rebalance"), batch_no=batch_no
            )
        self._held.discard_own_superseded(OPEN_VERSIONS)

    def result(self) -> DataFrame:
        """Return all packets, including each capture's last packet, which may be incomplete."""
        buffered_lines, metadata = self._held.read_with_notes()
        next_batch_no = metadata.get("batch_no", -1) + 1
        packets = self.packets.read(before_batch=next_batch_no).unionByName(
            self._fold(buffered_lines)
        )
        if not self._irregular.root.exists():
            return packets
        irregular = self._irregular.read(before_batch=next_batch_no).distinct()
        reassembled = self._fold(
            self._log.read(before_batch=next_batch_no).join(
                irregular, "capture_id", "left_semi"
            )
        )
        return packets.join(irregular, "capture_id", "left_anti").unionByName(
            reassembled
        )

    def _fold(self, lines: DataFrame) -> DataFrame:
        return assemble_packets(assign_packet_numbers(lines)).select(
            self.packets.schema.names
        )

    def _summarize_captures(self, lines: DataFrame, batch_no: int) -> DataFrame:
        is_new = col("came_in") == batch_no
        line_no = col("line_no")
        first_new = F.min(when(is_new, line_no))
        first_buffered = F.min(when(~is_new, line_no))
        return lines.groupBy("capture_id").agg(
            F.max("came_in").alias("last_heard"),
            F.max(when(is_packet_start("line"), line_no)).alias("last_opening"),
            coalesce(first_new < first_buffered, first_new != 1).alias("is_irregular"),
        )
