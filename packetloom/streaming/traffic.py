"""Streaming jobs that update the dashboard from the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number
from pyspark.sql.streaming import StreamingQuery

from packetloom.functions.clock import floor_time, interval_seconds
from packetloom.functions.columns import all_not_null, zero_if_null
from packetloom.functions.packet_fields import conversation_endpoints
from packetloom.operators.dashboard import SIDES
from packetloom.operators.packets import (
    LATE_THRESHOLD_SECONDS,
    parse_feed_packets,
    is_on_time,
)
from packetloom.plans.sessions import merge_spans
from packetloom.storage.tables import AppendTable, SnapshotTable
from packetloom.streaming.deliveries import DeduplicatingJob, filtered_writer
from packetloom.streaming.job import LARGE_STATE_SETTINGS, BatchwiseJob, BatchWriter
from packetloom.streaming.settling import OPEN_VERSIONS, WatermarkAggregationJob


class BytesBySecondStream(WatermarkAggregationJob):
    """Count packets and bytes per second and flag group.

    Packets that arrive more than ``late_after`` seconds late are written to the ``late`` table instead.
    """

    KEYS = ("second", "flag_group")
    SCHEMA = "second TIMESTAMP_NTZ, flag_group STRING, packets BIGINT, bytes BIGINT"

    def __init__(
        self, spark: SparkSession, folder: str, late_after: int = LATE_THRESHOLD_SECONDS
    ):
        super().__init__(spark, folder, late_after)
        self.late = AppendTable(
            spark,
            f"{folder}/late",
            "line_id BIGINT, sensor STRING, received_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ,"
            " flag_group STRING, length BIGINT",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_feed_packets(
            lines, "sensor", "received_at", "flag_group", "length"
        )

    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        return [
            *super().outputs(last_arrival, summary),
            filtered_writer(~is_on_time(self.late_after), self.late),
        ]

    def rows_of(self, packets: DataFrame) -> DataFrame:
        on_time_packets = packets.filter(is_on_time(self.late_after)).withColumn(
            "second", floor_time("ts")
        )
        return on_time_packets.selectExpr(
            *self.KEYS, "1L AS packets", "length AS bytes"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.KEYS).agg(
            *(F.sum(name).alias(name) for name in ("packets", "bytes"))
        )

    def open_until(self) -> Column:
        return col("second") + interval_seconds(1)


class _EndpointIncrements(DeduplicatingJob):
    """Append each micro-batch's deduplicated packet counts per side and endpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.increments = AppendTable(
            spark,
            f"{folder}/increments",
            "side STRING, endpoint STRING, packets BIGINT",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_feed_packets(lines, "received_at", *SIDES)

    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        return [self._count]

    def result(self) -> DataFrame:
        return self.increments.read()

    def _count(self, packets: DataFrame, batch_no: int) -> None:
        endpoints = packets.unpivot([], list(SIDES), "side", "endpoint").filter(
            isnotnull("endpoint")
        )
        self.increments.append(
            endpoints.groupBy("side", "endpoint").agg(count("*").alias("packets")),
            batch_no,
        )


class _EndpointRanking(BatchwiseJob):
    """Incrementally maintain the top N endpoints per side.

    Running totals are kept in Spark's state store, and update mode emits only those changed by a batch.
    Totals never decrease, so the new top N is a subset of the previous top N plus the updated totals.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, top: int):
        super().__init__(spark, folder)
        self._top = top
        self._leaders = SnapshotTable(
            spark,
            f"{folder}/leaders",
            "side STRING, rank INT, endpoint STRING, packets BIGINT",
        )

    def prepare(self, increments: DataFrame) -> DataFrame:
        return increments.groupBy("side", "endpoint").agg(
            F.sum("packets").alias("packets")
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        candidates = self._ranked(batch).unionByName(self._leaders.read())
        totals = candidates.groupBy("side", "endpoint").agg(
            F.max("packets").alias("packets")
        )
        self._leaders.replace(self._ranked(totals))
        self._leaders.discard_own_superseded(OPEN_VERSIONS)

    def result(self) -> DataFrame:
        return self._leaders.read()

    def _ranked(self, totals: DataFrame) -> DataFrame:
        """Return the top N endpoints per side. Spark applies the limit within each task before the shuffle."""
        rank = row_number().over(
            Window.partitionBy("side").orderBy(desc("packets"), "endpoint")
        )
        return totals.withColumn("rank", rank).filter(col("rank") <= self._top)


class TopEndpointsStream:
    """Track the ``top`` sources and destinations by exact cumulative packet count, using two chained queries.

    The cost per batch scales with the batch size, not with the number of endpoints seen so far.
    """

    def __init__(self, spark: SparkSession, folder: str, top: int = 100):
        self._counting = _EndpointIncrements(spark, f"{folder}/counting")
        self._ranking = _EndpointRanking(spark, f"{folder}/ranking", top)

    def start(self, lines: DataFrame) -> tuple[StreamingQuery, StreamingQuery]:
        return self._counting.start(lines), self._ranking.start(
            self._counting.increments.read_stream()
        )

    def drain(self, lines: DataFrame) -> DataFrame:
        self._counting.drain(lines)
        return self._ranking.drain(self._counting.increments.read_stream())

    def result(self) -> DataFrame:
        return self._ranking.result()


class ConversationStream(WatermarkAggregationJob):
    """Sessionize packets into bidirectional conversations that end after ``gap_seconds`` of inactivity.

    The result includes conversations that are still open.
    """

    KEYS = ("sensor", "endpoint_a", "endpoint_b")
    SCHEMA = """
        sensor STRING, endpoint_a STRING, endpoint_b STRING, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ,
        packets BIGINT, bytes BIGINT, closed BOOLEAN"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 30,
        late_after: int = LATE_THRESHOLD_SECONDS,
    ):
        super().__init__(spark, folder, late_after)
        self._silence = gap_seconds

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_feed_packets(
            lines,
            "sensor",
            "received_at",
            *conversation_endpoints(),
            zero_if_null("length").alias("bytes"),
            col("flags").rlike("[FR]").eqNullSafe(True).alias("closed"),
            where=all_not_null("src_ip", "dst_ip") & is_on_time(self.late_after),
        )

    def rows_of(self, packets: DataFrame) -> DataFrame:
        return packets.selectExpr(
            *self.KEYS,
            "ts AS first_ts",
            "ts AS last_ts",
            "1L AS packets",
            "bytes",
            "closed",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_spans(
            df,
            self.KEYS,
            self._silence,
            {"packets": F.sum, "bytes": F.sum, "closed": F.max},
        )

    def open_until(self) -> Column:
        return col("last_ts") + interval_seconds(self._silence)
