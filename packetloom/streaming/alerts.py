"""Streaming jobs that monitor connection attempts in the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from packetloom.functions.clock import interval_seconds
from packetloom.functions.packet_fields import conversation_endpoints
from packetloom.operators.exchanges import (
    HANDSHAKE_TIMEOUT,
    SYN,
    match_syn_replies,
    filter_handshake_lines,
    is_handshake,
)
from packetloom.operators.packets import (
    LATE_THRESHOLD_SECONDS,
    parse_feed_packets,
    has_ports,
    is_on_time,
)
from packetloom.streaming.settling import WatermarkAggregationJob


class FloodAlertStream(WatermarkAggregationJob):
    """Alert when an endpoint receives at least ``min_attempts`` SYNs within a sliding window.

    ``window`` and ``slide`` are in seconds. Each alert is one row per endpoint and window. It is emitted as soon as
    the threshold is reached, and its counts are updated as more attempts arrive. The job also stores each window's
    attempt counts per ``src_ip``.
    """

    KEYS = ("destination", "window_start")
    SCHEMA = "destination STRING, window_start TIMESTAMP_NTZ, src_ip STRING, attempts BIGINT, senders BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_attempts: int = 20,
        window: int = 10,
        slide: int = 5,
        late_after: int = LATE_THRESHOLD_SECONDS,
    ):
        super().__init__(spark, folder, late_after)
        self._least_attempts = min_attempts
        self._window, self._slide = window, slide

    def prepare(self, lines: DataFrame) -> DataFrame:
        is_attempt = (col("flags") == SYN) & has_ports() & is_on_time(self.late_after)
        return parse_feed_packets(
            filter_handshake_lines(lines),
            "received_at",
            "destination",
            "src_ip",
            where=is_attempt,
        )

    def rows_of(self, attempts: DataFrame) -> DataFrame:
        window_start = F.window(
            "ts", f"{self._window} seconds", f"{self._slide} seconds"
        )["start"]
        windowed = attempts.withColumn("window_start", window_start)
        return windowed.selectExpr(
            *self.KEYS, "src_ip", "1L AS attempts", "CAST(NULL AS BIGINT) AS senders"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        total_attempts = F.sum("attempts").alias("attempts")
        senders = (
            df.filter(isnull("senders"))
            .groupBy(*self.KEYS, "src_ip")
            .agg(total_attempts)
        )
        windows = senders.groupBy(*self.KEYS).agg(
            total_attempts, count("*").alias("senders")
        )
        return senders.unionByName(
            windows.filter(col("attempts") >= self._least_attempts),
            allowMissingColumns=True,
        )

    def open_until(self) -> Column:
        return col("window_start") + interval_seconds(self._window)

    def report(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull("senders")).drop("src_ip")


class UnansweredSynStream(WatermarkAggregationJob):
    """Detect connection attempts with no reply within ``timeout`` seconds, measured in capture time.

    A reply may arrive before or after its attempt, so the job keeps both replies and unanswered attempts in state.
    """

    KEYS = ("sensor", "endpoint_a", "endpoint_b")
    SCHEMA = """
        line_id BIGINT, sensor STRING, ts TIMESTAMP_NTZ, source STRING, destination STRING, flags STRING,
        endpoint_a STRING, endpoint_b STRING"""
    _ATTEMPT = ("line_id", "sensor", "ts", "source", "destination")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: int = HANDSHAKE_TIMEOUT,
        late_after: int = LATE_THRESHOLD_SECONDS,
    ):
        super().__init__(spark, folder, late_after)
        self._timeout = timeout

    def prepare(self, lines: DataFrame) -> DataFrame:
        fields = ("sensor", "source", "destination", "flags", "received_at")
        return parse_feed_packets(
            filter_handshake_lines(lines),
            *fields,
            where=is_handshake() & is_on_time(self.late_after),
        )

    def rows_of(self, handshakes: DataFrame) -> DataFrame:
        return handshakes.select(*self._ATTEMPT, "flags", *conversation_endpoints())

    def combine(self, df: DataFrame) -> DataFrame:
        unanswered = (
            match_syn_replies(df, self._timeout)
            .filter(isnull("reply"))
            .withColumn("flags", lit(SYN))
        )
        return self.rows_of(unanswered).unionByName(df.filter(col("flags") != SYN))

    def open_until(self) -> Column:
        return col("ts") + interval_seconds(self._timeout)

    def report(self, df: DataFrame) -> DataFrame:
        return df.filter(col("flags") == SYN).select(*self._ATTEMPT)
