"""Streaming jobs for sensor heartbeats and CPU reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    struct,
    when,
)

from packetloom.functions.clock import interval_seconds
from packetloom.functions.columns import all_not_null
from packetloom.operators.packets import LATE_THRESHOLD_SECONDS
from packetloom.operators.telemetry import (
    HEARTBEAT_TIMEOUT_SECONDS,
    heartbeats_to_spans,
    cpu_reports_as_json,
    cpu_samples,
    merge_uptime_spans,
    parse_cpu_reports,
    parse_heartbeats,
    valid_heartbeats,
)
from packetloom.storage.tables import AppendTable, SnapshotTable
from packetloom.streaming.deliveries import DeduplicatingJob, filtered_writer
from packetloom.streaming.job import BatchwiseJob, BatchWriter, fan_out
from packetloom.streaming.settling import OPEN_VERSIONS, WatermarkAggregationJob


class CpuReportStream(DeduplicatingJob):
    """Parse CPU reports and write each to the ``samples`` table and as a JSON object under ``<folder>/json``.

    Reports that fail to parse are written to ``quarantine``.
    """

    identity = "report_id BIGINT"
    routed_by = ("parsed",)
    SCHEMA = """
        report_id BIGINT, sensor STRING, date STRING, time STRING, ampm STRING,
        metric_names ARRAY<STRING>, metric_values ARRAY<STRING>"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.samples = AppendTable(spark, f"{folder}/samples", self.SCHEMA)
        self.json = AppendTable(
            spark, f"{folder}/json", "value STRING", file_format="text"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "report_id BIGINT, sensor STRING, received_at TIMESTAMP_NTZ, report STRING",
        )

    def complete(self, reports: DataFrame) -> DataFrame:
        """Parse the reports, keeping the raw text only for those that will be quarantined."""
        return parse_cpu_reports(reports).withColumn(
            "report", when(~col("parsed"), col("report"))
        )

    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        is_parsed = col("parsed")
        row_count = sum(row.size for row in summary.collect())
        write_samples = filtered_writer(is_parsed, self.samples, summary)
        write_quarantine = filtered_writer(~is_parsed, self.quarantine, summary)
        return [
            fan_out(
                write_samples, self._write_json, write_quarantine, cached_rows=row_count
            )
        ]

    def result(self) -> DataFrame:
        return self.samples.read()

    def _write_json(self, reports: DataFrame, batch_no: int) -> None:
        self.json.append(cpu_reports_as_json(reports.filter("parsed")), batch_no)


class UptimeStream(WatermarkAggregationJob):
    """Aggregate heartbeats into uptime spans per sensor. Late heartbeats always count and may merge two spans.

    A span is appended to ``log`` once any heartbeat extending it would be more than ``late_after`` seconds late.
    Malformed messages are written to ``quarantine``.
    """

    identity = "beat STRING"
    identity_time = "ts"
    KEYS = ("sensor",)
    SCHEMA = (
        "sensor STRING, first_beat TIMESTAMP_NTZ, last_beat TIMESTAMP_NTZ, beats BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = HEARTBEAT_TIMEOUT_SECONDS,
        late_after: int = LATE_THRESHOLD_SECONDS,
    ):
        super().__init__(spark, folder, late_after)
        self._gap = gap
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "message_id BIGINT, topic STRING, received_at TIMESTAMP_NTZ, message STRING",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Parse heartbeats and key them by sensor and timestamp, so that resends with a new id are deduplicated too."""
        is_valid = all_not_null("sensor", "ts")
        dedup_key = when(is_valid, concat_ws(" ", "ts", "sensor")).otherwise(
            col("message_id").cast("string")
        )
        return parse_heartbeats(messages).select(
            dedup_key.alias("beat"),
            "sensor",
            "received_at",
            coalesce("ts", "received_at").alias("ts"),
            when(~is_valid, struct(*self.quarantine.schema.names)).alias("unreadable"),
        )

    def without_copies(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("beat", "sensor", "ts", "unreadable").agg(
            F.max("received_at").alias("received_at")
        )

    def outputs(self, last_arrival: int, summary: DataFrame) -> list[BatchWriter]:
        return [*super().outputs(last_arrival, summary), self._set_aside]

    def rows_of(self, messages: DataFrame) -> DataFrame:
        return heartbeats_to_spans(messages.filter(isnull("unreadable")))

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_uptime_spans(df, self._gap)

    def open_until(self) -> Column:
        return col("last_beat") + interval_seconds(self._gap)

    def _set_aside(self, messages: DataFrame, batch_no: int) -> None:
        self.quarantine.append(
            messages.filter(isnotnull("unreadable")).select("unreadable.*"), batch_no
        )


class SensorStatusStream(BatchwiseJob):
    """Maintain one status row per sensor. Only maxima are stored, so duplicates and arrival order have no effect."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        heartbeat_timeout: int = HEARTBEAT_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, folder)
        self._alive_for = heartbeat_timeout
        self._board = SnapshotTable(
            spark,
            f"{folder}/board",
            "sensor STRING, last_beat TIMESTAMP_NTZ, sample STRUCT<ts: TIMESTAMP_NTZ, report_id: BIGINT, busy: DOUBLE>",
        )

    def prepare(self, heartbeats: DataFrame, cpu_reports: DataFrame) -> DataFrame:
        heartbeat_times = valid_heartbeats(heartbeats).withColumnRenamed(
            "ts", "last_beat"
        )
        samples = cpu_samples(cpu_reports).select(
            "sensor", struct("ts", "report_id", "busy").alias("sample")
        )
        return _latest_status_per_sensor(
            heartbeat_times.unionByName(samples, allowMissingColumns=True)
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self._board.merge(batch, _latest_status_per_sensor)
        self._board.discard_own_superseded(OPEN_VERSIONS)

    def result(self) -> DataFrame:
        """Return the latest status of each sensor.

        A sensor is ``alive`` if its last heartbeat is within the timeout of the latest heartbeat from any sensor.
        """
        status_df = self._board.read()
        latest_heartbeat = status_df.select(F.max("last_beat")).scalar()
        is_alive = (
            col("last_beat") + interval_seconds(self._alive_for) >= latest_heartbeat
        ).eqNullSafe(True)
        last_sample = col("sample.ts").alias("last_sample")
        return status_df.select(
            "sensor", "last_beat", last_sample, "sample.busy", is_alive.alias("alive")
        )


def _latest_status_per_sensor(signs: DataFrame) -> DataFrame:
    return signs.groupBy("sensor").agg(
        F.max("last_beat").alias("last_beat"), F.max("sample").alias("sample")
    )
