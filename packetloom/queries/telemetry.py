"""Sensor health queries over ``heartbeats``, ``cpu_reports`` and ``packet_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetloom.jobs.publish import publish_heartbeats
from packetloom.operators import sensors, telemetry
from packetloom.queries.common_sql import BEATS, CPU, FEED
from packetloom.sources.broker import FolderBroker, decode_messages
from packetloom.sources.tables import read_table, stream_table
from packetloom.storage.scratch import scratch_folder
from packetloom.streaming.telemetry import (
    CpuReportStream,
    SensorStatusStream,
    UptimeStream,
)


def _read_cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.cpu_samples(read_table(spark, data_dir, "cpu_reports"))


def heartbeat_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensor and timestamp from each heartbeat message."""
    parsed_df = telemetry.parse_heartbeats(read_table(spark, data_dir, "heartbeats"))
    return parsed_df.select("message_id", "sensor", "ts").distinct()


HEARTBEAT_PARSE_SQL = f"WITH {BEATS} SELECT * FROM messages"


def heartbeat_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a heartbeat for each second in which a sensor sent a CPU report, and read the topics back."""
    broker = FolderBroker(spark, scratch_folder(spark, "heartbeat-topics"))
    publish_heartbeats(read_table(spark, data_dir, "cpu_reports"), broker)
    return decode_messages(broker.messages()).selectExpr(
        "topic", "received_at AS ts", "line AS message"
    )


HEARTBEAT_PUBLISH_SQL = """
SELECT DISTINCT sensor || '-heartbeat' AS topic, date_trunc('second', received_at) AS ts,
       strftime(ts, '%a %b ') || lpad(day(ts)::VARCHAR, 2, ' ') || strftime(ts, ' %H:%M:%S UTC %Y: beep') AS message
FROM cpu_reports"""


def heartbeat_uptime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the heartbeat stream into uptime spans per sensor."""
    return UptimeStream(spark, scratch_folder(spark, "uptime")).drain(
        stream_table(spark, data_dir, "heartbeats")
    )


HEARTBEAT_UPTIME_STREAM_SQL = f"""
WITH {BEATS},
numbered AS (
    SELECT *, count(*) FILTER (ts > previous + INTERVAL 12 SECOND) OVER (PARTITION BY sensor ORDER BY ts) AS span
    FROM beats)
SELECT sensor, min(ts) AS first_beat, max(ts) AS last_beat, count(*) AS beats FROM numbered GROUP BY sensor, span"""


def ended_uptime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed uptime spans for alerting: the next heartbeat is over a minute late by the collector's clock."""
    job = UptimeStream(spark, scratch_folder(spark, "ended-spans"))
    job.drain(stream_table(spark, data_dir, "heartbeats"))
    return job.settled()


ENDED_UPTIME_SPANS_SQL = f"""
SELECT * FROM ({HEARTBEAT_UPTIME_STREAM_SQL})
WHERE last_beat + INTERVAL 72 SECOND < (SELECT max(received_at) FROM heartbeats)"""


def cpu_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CPU report stream into records, taking field names from each report's header."""
    job = CpuReportStream(spark, scratch_folder(spark, "cpu-reports"))
    return job.drain(stream_table(spark, data_dir, "cpu_reports"))


CPU_REPORT_STREAM_SQL = f"WITH {CPU} SELECT * FROM reports"


def cpu_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sensor's CPU load per minute."""
    return telemetry.cpu_minute_summary(_read_cpu_samples(spark, data_dir))


CPU_MINUTE_SUMMARY_SQL = f"""
WITH {CPU}
SELECT sensor, date_trunc('minute', ts) AS minute, count(*) AS samples, avg(busy) AS avg_busy,
       max(busy) AS max_busy, count(*) FILTER (idle <= 3) AS saturated
FROM samples GROUP BY ALL"""


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's latest status from the heartbeat and CPU report streams."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("heartbeats", "cpu_reports")
    )
    return SensorStatusStream(spark, scratch_folder(spark, "sensor-status")).drain(
        *streams
    )


STREAM_SENSOR_STATUS_SQL = f"""
WITH {BEATS}, {CPU},
last_beats AS (SELECT sensor, max(ts) AS last_beat FROM beats GROUP BY sensor),
last_samples AS (
    SELECT sensor, max(ts) AS last_sample, last(busy ORDER BY ts, report_id) AS busy FROM samples GROUP BY sensor)
SELECT sensor, last_beat, last_sample, busy,
       coalesce(last_beat + INTERVAL 12 SECOND >= max(last_beat) OVER (), false) AS alive
FROM last_beats FULL JOIN last_samples USING (sensor)"""


def sensor_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's average and peak throughput in bytes per second."""
    return sensors.sensor_throughput(read_table(spark, data_dir, "packet_lines"))


SENSOR_THROUGHPUT_SQL = f"""
WITH {FEED},
busy AS (
    SELECT sensor, date_trunc('second', ts) AS second, coalesce(sum(length), 0)::BIGINT AS bytes
    FROM packets GROUP BY ALL),
spine AS (
    SELECT sensor, unnest(generate_series(min(second), max(second), INTERVAL 1 SECOND)) AS second
    FROM busy GROUP BY sensor)
SELECT sensor, count(*) AS seconds, count(*) - count(bytes) AS silent_seconds, avg(coalesce(bytes, 0)) AS avg_bytes,
       list_sort(list(coalesce(bytes, 0)))[(99 * count(*) + 99) // 100] AS p99_bytes, max(bytes) AS peak_bytes
FROM spine LEFT JOIN busy USING (sensor, second) GROUP BY sensor"""


def packet_delay_by_cpu_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packet delay by sensor and CPU load band to show whether CPU saturation delays packets."""
    return sensors.packet_delay_by_cpu_load(
        read_table(spark, data_dir, "packet_lines"), _read_cpu_samples(spark, data_dir)
    )


PACKET_DELAY_BY_CPU_LOAD_SQL = f"""
WITH {FEED}, {CPU},
loaded AS (
    SELECT p.sensor, epoch_us(p.received_at) - epoch_us(p.ts) AS delay,
           CASE WHEN s.busy = 100 THEN 90 ELSE floor(s.busy / 10)::INTEGER * 10 END AS load_band
    FROM packets AS p LEFT JOIN samples AS s ON s.sensor = p.sensor AND p.ts BETWEEN s.ts AND s.ts + INTERVAL 10 SECOND
    QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY s.ts DESC, s.report_id DESC) = 1)
SELECT sensor, load_band, count(*) AS packets, avg(delay) AS avg_delay_us, max(delay) AS max_delay_us
FROM loaded GROUP BY ALL"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heartbeat outages and count the packets the sensor captured during each."""
    heartbeats_df = telemetry.valid_heartbeats(
        read_table(spark, data_dir, "heartbeats")
    )
    return sensors.sensor_outages(
        telemetry.uptime_spans(heartbeats_df),
        read_table(spark, data_dir, "packet_lines"),
    )


SENSOR_OUTAGES_SQL = f"""
WITH {FEED}, {BEATS}
SELECT b.sensor, b.previous AS last_beat, b.ts AS next_beat, date_diff('second', b.previous, b.ts) AS gap_seconds,
       count(p.ts) AS packets, coalesce(sum(p.length), 0)::BIGINT AS bytes
FROM (SELECT * FROM beats WHERE ts > previous + INTERVAL 12 SECOND) AS b
LEFT JOIN packets AS p ON p.sensor = b.sensor AND p.ts > b.previous AND p.ts < b.ts
GROUP BY ALL"""
