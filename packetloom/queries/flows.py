"""Throughput reports over the ``flow_records`` table and the raw CSV in ``flow_csv_lines``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from packetloom.jobs.reports import load_flow_reports, log_rejects
from packetloom.operators import flows
from packetloom.queries.common_sql import CSV_FLOWS, build_flow_ctes
from packetloom.sources.tables import read_table
from packetloom.storage.scratch import scratch_folder

MORNING_PEAK = datetime(2017, 3, 7, 9, 0), datetime(2017, 3, 7, 9, 30)

_STARTS_IN_MORNING_PEAK = (
    "start_ts >= TIMESTAMP '{}' AND start_ts < TIMESTAMP '{}'".format(*MORNING_PEAK)
)
_FLOWS = build_flow_ctes("flow_records")


def _read_validated_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.validate_flows(read_table(spark, data_dir, "flow_records"))


def _read_usable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.usable_flows(_read_validated_flows(spark, data_dir))


def flow_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV flow reports with differing headers into one table."""
    return load_flow_reports(
        read_table(spark, data_dir, "flow_csv_lines"),
        scratch_folder(spark, "flow-load"),
    )


FLOW_CSV_LOAD_SQL = f"WITH {CSV_FLOWS} SELECT * FROM csv_flows"


def flow_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable flow with its start time, end time and total bytes."""
    return _read_usable_flows(spark, data_dir).select(
        "row_id", "flow_id", "start_ts", "end_ts", "delta", "total_bytes"
    )


FLOW_INTERVALS_SQL = f"WITH {_FLOWS} SELECT row_id, flow_id, start_ts, end_ts, delta, total_bytes FROM usable"


def flow_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each invalid flow with its rejection reason."""
    return log_rejects(
        _read_validated_flows(spark, data_dir),
        scratch_folder(spark, "flow-rejects"),
        "row_id",
    )


FLOW_REJECTS_SQL = f"""
WITH {_FLOWS}
SELECT row_id,
       CASE WHEN start_ts IS NULL THEN 'bad_timestamp' WHEN no_rate THEN NULL
            WHEN coalesce(flow_duration, -1) NOT BETWEEN 0 AND 86400000 THEN 'bad_duration'
            WHEN rate IS NULL THEN 'bad_rate' END AS reason,
       flow_id, flow_timestamp, flow_duration, flow_bytes_per_s
FROM flows WHERE reason IS NOT NULL"""


def flow_second_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes allocated to each second of each flow that starts in the morning peak."""
    peak_flows = flows.flows_in_range(
        _read_usable_flows(spark, data_dir), *MORNING_PEAK
    )
    return flows.explode_flows_by_second(peak_flows).select(
        "row_id", "second", "flow_id", "bytes"
    )


FLOW_SECOND_SHARES_SQL = f"""
WITH {_FLOWS}
SELECT row_id, second, flow_id, bytes FROM shares WHERE {_STARTS_IN_MORNING_PEAK}"""


def flow_bytes_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled throughput time series for flows that start in the morning peak."""
    return flows.bytes_per_second(_read_validated_flows(spark, data_dir), *MORNING_PEAK)


MORNING_PEAK_SERIES = f"""
bounds AS (
    SELECT min(start_ts) AS earliest, max(start_ts + to_milliseconds(flow_duration)) AS latest
    FROM flows WHERE {_STARTS_IN_MORNING_PEAK} AND NOT no_rate AND flow_duration <= 86400000),
spine AS (SELECT unnest(generate_series(earliest, latest, INTERVAL 1 SECOND)) AS second FROM bounds)
SELECT second, coalesce(sum(bytes), 0) AS flow_bytes
FROM spine LEFT JOIN (SELECT * FROM shares WHERE {_STARTS_IN_MORNING_PEAK}) USING (second) GROUP BY second"""

FLOW_BYTES_PER_SECOND_SQL = f"WITH {_FLOWS}, {MORNING_PEAK_SERIES}"


def flow_load_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and active flow counts for every second of the flow report."""
    return flows.load_per_second(_read_usable_flows(spark, data_dir))


FLOW_LOAD_PER_SECOND_SQL = f"""
WITH {_FLOWS},
spine AS (SELECT unnest(generate_series(min(start_ts), max(end_ts), INTERVAL 1 SECOND)) AS second FROM usable)
SELECT second, count(row_id) AS active_flows, count(*) FILTER (start_ts = second) AS started_flows,
       coalesce(sum(bytes), 0) AS flow_bytes
FROM spine LEFT JOIN shares USING (second) GROUP BY second"""


def flow_throughput_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate benign and attack traffic by minute and label."""
    return flows.throughput_by_label(_read_usable_flows(spark, data_dir))


FLOW_THROUGHPUT_BY_LABEL_SQL = f"""
WITH {_FLOWS}
SELECT date_trunc('minute', second) AS minute, coalesce(nullif(lower(trim(label, ' ')), ''), 'unlabelled') AS label,
       count(DISTINCT row_id) AS flows, sum(bytes) AS bytes
FROM shares GROUP BY 1, 2"""


def flow_peak_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak throughput and peak concurrent flows per destination."""
    return flows.peak_per_destination(_read_usable_flows(spark, data_dir))


FLOW_PEAK_PER_DESTINATION_SQL = f"""
WITH {_FLOWS},
seconds AS (
    SELECT destination_ip, second, count(*) AS active, count(*) FILTER (start_ts = second) AS started,
           sum(bytes) AS bytes
    FROM shares WHERE destination_ip IS NOT NULL GROUP BY ALL)
SELECT destination_ip, sum(started)::BIGINT AS flows, max(active) AS peak_flows,
       first(second ORDER BY active DESC, second) AS peak_second, max(bytes) AS peak_bytes, count(*) AS busy_seconds
FROM seconds GROUP BY destination_ip"""


def flow_start_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct start time with the gap to the next, to show a report's resolution and missing data."""
    return flows.start_time_gaps(read_table(spark, data_dir, "flow_records"))


FLOW_START_GAPS_SQL = f"""
WITH {_FLOWS}
SELECT start_ts, date_diff('second', start_ts, lead(start_ts) OVER (ORDER BY start_ts)) AS gap_seconds
FROM (SELECT DISTINCT start_ts FROM flows WHERE start_ts IS NOT NULL)"""
