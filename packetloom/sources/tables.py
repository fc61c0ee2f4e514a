"""Schemas and readers for the standard tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetloom.sources.files import file_stream_reader

SCHEMAS = {
    "packet_lines": "line_id BIGINT, sensor STRING, received_at TIMESTAMP_NTZ, line STRING",
    "packet_records": """
        packet_id BIGINT, sensor STRING, capture_date DATE, time_of_day STRING, source STRING,
        destination STRING, flags STRING, length STRING, loaded_at TIMESTAMP_NTZ""",
    "json_lines": "file_id BIGINT, line_no BIGINT, capture_date DATE, line STRING",
    "captures": "capture_id BIGINT, sensor STRING, capture_date DATE, exploit STRING",
    "verbose_lines": "capture_id BIGINT, line_no BIGINT, line STRING",
    "pcap_files": "file_id BIGINT, sensor STRING, file_name STRING, content BINARY",
    "flow_records": """
        row_id BIGINT, flow_id STRING, source_ip STRING, source_port INT, destination_ip STRING,
        destination_port INT, protocol INT, flow_timestamp STRING, flow_duration BIGINT, fwd_packets BIGINT,
        bwd_packets BIGINT, fwd_bytes BIGINT, bwd_bytes BIGINT, flow_bytes_per_s STRING, flow_iat_max DOUBLE,
        syn_count INT, rst_count INT, init_window INT, label STRING""",
    "flow_csv_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "cpu_reports": "report_id BIGINT, sensor STRING, received_at TIMESTAMP_NTZ, report STRING",
    "heartbeats": "message_id BIGINT, topic STRING, received_at TIMESTAMP_NTZ, message STRING",
    "extraction_rules": "rule_id BIGINT, rule_set STRING, rule_no INT, field_name STRING, regex STRING",
    "dashboard_selections": "selection_id BIGINT, side STRING, endpoint STRING",
    "log_entries": "entry_id BIGINT, host STRING, received_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, message STRING",
    "tickets": "ticket_id BIGINT, host STRING, received_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, subject STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    reader = file_stream_reader(spark, files_per_batch)
    # The file source requires a literal path to be a directory; a glob pattern can also match a single file.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.{{parquet}}")
