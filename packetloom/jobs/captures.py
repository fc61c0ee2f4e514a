"""Ingestion and export jobs for verbose and binary captures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from packetloom.operators.connections import (
    packets_to_flows,
    reassemble_pages,
    summarize_streams,
)
from packetloom.operators.frames import decode_packets
from packetloom.operators.rendering import render_packets
from packetloom.operators.verbose import (
    assemble_packets,
    assign_packet_numbers,
    parse_headers,
    stray_lines,
)
from packetloom.plans.parallel import run_concurrently
from packetloom.plans.skew import lookup_join
from packetloom.storage.exports import export_csv, export_parquet, replace_output
from packetloom.storage.scratch import scratch_scope, store
from packetloom.storage.tables import AppendTable

# Fallback partition date for captures missing from the capture catalog.
DEFAULT_CAPTURE_DATE = date(1970, 1, 1)


@scratch_scope()
def ingest_verbose_captures(
    lines: DataFrame, captures: DataFrame, table_folder: str
) -> DataFrame:
    """Append packets and payloads from complete verbose captures to ``<table_folder>/packets`` and return that table.

    Lines not assigned to a packet are written to ``<table_folder>/stray_lines``. Existing rows are skipped. Both
    tables are partitioned by ``capture_date``, and only the dates and id range of the incoming captures are scanned.
    """
    assigned = store(assign_packet_numbers(lines)).rows
    incoming = (
        assigned.select("capture_id").distinct().join(captures, "capture_id", "left")
    )
    incoming = store(
        incoming.select(
            "capture_id",
            coalesce("capture_date", lit(DEFAULT_CAPTURE_DATE)).alias("capture_date"),
        )
    )
    dates, min_id, max_id = incoming.rows.agg(
        collect_set("capture_date"), F.min("capture_id"), F.max("capture_id")
    ).first()

    def append_new_rows(df: DataFrame, table_name: str, key_col: str) -> DataFrame:
        with_dates = lookup_join(df, incoming, ["capture_id"])
        table = AppendTable(
            df.sparkSession,
            f"{table_folder}/{table_name}",
            with_dates.schema,
            "capture_date",
        )
        existing = table.read([*dates, DEFAULT_CAPTURE_DATE]).filter(
            col("capture_id").between(min_id, max_id)
        )
        table.append(
            with_dates.join(existing, ["capture_id", key_col], "left_anti"),
            partition_count=len(dates),
        )
        return table.read().drop("capture_date")

    _, packets = run_concurrently(
        lines.sparkSession,
        lambda: append_new_rows(stray_lines(assigned), "stray_lines", "line_no"),
        lambda: append_new_rows(
            parse_headers(assemble_packets(assigned), captures), "packets", "packet_no"
        ),
    )
    return packets


def export_flow_report(frames: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite ``<output_folder>/flows`` with a CSV report of the flows in binary captures."""
    return export_csv(packets_to_flows(decode_packets(frames)), output_folder, "flows")


@scratch_scope()
def export_tcp_streams(frames: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite ``<output_folder>/streams`` with the reassembled pages of all TCP streams, and return a summary."""
    return summarize_streams(
        export_parquet(
            reassemble_pages(decode_packets(frames)), output_folder, "streams"
        )
    )


def export_capture_text(
    frames: DataFrame, output_folder: str, verbose: bool = False
) -> str:
    """Overwrite ``<output_folder>/dumps`` with time-ordered text dumps partitioned by sensor, and return that path."""
    rendered = render_packets(decode_packets(frames)).orderBy(
        "sensor", "ts", "file_id", "record_no"
    )
    text_df = rendered.select("sensor", "verbose_text" if verbose else "line")
    return replace_output(
        frames.sparkSession,
        output_folder,
        "dumps",
        text_df.write.partitionBy("sensor").text,
    )
