"""Parse packets from verbose captures (``tcpdump -v``), given as ``capture_id, line_no, line`` rows.

A packet consists of a timestamped start line, header continuations indented by four spaces, and payload lines
that are tab-indented or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from packetloom.functions.clock import timestamp_on_date
from packetloom.functions.columns import ColumnOrName, as_column
from packetloom.operators.extraction import extract_fields
from packetloom.operators.rules import PACKET_RULES, Rule
from packetloom.plans.ordering import (
    position_block,
    sum_before,
    with_running_aggregates,
)
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import store

# Numeric fields of a verbose header. The first length is the IP datagram length; the last is the payload length.
HEADER_NUMBER_RULES = (
    Rule("protocol", r"proto[^\(]+\((\d{1,3})\)"),
    Rule("ip_length", r", length (\d{1,9})\)"),
    Rule("length", r", length (\d{1,9})(?::|\z)"),
)
HEADER_RULES = (
    *(rule for rule in PACKET_RULES if rule.name in ("source", "destination", "flags")),
    *HEADER_NUMBER_RULES,
)

_PACKET_START_REGEX = r"^\d{2}:\d{2}:\d{2}\.\d{1,6} "
_CONTINUATION_INDENT = "    "
PAYLOAD_INDENT = "\t"


def is_packet_start(line: ColumnOrName) -> Column:
    return as_column(line).rlike(_PACKET_START_REGEX)


def assign_packet_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based ``packet_no`` within its capture. Lines before the first packet get 0."""
    line = coalesce("line", lit(""))
    flagged_lines = lines.select(
        "capture_id",
        "line_no",
        line.alias("line"),
        is_packet_start(line).cast("long").alias("opens"),
    )
    lines_with_counts = with_running_aggregates(
        flagged_lines,
        ["capture_id"],
        ["line_no"],
        position_block("line_no"),
        opened=sum_before("opens"),
    )
    return lines_with_counts.select(
        "capture_id",
        "line_no",
        "line",
        (col("opened") + col("opens")).alias("packet_no"),
    )


def stray_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return the lines before each capture's first packet: banners and the tail of a packet that started earlier."""
    return numbered_lines.filter(col("packet_no") == 0).drop("packet_no")


def _concat_in_order(text: Column, separator: str) -> Column:
    parts = collect_list(when(text.isNotNull(), struct("line_no", text.alias("text"))))
    return array_join(sort_array(parts)["text"], separator)


def assemble_packets(numbered_lines: DataFrame) -> DataFrame:
    """Return one row per packet with its single-line ``header``, optional ``payload`` and line range.

    Lines are collected only per packet, and only for the text columns that the caller selects.
    """
    line = col("line")
    is_payload = line.startswith(PAYLOAD_INDENT)
    continuation_text = substr(line, lit(len(_CONTINUATION_INDENT)))
    header_text = when(line.startswith(_CONTINUATION_INDENT), continuation_text).when(
        is_packet_start(line), line
    )
    payload_text = when(is_payload | (line == ""), substr(line, lit(2)))
    return (
        numbered_lines.filter(col("packet_no") > 0)
        .groupBy("capture_id", "packet_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            count("*").alias("line_count"),
            count_if(is_payload).alias("payload_lines"),
            _concat_in_order(header_text, "").alias("header"),
            when(count_if(is_payload) > 0, _concat_in_order(payload_text, "\n")).alias(
                "payload"
            ),
        )
    )


def parse_headers(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Parse typed fields from the header only, so payload text cannot affect them. Dates come from ``captures``."""
    capture_dates = store(captures.select("capture_id", "capture_date"))
    header_fields = extract_fields(
        packets.withColumnRenamed("header", "line"), HEADER_RULES
    )
    return lookup_join(header_fields, capture_dates, ["capture_id"], "left").select(
        "capture_id",
        "packet_no",
        timestamp_on_date("capture_date", substring_index("line", " ", 1)).alias("ts"),
        "source",
        "destination",
        "flags",
        col("protocol").cast("int"),
        col("ip_length").cast("long"),
        col("length").cast("long"),
        "payload",
    )
