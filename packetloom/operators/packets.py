"""Parse archived records and the live feed into typed packets, and filter them for analysis."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    dense_rank,
    isnotnull,
    row_number,
    spark_partition_id,
)

from packetloom.functions.clock import (
    interval_seconds,
    nearest_timestamp,
    timestamp_on_date,
)
from packetloom.functions.columns import ColumnOrName, all_not_null
from packetloom.functions.packet_fields import flag_group, parse_length, split_endpoint
from packetloom.operators.extraction import extract_fields
from packetloom.plans.projection import select_with_barrier

LATE_THRESHOLD_SECONDS = 60


def _with_typed_columns(records: DataFrame, ts: Column) -> DataFrame:
    (src_ip, src_port), (dst_ip, dst_port) = split_endpoint("source"), split_endpoint(
        "destination"
    )
    return records.withColumns(
        {
            "ts": ts,
            "length": parse_length("length"),
            "src_ip": src_ip,
            "src_port": src_port,
            "dst_ip": dst_ip,
            "dst_port": dst_port,
            "flag_group": flag_group("flags"),
        }
    )


def parse_packet_fields(
    records: DataFrame, date: ColumnOrName = "capture_date", time: str = "time_of_day"
) -> DataFrame:
    """Parse ``length`` as a number and add ``ts``, ``flag_group``, and the address and port of both endpoints."""
    return _with_typed_columns(records, timestamp_on_date(date, time))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse the standard fields of each feed line into typed columns. ``ts`` is null for non-packet lines."""
    return _with_typed_columns(
        extract_fields(lines), nearest_timestamp("received_at", "time")
    )


def filter_and_select(
    packets: DataFrame, condition: Column, *columns: ColumnOrName
) -> DataFrame:
    """Filter and project newly parsed packets, using an optimizer barrier so each field is parsed only once."""
    return (
        select_with_barrier(packets, *columns, condition.alias("_wanted"))
        .filter("_wanted")
        .drop("_wanted")
    )


def parse_feed_packets(
    lines: DataFrame, *columns: ColumnOrName, where: Column | None = None
) -> DataFrame:
    """Return ``line_id``, ``ts`` and ``columns`` for feed lines that are packets, including duplicate deliveries."""
    condition = isnotnull("ts") if where is None else isnotnull("ts") & where
    return filter_and_select(parse_feed(lines), condition, "line_id", "ts", *columns)


def deduplicated_feed_packets(
    lines: DataFrame, *columns: ColumnOrName, where: Column | None = None
) -> DataFrame:
    """Deduplicate :func:`parse_feed_packets` to one row per ``line_id``, shuffling only the selected columns."""
    return parse_feed_packets(lines, *columns, where=where).distinct()


def has_ports() -> Column:
    return all_not_null("src_port", "dst_port")


def is_on_time(max_delay_seconds: int = LATE_THRESHOLD_SECONDS) -> Column:
    """Check whether a packet reached the collector at most ``max_delay_seconds`` after it was captured."""
    return col("received_at") <= col("ts") + interval_seconds(max_delay_seconds)


def matches_host(host: str) -> Column:
    return col("src_ip").eqNullSafe(host) | col("dst_ip").eqNullSafe(host)


def matches_port(port: int) -> Column:
    return col("src_port").eqNullSafe(port) | col("dst_port").eqNullSafe(port)


def filter_packets(
    records: DataFrame,
    host: str | None = None,
    port: int | None = None,
    exclude: bool = False,
) -> DataFrame:
    """Keep records where ``host`` and ``port`` each match either endpoint. ``exclude`` inverts the filter.

    Only ``source`` and ``destination`` are required. Cheap string checks skip endpoint parsing for most rows.
    """
    endpoints = [
        (col(name), *split_endpoint(name)) for name in ("source", "destination")
    ]
    predicates = []
    if host is not None:
        predicates.append(
            [
                text.startswith(host) & (address == host)
                for text, address, _ in endpoints
            ]
        )
    if port is not None:
        predicates.append(
            [
                text.endswith(str(port)) & (parsed_port == port)
                for text, _, parsed_port in endpoints
            ]
        )
    if not predicates:
        raise ValueError("give a host, a port or both")
    matches = reduce(
        operator.and_, (src_match | dst_match for src_match, dst_match in predicates)
    )
    return records.filter(~matches.eqNullSafe(True) if exclude else matches)


def filter_by_host_or_port(
    packets: DataFrame, host: str, port: int, *columns: str
) -> DataFrame:
    """Select ``columns`` from packets matching ``host`` or ``port`` on either endpoint, with a flag for each match."""
    src_prefilter, dst_prefilter = (
        col(name).startswith(host) | col(name).endswith(str(port))
        for name in ("source", "destination")
    )
    match_flags = matches_host(host).alias("on_host"), matches_port(port).alias(
        "on_port"
    )
    return select_with_barrier(
        packets.filter(src_prefilter | dst_prefilter), *columns, *match_flags
    ).filter("on_host OR on_port")


def first_packets(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` packets captured by each sensor, with their ``position``.

    Spark pushes rank limits of up to 1,000 below the shuffle, so only each task's earliest packets are shuffled.
    Deduplication runs on those candidates rather than on the whole feed.
    """
    sort_keys = ["ts", "line_id"]
    rank_in_task = dense_rank().over(
        Window.partitionBy("sensor", "task").orderBy(sort_keys)
    )
    position = row_number().over(Window.partitionBy("sensor").orderBy(sort_keys))
    return (
        parse_feed_packets(lines, "sensor", "source", "destination")
        .withColumn("task", spark_partition_id())
        .withColumn("rank_in_task", rank_in_task)
        .filter(col("rank_in_task") <= limit)
        .drop("task", "rank_in_task")
        .distinct()
        .select(
            "sensor",
            position.alias("position"),
            "line_id",
            "ts",
            "source",
            "destination",
        )
        .filter(col("position") <= limit)
    )


def extraction_error_summary(lines: DataFrame) -> DataFrame:
    """Count lines per sensor and combination of failed standard rules."""
    line_count = col("line_count")
    share = line_count / F.sum(line_count).over(Window.partitionBy("sensor"))
    return (
        extract_fields(lines)
        .select("line_id", "sensor", array_join("errors", ",").alias("failed_rules"))
        .distinct()
        .groupBy("sensor", "failed_rules")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("example_line_id"))
        .select(
            "sensor",
            "failed_rules",
            line_count,
            share.alias("share"),
            "example_line_id",
        )
    )
