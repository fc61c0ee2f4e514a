"""Dashboard views and filters over the packet archive (``packet_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetloom.operators import dashboard
from packetloom.operators.packets import (
    filter_packets,
    filter_by_host_or_port,
    parse_packet_fields,
)
from packetloom.queries.common_sql import ARCHIVE
from packetloom.sources.tables import read_table

WEB_SERVER, WEB_PORT = "192.0.2.10", 80
OPERATOR_HOST, SSH_PORT = "10.200.0.22", 22


def _read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_packet_fields(read_table(spark, data_dir, "packet_records"))


def packets_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived record with typed timestamp, length, address, port and flag group columns."""
    return _read_packets(spark, data_dir).select(
        "packet_id",
        "ts",
        "length",
        "src_ip",
        "src_port",
        "dst_ip",
        "dst_port",
        "flag_group",
    )


PACKETS_TYPED_SQL = f"""
WITH {ARCHIVE}
SELECT packet_id, ts, length, src_ip, src_port, dst_ip, dst_port, flag_group FROM typed"""


def _ranking(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    counts = dashboard.packets_by_endpoint(
        read_table(spark, data_dir, "packet_records"), side
    )
    return dashboard.rank_endpoints(counts, side)


def packets_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all source endpoints by packet count."""
    return _ranking(spark, data_dir, "source")


PACKETS_BY_SOURCE_SQL = """
SELECT source, count(source) AS packets, row_number() OVER (ORDER BY packets DESC, source) AS rank
FROM packet_records GROUP BY source"""


def packets_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all destination endpoints by packet count."""
    return _ranking(spark, data_dir, "destination")


PACKETS_BY_DESTINATION_SQL = """
SELECT destination, count(destination) AS packets, row_number() OVER (ORDER BY packets DESC, destination) AS rank
FROM packet_records GROUP BY destination"""


def sources_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets per source-destination pair and rank the sources within each destination."""
    pairs = dashboard.packets_by_pair(read_table(spark, data_dir, "packet_records"))
    return dashboard.rank_sources_per_destination(pairs)


SOURCES_PER_DESTINATION_SQL = """
SELECT destination, source, count(*) AS packets,
       row_number() OVER (PARTITION BY destination ORDER BY packets DESC, source NULLS LAST) AS rank
FROM packet_records WHERE destination IS NOT NULL GROUP BY destination, source"""


def bytes_by_second_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payload bytes per second and TCP flag group for the main chart."""
    return dashboard.bytes_by_second_and_flag(_read_packets(spark, data_dir))


BYTES_BY_SECOND_AND_FLAG_SQL = f"""
WITH {ARCHIVE}
SELECT date_trunc('second', ts) AS second, flag_group, sum(length)::BIGINT AS bytes FROM typed GROUP BY ALL"""


def selection_bytes_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payload bytes per second and TCP flag group for each dashboard selection."""
    selections = read_table(spark, data_dir, "dashboard_selections")
    return dashboard.selection_bytes_by_second(
        _read_packets(spark, data_dir), selections
    )


SELECTION_BYTES_BY_SECOND_SQL = f"""
WITH {ARCHIVE},
picks AS (
    SELECT selection_id, list([endpoint]) FILTER (side = 'source') AS sources,
           list([endpoint]) FILTER (side = 'destination') AS destinations
    FROM dashboard_selections GROUP BY selection_id)
SELECT selection_id, date_trunc('second', ts) AS second, flag_group, sum(length)::BIGINT AS bytes
FROM typed JOIN picks ON (sources IS NULL OR list_contains(sources, [source]))
                     AND (destinations IS NULL OR list_contains(destinations, [destination]))
GROUP BY ALL"""


def length_per_packet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the maximum length stored for its packet ID."""
    return dashboard.with_packet_length(
        _read_packets(spark, data_dir).select("packet_id", "length")
    )


LENGTH_PER_PACKET_SQL = f"""
WITH {ARCHIVE}
SELECT packet_id, length, max(length) OVER (PARTITION BY packet_id) AS packet_length FROM typed"""


def packet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct packets per sensor and day, rolled up to daily and grand totals."""
    return dashboard.packet_totals(read_table(spark, data_dir, "packet_records"))


PACKET_TOTALS_SQL = """
SELECT CASE grouping(capture_date, sensor) WHEN 0 THEN 'sensor' WHEN 1 THEN 'date' ELSE 'all' END AS level,
       capture_date, sensor, count(*) AS records, count(DISTINCT packet_id) AS documents
FROM packet_records GROUP BY ROLLUP (capture_date, sensor)"""


def host_port_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packets whose source or destination matches the web server or the web port."""
    return filter_by_host_or_port(
        _read_packets(spark, data_dir),
        WEB_SERVER,
        WEB_PORT,
        "packet_id",
        "source",
        "destination",
    )


HOST_PORT_FILTER_SQL = f"""
WITH {ARCHIVE}
SELECT packet_id, source, destination, coalesce('{WEB_SERVER}' IN (src_ip, dst_ip), false) AS on_host,
       coalesce({WEB_PORT} IN (src_port, dst_port), false) AS on_port
FROM typed WHERE on_host OR on_port"""


def traffic_without_own_ssh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records except those from the operators' own SSH sessions."""
    filtered = filter_packets(
        read_table(spark, data_dir, "packet_records"),
        OPERATOR_HOST,
        SSH_PORT,
        exclude=True,
    )
    return filtered.select("packet_id", "source", "destination", "flags", "length")


TRAFFIC_WITHOUT_OWN_SSH_SQL = f"""
WITH {ARCHIVE}
SELECT packet_id, source, destination, flags, length FROM packet_records AS record
WHERE NOT EXISTS (
    FROM typed WHERE '{OPERATOR_HOST}' IN (src_ip, dst_ip) AND {SSH_PORT} IN (src_port, dst_port)
        AND source IS NOT DISTINCT FROM record.source AND destination IS NOT DISTINCT FROM record.destination)"""
