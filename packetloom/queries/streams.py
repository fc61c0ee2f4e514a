"""Streaming queries over ``packet_lines``, each run until all available input is processed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import flatten, map_keys, transform

from packetloom.operators.rules import save_rules
from packetloom.queries.common_sql import FEED, FIELD_NAMES, LINE_FIELDS, failed_rules
from packetloom.sources.tables import stream_table
from packetloom.storage.scratch import scratch_folder
from packetloom.streaming.alerts import FloodAlertStream, UnansweredSynStream
from packetloom.streaming.enrichment import EnrichmentStream
from packetloom.streaming.packets import PacketJsonStream, PacketTableStream
from packetloom.streaming.traffic import (
    BytesBySecondStream,
    ConversationStream,
    TopEndpointsStream,
)

log = logging.getLogger(__name__)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "packet_lines")


def packet_stream_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as JSON records and read them back with the names of any failed rules."""
    output_dir = scratch_folder(spark, "packet-json")
    rules_path = save_rules(spark, f"{output_dir}/rules.json")
    job = PacketJsonStream(
        spark, output_dir, rules_path, carry="line_id BIGINT", display=log.info
    )
    return job.drain(_read_feed_stream(spark, data_dir)).withColumn(
        "errors", flatten(transform("errors", map_keys))
    )


PACKET_STREAM_TO_JSON_SQL = f"""
SELECT line_id, {LINE_FIELDS}, {failed_rules(*FIELD_NAMES)} AS errors FROM packet_lines"""


def packet_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a typed packet table partitioned by date."""
    return PacketTableStream(spark, scratch_folder(spark, "packet-table")).drain(
        _read_feed_stream(spark, data_dir)
    )


PACKET_TABLE_INGEST_SQL = f"""
WITH {FEED}
SELECT line_id, sensor, received_at, ts::DATE AS packet_date, ts, source, destination, flags, length,
       src_ip, src_port, dst_ip, dst_port
FROM packets"""


def stream_bytes_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate bytes per second and flag group, dropping packets more than a minute late."""
    return BytesBySecondStream(spark, scratch_folder(spark, "live-chart")).drain(
        _read_feed_stream(spark, data_dir)
    )


STREAM_BYTES_BY_SECOND_SQL = f"""
WITH {FEED}
SELECT date_trunc('second', ts) AS second, flag_group, count(*) AS packets, sum(length)::BIGINT AS bytes
FROM punctual GROUP BY ALL"""


def stream_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 100 sources and destinations by packet count."""
    return TopEndpointsStream(spark, scratch_folder(spark, "top-endpoints")).drain(
        _read_feed_stream(spark, data_dir)
    )


STREAM_TOP_ENDPOINTS_SQL = f"""
WITH {FEED},
counts AS (
    SELECT 'source' AS side, source AS endpoint, count(*) AS packets FROM packets GROUP BY ALL
    UNION ALL SELECT 'destination', destination, count(*) FROM packets GROUP BY ALL)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY packets DESC, endpoint)::INTEGER AS rank, endpoint, packets
FROM counts WHERE endpoint IS NOT NULL QUALIFY rank <= 100"""


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on SYN floods: endpoints that receive at least 20 connection attempts in a 10-second window."""
    return FloodAlertStream(spark, scratch_folder(spark, "flood-alerts")).drain(
        _read_feed_stream(spark, data_dir)
    )


STREAM_FLOOD_ALERTS_SQL = f"""
WITH {FEED},
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) - to_seconds(unnest([0, 5])) AS window_start
    FROM punctual WHERE flags = 'S' AND src_port IS NOT NULL AND dst_port IS NOT NULL)
SELECT destination, window_start, count(*) AS attempts, count(DISTINCT src_ip) AS senders
FROM windowed GROUP BY ALL HAVING attempts >= 20"""


def stream_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the feed into bidirectional conversations with a 30-second inactivity gap."""
    return ConversationStream(spark, scratch_folder(spark, "conversations")).drain(
        _read_feed_stream(spark, data_dir)
    )


STREAM_CONVERSATIONS_SQL = f"""
WITH {FEED},
marked AS (
    SELECT *, least(source, destination) AS endpoint_a, greatest(source, destination) AS endpoint_b,
           ts > lag(ts) OVER (PARTITION BY sensor, endpoint_a, endpoint_b ORDER BY ts) + INTERVAL 30 SECOND AS breaks
    FROM punctual WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY sensor, endpoint_a, endpoint_b ORDER BY ts) AS number
    FROM marked)
SELECT sensor, endpoint_a, endpoint_b, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS packets,
       coalesce(sum(length), 0)::BIGINT AS bytes, coalesce(bool_or(regexp_matches(flags, '[FR]')), false) AS closed
FROM numbered GROUP BY sensor, endpoint_a, endpoint_b, number"""


def stream_unanswered_syns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connection attempts that get no reply within three seconds."""
    return UnansweredSynStream(spark, scratch_folder(spark, "unanswered")).drain(
        _read_feed_stream(spark, data_dir)
    )


STREAM_UNANSWERED_SYNS_SQL = f"""
WITH {FEED},
seen AS (SELECT * FROM punctual WHERE src_port IS NOT NULL AND dst_port IS NOT NULL)
SELECT line_id, sensor, ts, source, destination FROM seen AS a
WHERE flags = 'S' AND NOT EXISTS (
    FROM seen AS r WHERE (r.sensor, r.source, r.destination) = (a.sensor, a.destination, a.source)
        AND r.flags IN ('S.', 'R.') AND r.ts BETWEEN a.ts AND a.ts + INTERVAL 3 SECOND)"""


def settled_bytes_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalised per-second aggregates, for which any further packet would be dropped as late."""
    job = BytesBySecondStream(spark, scratch_folder(spark, "settled-chart"))
    job.drain(_read_feed_stream(spark, data_dir))
    return job.settled()


SETTLED_BYTES_BY_SECOND_SQL = f"""
WITH {FEED}
SELECT date_trunc('second', ts) AS second, flag_group, count(*) AS packets, sum(length)::BIGINT AS bytes
FROM punctual WHERE second + INTERVAL 61 SECOND < (SELECT max(received_at) FROM packets) GROUP BY ALL"""


def log_and_ticket_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each packet with its source host's latest log entry (5-minute lookback) and ticket (1-hour lookback)."""
    context_streams = (
        stream_table(spark, data_dir, name) for name in ("log_entries", "tickets")
    )
    return EnrichmentStream(spark, scratch_folder(spark, "enrichment")).drain(
        _read_feed_stream(spark, data_dir), *context_streams
    )


LOG_AND_TICKET_ENRICHMENT_SQL = rf"""
WITH {FEED},
notes AS (
    SELECT 'log' AS kind, entry_id AS id, host, ts, message AS text, INTERVAL 5 MINUTE AS age FROM log_entries
    UNION ALL SELECT 'ticket', ticket_id, host, ts, subject, INTERVAL 1 HOUR FROM tickets),
latest AS (
    SELECT p.line_id, n.* FROM packets AS p JOIN notes AS n
        ON regexp_replace(n.host, '^\s+|\s+$', '', 'g') = p.src_ip
        AND n.ts < date_trunc('second', p.ts) AND n.ts + n.age >= p.ts
    QUALIFY row_number() OVER (PARTITION BY p.line_id, n.kind ORDER BY n.ts DESC, n.id DESC) = 1)
SELECT p.line_id, sensor, p.ts, source, destination, flags, length, l.id AS log_id, l.ts AS log_ts,
       l.text AS log_text, t.id AS ticket_id, t.ts AS ticket_ts, t.text AS ticket_text
FROM packets AS p
LEFT JOIN latest AS l ON l.line_id = p.line_id AND l.kind = 'log'
LEFT JOIN latest AS t ON t.line_id = p.line_id AND t.kind = 'ticket'"""
