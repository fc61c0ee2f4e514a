"""Batch reports over the live feed's capture text (``packet_lines``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from packetloom.functions.clock import timestamp_ntz_literal
from packetloom.jobs.publish import publish_packet_lines
from packetloom.jobs.rule_store import RuleStore
from packetloom.operators import exchanges, extraction, packets, tcp
from packetloom.operators.rules import (
    PACKET_RULES,
    Rule,
    valid_rule_sets,
    validate_rules,
)
from packetloom.queries.common_sql import FEED, FIELD_NAMES, failed_rules, first_match
from packetloom.sources.broker import FolderBroker
from packetloom.sources.tables import read_table
from packetloom.storage.scratch import scratch_folder

FIRST_PACKETS = 50
WINDOW_RULE = Rule("tcp_window", r"win (\d+)")
WINDOW_RULE_ADDED = datetime(2017, 3, 8)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packet_lines")


def first_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest packets captured by each sensor."""
    return packets.first_packets(_lines(spark, data_dir), FIRST_PACKETS)


FIRST_PACKETS_SQL = f"""
WITH {FEED}
SELECT sensor, row_number() OVER (PARTITION BY sensor ORDER BY ts, line_id)::INTEGER AS position,
       line_id, ts, source, destination
FROM packets QUALIFY position <= {FIRST_PACKETS}"""


def extraction_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by sensor and combination of failed rules, to find traffic that the rules miss."""
    return packets.extraction_error_summary(_lines(spark, data_dir))


EXTRACTION_ERROR_SUMMARY_SQL = f"""
WITH {FEED}
SELECT sensor, coalesce(array_to_string({failed_rules(*FIELD_NAMES)}, ','), '') AS failed_rules,
       count(*) AS line_count, line_count / sum(line_count) OVER (PARTITION BY sensor) AS share,
       min(line_id) AS example_line_id
FROM fields GROUP BY 1, 2"""


def rule_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user rule with its validation error, if any."""
    validated = validate_rules(read_table(spark, data_dir, "extraction_rules"))
    return validated.select("rule_id", "rule_set", "problem", "set_valid")


def extract_with_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract field values from every line with each valid user rule set."""
    rule_sets = valid_rule_sets(read_table(spark, data_dir, "extraction_rules"))
    extracted = extraction.extract_with_rule_sets(_lines(spark, data_dir), rule_sets)
    return extracted.select("rule_set", "line_id", "field_values", "errors")


def packet_table_rule_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a rule to an existing store and backfill its column for previously stored lines."""
    lines = _lines(spark, data_dir)
    folder = scratch_folder(spark, "rule-store")
    predates_rule = col("received_at") < timestamp_ntz_literal(WINDOW_RULE_ADDED)
    RuleStore(spark, folder, PACKET_RULES).append("early", lines.filter(predates_rule))
    extended_store = RuleStore(spark, folder, [*PACKET_RULES, WINDOW_RULE])
    extended_store.append("late", lines.filter(~predates_rule))
    extended_store.backfill()
    return extended_store.read().drop("line")


PACKET_TABLE_RULE_BACKFILL_SQL = f"""
WITH {FEED}
SELECT line_id, {", ".join(FIELD_NAMES)}, {first_match("line", WINDOW_RULE.regex)} AS tcp_window,
       {failed_rules(*FIELD_NAMES, "tcp_window")} AS errors
FROM fields"""


def packet_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each sensor's lines to its topic, and read the topics back."""
    broker = FolderBroker(spark, scratch_folder(spark, "packet-topics"))
    publish_packet_lines(_lines(spark, data_dir), broker)
    return broker.messages().select(
        "topic",
        col("offset").alias("position"),
        col("key").cast("string").cast("long").alias("line_id"),
        col("value").cast("string").alias("body"),
    )


PACKET_TOPIC_PUBLISH_SQL = """
SELECT sensor || '-pcap' AS topic,
       row_number() OVER (PARTITION BY sensor ORDER BY received_at, line_id) - 1 AS position, line_id, line AS body
FROM (SELECT DISTINCT * FROM packet_lines WHERE line IS NOT NULL)"""


def dns_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match DNS queries to their responses."""
    return exchanges.dns_lookups(_lines(spark, data_dir))


DNS_LOOKUPS_SQL = rf"""
WITH {FEED},
questions AS (
    SELECT *, regexp_extract(line, ': (\d+)\+ ([A-Z]+)\? (\S+)\. \(', ['id', 'type', 'name']) AS dns
    FROM ported WHERE dst_port = 53),
replies AS (
    SELECT *, regexp_extract(line, ': (\d+) (NXDomain )?(\d{{1,5}})/', ['id', 'unknown', 'answers']) AS dns
    FROM ported WHERE src_port = 53)
SELECT q.line_id, q.src_ip AS client, q.dns.type AS query_type, lower(q.dns.name) AS query_name,
       CASE WHEN r.ts IS NULL THEN 'unanswered' WHEN r.dns.unknown <> '' THEN 'nxdomain'
            WHEN r.dns.answers::INTEGER = 0 THEN 'empty' ELSE 'answered' END AS outcome,
       epoch_us(r.ts) - epoch_us(q.ts) AS latency_us
FROM questions AS q LEFT JOIN replies AS r
    ON (r.sensor, r.source, r.destination, r.dns.id) = (q.sensor, q.destination, q.source, q.dns.id)
    AND r.ts BETWEEN q.ts AND q.ts + INTERVAL 5 SECOND
WHERE q.dns.id <> ''
QUALIFY row_number() OVER (PARTITION BY q.line_id ORDER BY r.ts, r.line_id) = 1"""


def tcp_handshake_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise TCP handshake outcomes and latency per server endpoint."""
    return exchanges.handshake_latency(_lines(spark, data_dir))


TCP_HANDSHAKE_LATENCY_SQL = f"""
WITH {FEED},
outcomes AS (
    SELECT a.destination, r.flags AS reply, epoch_us(r.ts) - epoch_us(a.ts) AS wait
    FROM ported AS a LEFT JOIN ported AS r
        ON (r.sensor, r.source, r.destination) = (a.sensor, a.destination, a.source)
        AND r.flags IN ('S.', 'R.') AND r.ts BETWEEN a.ts AND a.ts + INTERVAL 3 SECOND
    WHERE a.flags = 'S'
    QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY r.ts, r.line_id) = 1),
servers AS (
    SELECT destination, count(*) FILTER (reply = 'S.') AS accepted, count(*) FILTER (reply = 'R.') AS refused,
           count(*) FILTER (reply IS NULL) AS unanswered, list(wait ORDER BY wait) FILTER (reply = 'S.') AS waits
    FROM outcomes GROUP BY destination)
SELECT * EXCLUDE (waits), waits[(accepted + 1) // 2] AS median_us, waits[(95 * accepted + 99) // 100] AS p95_us
FROM servers"""


def tcp_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retransmitted segments and sequence number gaps per sensor and direction."""
    return tcp.retransmissions(_lines(spark, data_dir))


TCP_RETRANSMISSIONS_SQL = rf"""
WITH {FEED},
numbered AS (
    SELECT *, coalesce(flags IN ('S', 'S.'), false) AS opens,
           regexp_extract(line, 'seq (\d{{1,10}}):(\d{{1,10}}),', ['low', 'high']) AS seq,
           count(*) FILTER (opens) OVER (PARTITION BY sensor, source, destination ORDER BY ts, line_id) AS connection
    FROM ported),
jumps AS (
    SELECT sensor, source, destination, seq.low::BIGINT - max(seq.high::BIGINT) OVER earlier AS jump
    FROM numbered WHERE NOT opens AND seq.low <> ''
    WINDOW earlier AS (PARTITION BY sensor, source, destination, connection ORDER BY ts, line_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT sensor, source, destination, count(*) AS segments, count(*) FILTER (jump < 0) AS resent,
       count(*) FILTER (jump > 0) AS holes, coalesce(sum(jump) FILTER (jump > 0), 0)::BIGINT AS skipped_bytes
FROM jumps GROUP BY ALL"""


def flag_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for the flag sequence of each TCP conversation."""
    return tcp.flag_sequence_anomaly_scores(_lines(spark, data_dir))


FLAG_SEQUENCE_ANOMALIES_SQL = f"""
WITH {FEED},
steps AS (
    SELECT sensor, least(source, destination) AS endpoint_a, greatest(source, destination) AS endpoint_b, flags,
           lag(flags) OVER (PARTITION BY sensor, endpoint_a, endpoint_b ORDER BY ts, line_id) AS state
    FROM ported WHERE flags IS NOT NULL),
scored AS (
    SELECT *, (count(*) OVER (PARTITION BY state, flags) + 1)
              / (count(*) OVER (PARTITION BY state) + (SELECT count(DISTINCT flags) FROM steps)) AS chance
    FROM steps)
SELECT sensor, endpoint_a, endpoint_b, count(*) AS packets, avg(-ln(chance)) AS surprise FROM scored GROUP BY ALL"""
