"""Host, network graph and threat detection queries over the ``packet_records`` archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetloom.operators import detection, graph, hosts, sketches
from packetloom.operators.packets import parse_packet_fields
from packetloom.queries.common_sql import ARCHIVE
from packetloom.sources.tables import read_table

COMPROMISED_HOST = "10.200.0.66"


def _read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_packet_fields(read_table(spark, data_dir, "packet_records"))


def host_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the traffic sent and received by each host."""
    return hosts.host_traffic_profile(_read_packets(spark, data_dir))


HOST_TRAFFIC_PROFILE_SQL = f"""
WITH {ARCHIVE},
ends AS (
    SELECT src_ip AS host, dst_ip AS peer, true AS sends, ts, length FROM typed
    UNION ALL SELECT dst_ip, src_ip, false, ts, length FROM typed)
SELECT host, count(*) FILTER (sends) AS packets_sent, coalesce(sum(length) FILTER (sends), 0)::BIGINT AS bytes_sent,
       count(*) FILTER (NOT sends) AS packets_received,
       coalesce(sum(length) FILTER (NOT sends), 0)::BIGINT AS bytes_received,
       count(DISTINCT peer) FILTER (peer <> host) AS peers, min(ts) AS first_seen, max(ts) AS last_seen
FROM ends WHERE host IS NOT NULL AND peer IS NOT NULL GROUP BY host"""


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by source and destination subnet."""
    return hosts.subnet_traffic_matrix(_read_packets(spark, data_dir))


SUBNET_TRAFFIC_MATRIX_SQL = rf"""
WITH {ARCHIVE},
matrix AS (
    SELECT capture_date, regexp_replace(src_ip, '\d+$', '0/24') AS src_subnet,
           regexp_replace(dst_ip, '\d+$', '0/24') AS dst_subnet,
           count(*) AS packets, coalesce(sum(length), 0)::BIGINT AS bytes
    FROM typed WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL GROUP BY ALL)
SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY capture_date), 0) AS byte_share FROM matrix"""


def port_scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts that probe at least 15 distinct services in a five-minute window."""
    return detection.detect_port_scans(_read_packets(spark, data_dir))


PORT_SCAN_DETECTION_SQL = f"""
WITH {ARCHIVE}
SELECT src_ip, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(DISTINCT (dst_ip, dst_port)) AS targets,
       count(DISTINCT dst_ip) AS hosts, count(DISTINCT dst_port) AS ports,
       CASE WHEN ports > hosts THEN 'vertical' ELSE 'horizontal' END AS kind
FROM attempts GROUP BY 1, 2 HAVING targets >= 15"""


def beacon_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the period and jitter of each host's connection attempts to a service, and flag beaconing."""
    return detection.detect_beacons(_read_packets(spark, data_dir))


BEACON_DETECTION_SQL = f"""
WITH {ARCHIVE},
gaps AS (
    SELECT *, epoch_us(ts)
              - lag(epoch_us(ts)) OVER (PARTITION BY capture_date, src_ip, dst_ip, dst_port ORDER BY ts) AS gap
    FROM (SELECT DISTINCT capture_date, src_ip, dst_ip, dst_port, ts FROM attempts))
SELECT capture_date, src_ip, dst_ip, dst_port, count(*) AS calls, avg(gap) AS period_us,
       max(gap) - min(gap) AS jitter_us, stddev_pop(gap) <= avg(gap) / 10 AS is_beacon
FROM gaps GROUP BY ALL HAVING calls >= 6"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a host's inbound packet count spikes relative to the preceding minutes."""
    return detection.detect_traffic_spikes(_read_packets(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH {ARCHIVE},
senders AS (
    SELECT dst_ip, date_trunc('minute', ts) AS minute, src_ip, count(*) AS sent
    FROM typed WHERE ts IS NOT NULL AND dst_ip IS NOT NULL GROUP BY ALL),
minutes AS (
    SELECT dst_ip, minute, sum(sent)::BIGINT AS packets,
           first(src_ip ORDER BY sent DESC, src_ip) FILTER (src_ip IS NOT NULL) AS top_sender
    FROM senders GROUP BY ALL)
SELECT dst_ip, minute, packets, coalesce(sum(packets) OVER earlier, 0)::BIGINT AS previous_packets, top_sender
FROM minutes
WINDOW earlier AS (
    PARTITION BY dst_ip ORDER BY minute RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY packets >= 20 AND packets > previous_packets"""


def new_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host-to-service connections first seen on the latest capture date."""
    return detection.detect_new_host_pairs(_read_packets(spark, data_dir))


NEW_HOST_PAIRS_SQL = f"""
WITH {ARCHIVE},
earlier AS (SELECT * FROM attempts WHERE capture_date < (SELECT max(capture_date) FROM packet_records))
SELECT src_ip, dst_ip, dst_port, min(ts) AS first_seen, count(DISTINCT packet_id) AS attempts,
       src_ip NOT IN (SELECT src_ip FROM earlier) AS new_source
FROM attempts ANTI JOIN earlier USING (src_ip, dst_ip, dst_port) GROUP BY src_ip, dst_ip, dst_port"""


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the host graph to identify isolated network segments."""
    return graph.host_components(_read_packets(spark, data_dir))


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's importance in the network using PageRank."""
    return graph.host_pagerank(_read_packets(spark, data_dir))


def compromise_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from the compromised host, with the earliest time each could have been reached."""
    return graph.compromise_reach(_read_packets(spark, data_dir), COMPROMISED_HOST)


COMPROMISE_REACH_SQL = f"""
WITH RECURSIVE {ARCHIVE},
contacts AS (
    SELECT DISTINCT src_ip, dst_ip, ts FROM typed
    WHERE flags = 'S' AND ts IS NOT NULL AND dst_ip <> '{COMPROMISED_HOST}'),
carrying AS (
    SELECT * FROM contacts WHERE src_ip = '{COMPROMISED_HOST}'
    UNION
    SELECT contacts.* FROM carrying JOIN contacts ON contacts.src_ip = carrying.dst_ip AND contacts.ts > carrying.ts)
SELECT dst_ip AS host, min(ts) AS reached_at, first(src_ip ORDER BY ts, src_ip) AS via FROM carrying GROUP BY dst_ip"""


def approx_heavy_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sources and destinations (roughly 0.5% or more of their side's packets) in bounded memory."""
    return sketches.heavy_hitter_endpoints(
        read_table(spark, data_dir, "packet_records")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload-size percentiles per sensor and flag group."""
    return sketches.length_quantiles(_read_packets(spark, data_dir))
