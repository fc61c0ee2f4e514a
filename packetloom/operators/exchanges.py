"""Match requests to responses for HTTP, DNS and TCP handshakes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    posexplode,
    struct,
    substr,
    substring_index,
    trim,
    when,
)

from packetloom.functions.clock import micros_between
from packetloom.functions.columns import (
    all_not_null,
    regexp_extract_or_null,
    zero_if_null,
)
from packetloom.operators.packets import deduplicated_feed_packets, has_ports
from packetloom.plans.asof import asof_join_forward
from packetloom.plans.ordering import (
    min_before,
    position_block,
    with_running_aggregates,
)
from packetloom.plans.projection import select_with_barrier
from packetloom.plans.quantiles import percentile, with_cumulative_counts
from packetloom.storage.scratch import store

HANDSHAKE_TIMEOUT = 3
DNS_TIMEOUT = 5
SYN, ACCEPTED, REFUSED = "S", "S.", "R."

_HTTP_REQUEST = r"^([A-Z]+) (\S+) HTTP/1\.[01]\z"
_HTTP_RESPONSE = r"^HTTP/1\.[01] (\d{3})"
_HTTP_HOST = r"\n((?i)host:[^\n]*)"
# DNS as tcpdump prints it: "77+ A? www.kelo.test. (31)", answered by "77 1/0/0 ..." or "77 NXDomain 0/0/0".
_DNS_QUESTION = r": (\d+)\+ ([A-Z]+)\? (\S+)\. \("
_DNS_REPLY = r": (\d+) (NXDomain )?(\d{1,5})/"
_DNS_PORT = 53


def _client_and_server(is_request: Column) -> list[Column]:
    source = col("source")
    destination = col("destination")
    return [
        when(is_request, source).otherwise(destination).alias("client"),
        when(is_request, destination).otherwise(source).alias("server"),
    ]


def http_exchanges(packets: DataFrame) -> DataFrame:
    """Extract HTTP requests from parsed verbose packets, with ``host``, response ``status`` and ``latency_us``.

    A request is answered if the next HTTP message on its connection is a response.
    """
    first_line = substring_index("payload", "\n", 1)
    host_line = regexp_extract_or_null(
        substring_index("payload", "\n\n", 1), _HTTP_HOST
    )
    parsed = select_with_barrier(
        packets.filter(isnotnull("payload")),
        *("capture_id", "packet_no", "ts", "source", "destination"),
        regexp_extract_or_null(first_line, _HTTP_REQUEST, 1).alias("method"),
        regexp_extract_or_null(first_line, _HTTP_REQUEST, 2).alias("target"),
        lower(trim(substr(host_line, lit(len("host:") + 1)))).alias("host"),
        regexp_extract_or_null(first_line, _HTTP_RESPONSE).cast("int").alias("status"),
    )
    is_request = isnotnull("method")
    messages = parsed.filter(
        all_not_null("source", "destination") & (is_request | isnotnull("status"))
    )
    messages = with_running_aggregates(
        store(
            messages.select("*", *_client_and_server(is_request)).drop(
                "source", "destination"
            )
        ).rows,
        ["capture_id", "client", "server"],
        [desc("packet_no")],
        position_block(-col("packet_no")),
        following=min_before(struct("packet_no", "status", "ts")),
    )
    latency = when(isnotnull("following.status"), micros_between("ts", "following.ts"))
    return messages.filter(is_request).select(
        "capture_id",
        "packet_no",
        "method",
        "target",
        "host",
        "following.status",
        latency.alias("latency_us"),
    )


def dns_lookups(lines: DataFrame, timeout: int = DNS_TIMEOUT) -> DataFrame:
    """Return every DNS query in the feed with its ``outcome`` and response latency."""
    line = col("line")
    query = when(
        col("dst_port") == _DNS_PORT, regexp_extract_or_null(line, _DNS_QUESTION, 0)
    )
    response = when(
        col("src_port") == _DNS_PORT, regexp_extract_or_null(line, _DNS_REPLY, 0)
    )
    packets = deduplicated_feed_packets(
        lines.filter(line.rlike(r": \d+[+ ]")),
        *("sensor", "source", "destination"),
        array(query, response).alias("texts"),
        where=has_ports() & coalesce(query, response).isNotNull(),
    )
    # Between two name servers, one concatenated line can match as both a query and a response.
    messages = packets.select("*", posexplode("texts").alias("role", "text")).filter(
        isnotnull("text")
    )
    is_query = col("role") == 0
    outcome = (
        when(isnotnull(regexp_extract_or_null("text", _DNS_REPLY, 2)), "nxdomain")
        .when(regexp_extract_or_null("text", _DNS_REPLY, 3).cast("int") == 0, "empty")
        .otherwise("answered")
    )
    events = messages.select(
        *("line_id", "ts", "sensor", "text"),
        *_client_and_server(is_query),
        regexp_extract_or_null("text", r"(\d+)").alias("query_id"),
        when(~is_query, struct("ts", "line_id", outcome.alias("outcome"))).alias(
            "answer"
        ),
    )
    return asof_join_forward(
        events, ["sensor", "client", "server", "query_id"], timeout
    ).select(
        "line_id",
        substring_index("client", ".", 4).alias("client"),
        regexp_extract_or_null("text", _DNS_QUESTION, 2).alias("query_type"),
        lower(regexp_extract_or_null("text", _DNS_QUESTION, 3)).alias("query_name"),
        coalesce("answer.outcome", lit("unanswered")).alias("outcome"),
        micros_between("ts", "answer.ts").alias("latency_us"),
    )


def filter_handshake_lines(lines: DataFrame) -> DataFrame:
    """Prefilter with a cheap substring check to avoid parsing most of the feed. No handshake packet is dropped."""
    return lines.filter(
        col("line").contains("Flags [S") | col("line").contains("Flags [R.]")
    )


def is_handshake() -> Column:
    return has_ports() & col("flags").isin(SYN, ACCEPTED, REFUSED)


def match_syn_replies(
    handshakes: DataFrame, timeout: int = HANDSHAKE_TIMEOUT
) -> DataFrame:
    """Return each SYN with its ``reply`` flags and ``wait_us`` latency, both null if it was unanswered."""
    is_syn = col("flags") == SYN
    events = handshakes.select(
        *("line_id", "sensor", "ts"),
        *_client_and_server(is_syn),
        when(~is_syn, struct("ts", "line_id", "flags")).alias("answer"),
    )
    return asof_join_forward(events, ["sensor", "client", "server"], timeout).select(
        *("line_id", "sensor", "ts"),
        col("client").alias("source"),
        col("server").alias("destination"),
        col("answer.flags").alias("reply"),
        micros_between("ts", "answer.ts").alias("wait_us"),
    )


def handshake_latency(lines: DataFrame, timeout: int = HANDSHAKE_TIMEOUT) -> DataFrame:
    """Compute outcome counts and the exact median and p95 latency of accepted handshakes per server endpoint.

    Latencies are aggregated into a histogram with at most one row per microsecond, so the timeout bounds its size.
    """
    handshakes = deduplicated_feed_packets(
        filter_handshake_lines(lines),
        "sensor",
        "source",
        "destination",
        "flags",
        where=is_handshake(),
    )
    reply = col("reply")
    outcomes = {
        "accepted": reply == ACCEPTED,
        "refused": reply == REFUSED,
        "unanswered": reply.isNull(),
    }
    histogram = (
        match_syn_replies(handshakes, timeout)
        .groupBy(
            "destination", when(reply == ACCEPTED, col("wait_us")).alias("wait_us")
        )
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
    )
    return (
        with_cumulative_counts(histogram, ["destination"], "wait_us", "accepted")
        .groupBy("destination")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in outcomes),
            percentile("wait_us", 50).alias("median_us"),
            percentile("wait_us", 95).alias("p95_us"),
        )
    )
