"""Packet sequence analysis of TCP conversations. Even a single very long conversation is split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    substring_index,
    when,
)

from packetloom.functions.columns import regexp_extract_or_null, zero_if_null
from packetloom.functions.packet_fields import conversation_endpoints
from packetloom.operators.packets import deduplicated_feed_packets, has_ports
from packetloom.plans.ordering import (
    BLOCK,
    assign_balanced_blocks,
    max_before,
    sum_before,
    with_running_aggregates,
)
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import store

_SEQ_RANGE_REGEX = r"seq (\d{1,10}:\d{1,10}),"
# Flags are never empty, so the empty string is a safe sentinel for the state before a conversation's first packet.
_START_STATE = ""


def retransmissions(lines: DataFrame) -> DataFrame:
    """Count retransmitted segments and sequence gaps (data the sensor missed) per sensor and direction."""
    keys = ["sensor", "source", "destination"]
    order_by = ["ts", "line_id"]
    is_syn = col("flags").isin("S", "S.").eqNullSafe(True)
    seq_range = when(~is_syn, regexp_extract_or_null("line", _SEQ_RANGE_REGEX))
    packets = deduplicated_feed_packets(
        lines.filter(col("line").contains("seq ") | col("line").contains("Flags [S")),
        *keys,
        substring_index(seq_range, ":", 1).cast("long").alias("start"),
        substring_index(seq_range, ":", -1).cast("long").alias("end"),
        where=has_ports() & (is_syn | seq_range.isNotNull()),
    )
    packets = assign_balanced_blocks(packets, keys, order_by)
    packets = with_running_aggregates(
        packets,
        keys,
        order_by,
        BLOCK,
        connection=sum_before(isnull("end").cast("long")),
    )
    segments = packets.filter(isnotnull("end"))
    segments = with_running_aggregates(
        segments, [*keys, "connection"], order_by, BLOCK, reached=max_before("end")
    )
    seq_delta = col("start") - col("reached")
    return segments.groupBy(*keys).agg(
        count("*").alias("segments"),
        count_if(seq_delta < 0).alias("resent"),
        count_if(seq_delta > 0).alias("holes"),
        zero_if_null(F.sum(when(seq_delta > 0, seq_delta))).alias("skipped_bytes"),
    )


def flag_sequence_anomaly_scores(lines: DataFrame) -> DataFrame:
    """Compute an anomaly score for each conversation's sequence of TCP flags.

    The model is a first-order Markov chain over all conversations, with add-one smoothing. ``surprise`` is the
    mean negative log probability of a conversation's transitions.
    """
    keys = ["sensor", "endpoint_a", "endpoint_b"]
    order_by = ["ts", "line_id"]
    packets = deduplicated_feed_packets(
        lines,
        "sensor",
        *conversation_endpoints(),
        "flags",
        where=has_ports() & isnotnull("flags"),
    )
    packets = assign_balanced_blocks(packets, keys, order_by)
    conversation_transitions = store(
        with_running_aggregates(
            packets,
            keys,
            order_by,
            BLOCK,
            previous=max_before(struct(*order_by, "flags")),
        )
        .groupBy(
            *keys, coalesce("previous.flags", lit(_START_STATE)).alias("state"), "flags"
        )
        .agg(count("*").alias("steps"))
    ).rows

    transition_counts = store(
        conversation_transitions.groupBy("state", "flags").agg(
            F.sum("steps").alias("taken")
        )
    ).rows
    vocabulary_size = transition_counts.select(count_distinct("flags")).scalar()
    state_totals = transition_counts.groupBy("state").agg(
        F.sum("taken").alias("departures")
    )
    neg_log_prob = -log((col("taken") + 1) / (col("departures") + vocabulary_size))
    transition_costs = store(
        transition_counts.join(state_totals, "state").select(
            "state", "flags", neg_log_prob.alias("cost")
        )
    )
    return (
        lookup_join(conversation_transitions, transition_costs, ["state", "flags"])
        .groupBy(*keys)
        .agg(
            F.sum("steps").alias("packets"),
            (F.sum(col("steps") * col("cost")) / F.sum("steps")).alias("surprise"),
        )
    )
