"""Compute throughput over time from flow records, which provide only a start time, a duration and a mean rate.

A flow's bytes are distributed evenly across every second it spans, including the first and last, without
weighting by overlap. For example, a two-second flow that starts on a second boundary spans three buckets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    timestamp_add,
    try_divide,
    when,
)

from packetloom.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_ntz_literal,
    period_index,
    period_start,
)
from packetloom.functions.columns import floor_div
from packetloom.functions.flow_fields import (
    clean_label,
    parse_flow_time,
    parse_rate,
    rate_is_missing,
)
from packetloom.plans.ordering import (
    min_before,
    position_block,
    with_running_aggregates,
)
from packetloom.plans.projection import distinct_with_barrier, select_with_barrier
from packetloom.plans.sweep import compute_load_steps
from packetloom.storage.scratch import store

TICKS_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000}
FLOW_FIELDS = ("flow_id", "flow_timestamp", "flow_duration", "flow_bytes_per_s")

USABLE = "usable"
NO_RATE = "no_rate"


def validate_flows(
    flows: DataFrame, unit: str = "ms", day_first: bool = False, max_seconds: int = DAY
) -> DataFrame:
    """Parse each flow and assign a ``status``: ``usable``, ``no_rate`` or a rejection reason.

    ``unit`` is the unit of ``flow_duration``. Durations above ``max_seconds`` are treated as counter overflows.
    Also adds ``start_ts`` and the epoch seconds ``first_second`` and ``last_second``. Usable flows get ``end_ts``,
    ``delta`` (duration in seconds), ``total_bytes`` and ``share`` (bytes allocated to each second).
    """
    ticks = TICKS_PER_SECOND[unit]
    duration, start, rate, status = (
        col(name) for name in ("flow_duration", "start_ts", "_rate", "status")
    )
    parsed_fields = struct(
        parse_flow_time("flow_timestamp", day_first).alias("start_ts"),
        parse_rate("flow_bytes_per_s").alias("_rate"),
    )
    status_expr = (
        when(start.isNull(), "bad_timestamp")
        .when(rate_is_missing("flow_bytes_per_s"), NO_RATE)
        .when(
            duration.isNull() | ~duration.between(0, max_seconds * ticks),
            "bad_duration",
        )
        .when(rate.isNull(), "bad_rate")
        .otherwise(USABLE)
    )
    first_second = col("first_second")
    last_second = col("last_second")
    delta = col("delta")
    usable_duration = when(status == USABLE, duration)
    return (
        flows.select("*", inline(array(parsed_fields)))
        .withColumns({"status": status_expr, "first_second": period_index(start)})
        .withColumns(
            {
                "last_second": when(
                    duration <= max_seconds * ticks,
                    first_second + floor_div(duration, ticks),
                ),
                "end_ts": timestamp_add(
                    "MICROSECOND", usable_duration * (MICROS_PER_SECOND // ticks), start
                ),
                "delta": usable_duration / ticks,
            }
        )
        .withColumn("total_bytes", when(delta == 0, 0.0).otherwise(rate * delta))
        .withColumn("share", try_divide("total_bytes", last_second - first_second + 1))
        .drop("_rate")
    )


def usable_flows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("status") == USABLE)


def is_rejected() -> Column:
    return ~col("status").isin(USABLE, NO_RATE)


def starts_between(since: datetime, until: datetime) -> Column:
    return (col("start_ts") >= timestamp_ntz_literal(since)) & (
        col("start_ts") < timestamp_ntz_literal(until)
    )


def rejected_flows(validated_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return rejected flows with their ``lineage_columns``, rejection ``reason`` and raw fields."""
    return validated_df.filter(is_rejected()).select(
        *lineage_columns, col("status").alias("reason"), *FLOW_FIELDS
    )


def flows_in_range(
    validated_df: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return flows that start in ``[since, until)``, regardless of when they end."""
    return validated_df.filter(starts_between(since, until))


def explode_flows_by_second(usable_df: DataFrame) -> DataFrame:
    """Explode each flow into one row per ``second`` it spans, with the ``bytes`` allocated to that second."""
    exploded_df = usable_df.withColumn(
        "second", explode(sequence("first_second", "last_second"))
    )
    return exploded_df.withColumns(
        {"second": period_start("second"), "bytes": col("share")}
    )


def second_spine(flows: DataFrame) -> DataFrame:
    """Generate every epoch ``second`` from the earliest start to the latest end as a distributed range."""
    first_second, last_second = flows.agg(
        F.min("first_second"), F.max("last_second")
    ).first()
    bounds = (
        (0, 0)
        if last_second is None
        else (first_second, max(first_second, last_second + 1))
    )
    return flows.sparkSession.range(*bounds).toDF("second")


def load_per_second(flows: DataFrame) -> DataFrame:
    """Compute active flows, started flows and bytes for every second from the earliest start to the latest end.

    Unusable flows do not contribute to the metrics, but extend the time range if their start and end are known.
    """
    intervals = store(
        flows.filter(isnotnull("last_second")).select(
            "first_second", "last_second", "share"
        )
    ).rows
    active_seconds = (
        compute_load_steps(intervals.filter(isnotnull("share")))
        .select(
            "*",
            posexplode(sequence("second", col("until") - 1)).alias("offset", "each"),
        )
        .select(
            col("each").alias("second"),
            col("active").alias("active_flows"),
            when(col("offset") == 0, col("started")).alias("started_flows"),
            col("load").alias("flow_bytes"),
        )
    )
    # Size estimates ignore the per-second explode, so force a sort-merge join to prevent a broadcast.
    joined_df = second_spine(intervals).join(
        active_seconds.hint("merge"), "second", "left"
    )
    return joined_df.fillna(0).withColumn("second", period_start("second"))


def bytes_per_second(
    validated_df: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the gap-filled throughput series for flows that start in ``[since, until)`` and report a rate."""
    filtered_df = flows_in_range(validated_df, since, until).filter(
        col("status") != NO_RATE
    )
    return load_per_second(filtered_df).select("second", "flow_bytes")


def throughput_by_label(usable_df: DataFrame) -> DataFrame:
    """Aggregate flow counts and bytes by minute and label. Flows are exploded by minute, never by second."""
    first_second = col("first_second")
    last_second = col("last_second")
    minute_start = col("minute") * MINUTE
    overlap_seconds = least(last_second + 1, minute_start + MINUTE) - greatest(
        first_second, minute_start
    )
    return (
        usable_df.withColumn("label", coalesce(clean_label("label"), lit("unlabelled")))
        .withColumn(
            "minute",
            explode(
                sequence(
                    floor_div(first_second, MINUTE), floor_div(last_second, MINUTE)
                )
            ),
        )
        .groupBy("minute", "label")
        .agg(
            count("*").alias("flows"),
            F.sum(col("share") * overlap_seconds).alias("bytes"),
        )
        .withColumn("minute", period_start("minute", MINUTE))
    )


def peak_per_destination(usable_df: DataFrame) -> DataFrame:
    """Compute peak concurrent flows and peak bytes per second for each ``destination_ip``."""
    second = col("second")
    return (
        compute_load_steps(
            usable_df.filter(isnotnull("destination_ip")), ["destination_ip"]
        )
        .groupBy("destination_ip")
        .agg(
            F.sum("started").alias("flows"),
            F.max("active").alias("peak_flows"),
            period_start(max_by(second, struct("active", -second))).alias(
                "peak_second"
            ),
            F.max("load").alias("peak_bytes"),
            F.sum(col("until") - second).alias("busy_seconds"),
        )
    )


def start_time_gaps(flows: DataFrame, day_first: bool = False) -> DataFrame:
    """Return the distinct start times of raw flow records, each with the gap in seconds to the next one."""
    second = col("second")
    starts = select_with_barrier(
        flows,
        period_index(parse_flow_time("flow_timestamp", day_first)).alias("second"),
    )
    starts = distinct_with_barrier(starts.filter(second.isNotNull()))
    return with_running_aggregates(
        starts,
        [],
        [second.desc()],
        position_block(-second),
        following=min_before(second),
    ).select(
        period_start(second).alias("start_ts"),
        (col("following") - second).alias("gap_seconds"),
    )
