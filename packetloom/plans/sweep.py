"""Sweep-line aggregation of overlapping intervals, using start and end events instead of per-second rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from packetloom.functions.clock import HOUR
from packetloom.functions.columns import floor_div

# Decimals cancel exactly, so an interval that has ended leaves no rounding error in the running sum.
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"
_MAX_EXACT_SHARE = 1e11


def compute_load_steps(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the load per key as a step function, omitting steps with no active intervals.

    An interval adds ``share`` to every second from ``first_second`` to ``last_second``. A step runs from
    ``second`` (inclusive) to ``until`` (exclusive). ``active`` counts its intervals, ``load`` sums their shares,
    and ``started`` counts those that begin in its first second.

    Intervals are split at hour boundaries, so each hour is aggregated independently and no window exceeds 3,601
    rows. A share too large for a decimal, such as infinity, is exploded per second and bypasses the running sum.
    """
    first, last, share, width = (
        col(name) for name in ("first_second", "last_second", "share", "_width")
    )
    is_oversized = F.abs(share) >= _MAX_EXACT_SHARE
    split_intervals = (
        intervals.withColumn("_width", when(is_oversized, 1).otherwise(HOUR))
        .withColumn(
            "_piece", explode(sequence(floor_div(first, width), floor_div(last, width)))
        )
        .select(
            *keys,
            greatest(first, col("_piece") * width).alias("opens"),
            least(last + 1, (col("_piece") + 1) * width).alias("closes"),
            (first >= col("_piece") * width).cast("int").alias("started"),
            when(is_oversized, 0)
            .otherwise(share)
            .cast(_EXACT_DECIMAL_TYPE)
            .alias("lasting"),
            when(is_oversized, share).otherwise(0).alias("direct"),
        )
    )
    start_event = _sweep_event(
        "opens", 1, col("started"), col("lasting"), col("direct")
    )
    end_event = _sweep_event("closes", -1, lit(0), -col("lasting"), lit(0.0))
    hour_window = Window.partitionBy(*keys, "hour").orderBy("second")
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        split_intervals.select(
            *keys,
            floor_div("opens", HOUR).alias("hour"),
            inline(array(start_event, end_event)),
        )
        .groupBy(*keys, "hour", "second")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("active", "started", "lasting", "direct")
            )
        )
        .select(
            *keys,
            "second",
            lead("second").over(hour_window).alias("until"),
            F.sum("active").over(running_window).alias("active"),
            "started",
            (
                F.sum("lasting").over(running_window).cast("double") + col("direct")
            ).alias("load"),
        )
        .filter(col("active") > 0)
    )


def _sweep_event(
    time_col: str,
    active_delta: int,
    started: Column,
    load_delta: Column,
    direct_load: Column,
) -> Column:
    return struct(
        col(time_col).alias("second"),
        lit(active_delta).alias("active"),
        started.alias("started"),
        load_delta.alias("lasting"),
        direct_load.alias("direct"),
    )
