"""Approximate aggregations using mergeable, bounded-size sketches, for queries too expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from packetloom.operators.dashboard import SIDES
from packetloom.operators.packets import filter_and_select

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# Tracking this many endpoints bounds each count's error to 0.03% of the total row count.
_TRACKED_ENDPOINTS = 10_000
_SKETCH_MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def daily_source_sketches(packets: DataFrame) -> DataFrame:
    """Compute the packet count and a HyperLogLog ``sketch`` of the sources per ``dst_ip`` and day."""
    # Hash the source first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("source"), _HLL_REGISTER_BITS)
    return (
        filter_and_select(
            packets.filter(isnotnull("source")),
            isnotnull("dst_ip"),
            "dst_ip",
            "capture_date",
            "source",
        )
        .groupBy("dst_ip", "capture_date")
        .agg(count("*").alias("packets"), sketch.alias("sketch"))
    )


def estimate_distinct_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources per host and day, plus a rollup over all days with a null ``capture_date``."""
    host_totals = sketches.groupBy("dst_ip").agg(
        F.sum("packets").alias("packets"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(host_totals, allowMissingColumns=True).select(
        "dst_ip",
        "capture_date",
        "packets",
        hll_sketch_estimate("sketch").alias("approx_sources"),
    )


def heavy_hitter_endpoints(records: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the sources and destinations estimated to account for at least ``min_share`` of their side's packets.

    A single pass builds frequent-items sketches in each task, so endpoint rows are never shuffled. The sketches are
    merged in two stages so that no task has to merge them all.
    """
    max_items_tracked = lit(_TRACKED_ENDPOINTS)
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    return (
        records.unpivot([], list(SIDES), "side", "endpoint")
        .filter(isnotnull("endpoint"))
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("side", "merger")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("endpoint"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("side")
        .agg(
            F.sum("rows").alias("rows"),
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
        .select("side", "rows", inline(candidates).alias("endpoint", "approx_packets"))
        .filter(col("approx_packets") >= col("rows") * min_share)
        .drop("rows")
    )


def length_quantiles(
    packets: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate payload-size percentiles per sensor and flag group, as columns ``p50`` and so on."""
    quantiles = percentile_approx(
        "length", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_and_select(
            packets, isnotnull("length"), "sensor", "flag_group", "length"
        )
        .groupBy("sensor", "flag_group")
        .agg(count("*").alias("packets"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percent}": col("quantiles")[index]
                for index, percent in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
