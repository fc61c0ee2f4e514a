"""Sessionise events or spans using an inactivity gap."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from packetloom.functions.clock import period_index, interval_seconds

Measures = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Measures,
    stretch: int | None = None,
) -> DataFrame:
    """Merge each key's ``first_ts``-to-``last_ts`` spans that are at most ``gap_seconds`` apart.

    ``measures`` maps each additional column to its aggregate function. The result has the same columns as the
    input, so stored sessions can be merged incrementally with new events.

    Spans that start in the same ``gap_seconds``-wide period always share a session and are pre-aggregated before the
    shuffle, so even a hot key contributes at most one row per period to its window. For keys that stay active for
    months, set ``stretch`` to first merge within time buckets of that many seconds in parallel.
    """
    agg_exprs = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    agg_exprs += [aggregate(name).alias(name) for name, aggregate in measures.items()]

    def merge_into_sessions(df: DataFrame, *partition_cols: str) -> DataFrame:
        ordered_window = Window.partitionBy(*partition_cols).orderBy("first_ts")
        max_previous_end = F.max("last_ts").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "_break",
                col("first_ts") > max_previous_end + interval_seconds(gap_seconds),
            )
            .withColumn("_session", count_if("_break").over(ordered_window))
            .groupBy(*partition_cols, "_session")
            .agg(*agg_exprs)
        )

    spans = spans.groupBy(
        *keys, period_index("first_ts", gap_seconds).alias("_period")
    ).agg(*agg_exprs)
    if stretch:
        spans = merge_into_sessions(
            spans.withColumn("_stretch", period_index("first_ts", stretch)),
            *keys,
            "_stretch",
        )
    return merge_into_sessions(spans, *keys).drop("_session")
