"""Forward as-of join that matches each request to its next response without generating all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, sequence

from packetloom.functions.clock import period_index, interval_seconds
from packetloom.plans.projection import select_with_barrier


def asof_join_forward(
    events: DataFrame, keys: Sequence[str], tolerance_seconds: int
) -> DataFrame:
    """Return each request in ``events`` with the first ``answer`` 0 to ``tolerance_seconds`` later, or null.

    ``events`` has the join keys, ``ts`` and ``answer``. For requests ``answer`` is null; for responses it is a struct
    that starts with ``ts`` and a tie-breaker. One response may match several requests.

    Each key's events are bucketed into periods of ``tolerance_seconds``, and responses are replicated to the preceding
    period. Events in the same microsecond are aggregated before the shuffle, which bounds every window partition.
    """
    events = select_with_barrier(events, "*")
    is_request = col("answer").isNull()
    period = period_index("ts", tolerance_seconds)
    latest_first_window = Window.partitionBy(*keys, "_period").orderBy(desc("ts"))
    matches = (
        events.withColumn(
            "_period", explode(sequence(period - (~is_request).cast("long"), period))
        )
        .groupBy(*keys, "_period", "ts")
        .agg(F.max(is_request).alias("_asked"), F.min("answer").alias("answer"))
        .withColumn("answer", F.min("answer").over(latest_first_window))
        .filter(
            col("_asked")
            & (col("answer.ts") <= col("ts") + interval_seconds(tolerance_seconds))
        )
        .select(*keys, "ts", "answer")
    )
    # Both sides of this join are shuffled, so adaptive query execution can split partitions skewed by a hot timestamp.
    return events.filter(is_request).drop("answer").join(matches, [*keys, "ts"], "left")
