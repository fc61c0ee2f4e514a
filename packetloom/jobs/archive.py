"""Tables and extracts derived from the packet record archive."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, percentile_approx, struct

from packetloom.functions.clock import MINUTE, floor_time, timestamp_ntz_literal
from packetloom.functions.columns import floor_div, zero_if_null
from packetloom.operators.hosts import sample_conversations
from packetloom.operators.packets import parse_packet_fields
from packetloom.operators.sketches import (
    daily_source_sketches,
    estimate_distinct_sources,
)
from packetloom.plans.projection import select_with_barrier
from packetloom.sources.tables import SCHEMAS
from packetloom.storage.exports import export_csv, export_parquet
from packetloom.storage.scratch import scratch_scope
from packetloom.storage.tables import BUCKETS_PER_DAY, SnapshotTable


def split_daily_loads(records: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield one named load per ``loaded_at`` date, oldest first, using filters that support predicate pushdown."""
    for (day,) in sorted(
        records.select(col("loaded_at").cast("date")).distinct().collect()
    ):
        day_start, day_end = (
            timestamp_ntz_literal(datetime.combine(day, bound))
            for bound in (time.min, time.max)
        )
        yield day.isoformat(), records.filter(
            col("loaded_at").between(day_start, day_end)
        )


class DatePartitionedPacketTable:
    """Catalog table ``name`` of parsed packets, partitioned by ``capture_date``, for SQL reporting."""

    SCHEMA = """
        packet_id BIGINT, sensor STRING, ts TIMESTAMP_NTZ, source STRING, destination STRING, flags STRING,
        flag_group STRING, length BIGINT, src_ip STRING, src_port INT, dst_ip STRING, dst_port INT,
        capture_date DATE"""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self._days = SnapshotTable(
            spark, folder, self.SCHEMA, "capture_date", BUCKETS_PER_DAY
        )

    def store(self, records: DataFrame) -> None:
        """Overwrite only the date partitions present in ``records``."""
        self._days.replace(parse_packet_fields(records))
        self.register()

    def register(self) -> None:
        """Register the table and its partitions. Call this first if the session has no persistent catalog."""
        self._days.root.make_folder()
        self.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({self.SCHEMA})"
            " USING parquet PARTITIONED BY (capture_date) LOCATION :location",
            location=str(self._days.root),
        )
        for day, (location,) in self._days.locations().items():
            partition = f"PARTITION (capture_date = '{day}')"
            self.sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {partition} LOCATION :at",
                at=location,
            )
            self.sql(
                f"ALTER TABLE IDENTIFIER(:table) {partition} SET LOCATION :at",
                at=location,
            )

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run SQL that references the table by name or as ``IDENTIFIER(:table)``. Date filters prune partitions."""
        return self.spark.sql(query, {"table": self.name, **parameters})


class KeyedPacketTable:
    """Table of the latest record for each ``packet_id``, maintained by upserts.

    Ids are assigned sequentially, so a load spans few id ranges. The table is partitioned by id range, and a merge
    reads and rewrites only the affected partitions. Unless given, ``ids_per_range`` is estimated from the first
    load: each range holds a sixteenth of that load, clamped to between a few hundred and a few million rows.
    """

    # Keep the latest record and break ties by the greatest values, so the result is independent of load order.
    PRECEDENCE = (
        "loaded_at",
        "length",
        "flags",
        "destination",
        "source",
        "time_of_day",
        "sensor",
        "capture_date",
    )
    _RANGES_PER_LOAD, _FEWEST_ROWS, _MOST_ROWS = 16, 1 << 8, 1 << 22

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_range: int | None = None
    ):
        self._table = SnapshotTable(
            spark, folder, f"{SCHEMAS['packet_records']}, id_range BIGINT", "id_range"
        )
        self._ids_per_range = self._table.notes.get("ids_per_range", ids_per_range)

    def merge(self, load_df: DataFrame) -> None:
        def get_latest_records(df: DataFrame) -> DataFrame:
            latest = df.groupBy("packet_id", "id_range").agg(
                F.max(struct(*self.PRECEDENCE)).alias("winner")
            )
            return latest.select("packet_id", "id_range", "winner.*")

        self._ids_per_range = self._ids_per_range or self._fitting_range(load_df)
        if not self._ids_per_range:
            return
        id_range = floor_div("packet_id", self._ids_per_range)
        self._table.merge(
            load_df.withColumn("id_range", id_range),
            get_latest_records,
            ids_per_range=self._ids_per_range,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("id_range")

    def _fitting_range(self, load_df: DataFrame) -> int | None:
        """Estimate range width from the interquartile range, so sparse ids get wide ranges and outliers are ignored."""
        row_count, quartiles = load_df.agg(
            count("*"), percentile_approx("packet_id", [0.25, 0.75], 100)
        ).first()
        if not row_count:
            return None
        ids_per_row = max(2 * (quartiles[1] - quartiles[0]) // row_count, 1)
        return min(
            ids_per_row
            * min(
                max(row_count // self._RANGES_PER_LOAD, self._FEWEST_ROWS),
                self._MOST_ROWS,
            ),
            1 << 62,
        )


class MinuteTotals:
    """Traffic totals per sensor and minute, updated incrementally. A merge rewrites only the affected date partitions.

    Partial aggregates are stored per load, so they can be replaced if that load gains rows.
    """

    SCHEMA = """
        sensor STRING, minute TIMESTAMP_NTZ, packets BIGINT, bytes BIGINT, max_length BIGINT, load STRING,
        capture_date DATE"""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = SnapshotTable(spark, folder, self.SCHEMA, "capture_date")

    def merge(self, name: str, load_df: DataFrame) -> None:
        """Upsert the totals for the load called ``name``. This is a no-op unless its row count has increased."""
        load_sizes = self._table.notes.get("load_sizes", {})
        row_count = load_df.count()
        if row_count <= load_sizes.get(name, 0):
            return

        def replace_load_totals(df: DataFrame) -> DataFrame:
            """Recompute this load's totals from the incoming rows, whose ``load`` column is still null."""
            totals = _aggregate_minute_totals(
                df.filter(~col("load").eqNullSafe(name)), "capture_date", "load"
            )
            return select_with_barrier(totals.fillna({"load": name}), "*").filter(
                isnotnull("minute")
            )

        packet_metrics = parse_packet_fields(load_df).select(
            "capture_date",
            "sensor",
            floor_time("ts", MINUTE).alias("minute"),
            lit(1).alias("packets"),
            zero_if_null("length").alias("bytes"),
            col("length").alias("max_length"),
            lit(None).cast("string").alias("load"),
        )
        self._table.merge(
            packet_metrics,
            replace_load_totals,
            load_sizes={**load_sizes, name: row_count},
        )

    def read(self) -> DataFrame:
        return _aggregate_minute_totals(self._table.read())


def _aggregate_minute_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in ("packets", "bytes"))
    return df.groupBy(*group_cols, "sensor", "minute").agg(
        *sums, F.max("max_length").alias("max_length")
    )


class SourceSketches:
    """Bounded-size sketches per host and day, used to estimate distinct source counts over any set of days."""

    SCHEMA = "dst_ip STRING, capture_date DATE, packets BIGINT, sketch BINARY"

    def __init__(self, spark: SparkSession, folder: str):
        self._days = SnapshotTable(spark, folder, self.SCHEMA, "capture_date")

    def store(self, records: DataFrame) -> None:
        """Overwrite the sketches for the dates present in ``records``."""
        self._days.replace(daily_source_sketches(parse_packet_fields(records)))

    def estimates(self) -> DataFrame:
        return estimate_distinct_sources(self._days.read())


def export_packets_csv(records: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite ``<output_folder>/packets`` with CSV files of every record's destination, source and time."""
    return export_csv(
        records.selectExpr("destination", "source", "time_of_day AS time"),
        output_folder,
        "packets",
    )


@scratch_scope()
def export_conversation_sample(
    records: DataFrame, output_folder: str, fraction: float = 0.1
) -> DataFrame:
    """Overwrite ``<output_folder>/extract`` with all records from a sampled ``fraction`` of the conversations."""
    return export_parquet(
        sample_conversations(records, fraction), output_folder, "extract"
    )
