"""Skew-aware joins and group aggregates that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from packetloom.storage.scratch import MaterializedFrame

# Broadcast threshold, measured as the size of the table's Parquet files.
BROADCAST_BYTES = 8 * 1024 * 1024
# A key is hot if it has at least this fraction of the rows, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: MaterializedFrame) -> bool:
    return table.folder.size() <= BROADCAST_BYTES


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches every hot key in ``df``, detected in one pass with bounded memory."""
    key_hash = xxhash64(*keys)
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_SHARE).first()[0]
    )
    in_list = ", ".join(f"{value}L" for value in hot_hashes)
    return (
        expr(f"xxhash64({', '.join(keys)}) IN ({in_list})")
        if hot_hashes
        else lit(False)
    )


class SaltedFacts:
    """The large side of a join, salted to distribute each hot key across all tasks.

    The salt is derived from the input partition ID, so it is deterministic across task retries.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        num_salts = shuffle_partitions(facts)
        is_hot = is_hot_key(facts, keys)
        self._join_keys = [*keys, "_salt"]
        self._salts_of_key = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        self.rows = facts.withColumn(
            "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        )

    def keep_partitioned(self) -> SaltedFacts:
        """Cache the facts partitioned and sorted by join key, so repeated joins shuffle only the lookup side."""
        partitioned = self.rows.repartition(
            shuffle_partitions(self.rows), *self._join_keys
        )
        self.rows = partitioned.sortWithinPartitions(*self._join_keys).persist()
        return self

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join with ``lookup``, replicating its hot-key rows for every salt value."""
        salted_lookup = lookup.withColumn("_salt", explode(self._salts_of_key))
        return self.rows.join(salted_lookup.hint("merge"), self._join_keys, how).drop(
            "_salt"
        )


def lookup_join(
    facts: DataFrame, lookup: MaterializedFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join with ``lookup``: a broadcast join if its measured size allows, otherwise a salted join."""
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup.rows), list(keys), how)
    return SaltedFacts(facts, keys).join(lookup.rows, how)


def with_group_max(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the per-group maximum of ``value`` as column ``name`` in one shuffle. Keys must be non-null.

    Regular groups use a window aggregate. Hot keys are salted and get their maximum from a broadcast join
    against one row per hot key.
    """
    is_hot = is_hot_key(df, keys)
    hot_maxima = df.filter(is_hot).groupBy(*keys).agg(F.max(value).alias("_hot_max"))
    return (
        df.withColumn("_salt", when(is_hot, spark_partition_id()))
        .withColumn(name, F.max(value).over(Window.partitionBy(*keys, "_salt")))
        .join(broadcast(hot_maxima), list(keys), "left")
        .select(*df.columns, greatest(name, "_hot_max").alias(name))
    )
