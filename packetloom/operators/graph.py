"""Graph algorithms over network hosts.

Host addresses are encoded as order-preserving longs. Iterations start from tables materialized in shared storage,
so recovering from executor loss is cheap. Every join either broadcasts a side of measured size or salts hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from packetloom.functions.clock import epoch_micros, from_epoch_micros
from packetloom.functions.columns import all_not_null
from packetloom.functions.packet_fields import encode_address, decode_address
from packetloom.operators.subgraphs import carrying_contacts
from packetloom.plans.components import connected_components
from packetloom.plans.projection import select_with_barrier
from packetloom.plans.skew import SaltedFacts, fits_broadcast, lookup_join
from packetloom.storage.scratch import MaterializedFrame, scratch_scope, store
from packetloom.storage.shipping import ship_package

# Sentinel key that no address encodes to. In PageRank it is a virtual node holding the base score of all hosts.
_EVERYONE = 0
_ITERATIONS_PER_TABLE = 5
_CONTACTS_PER_STRETCH = 1 << 21


def _build_edges(packets: DataFrame, *columns: Column) -> DataFrame:
    edges = select_with_barrier(
        packets,
        encode_address("src_ip").alias("src"),
        encode_address("dst_ip").alias("dst"),
        *columns,
    )
    return edges.filter(all_not_null(*edges.columns))


def host_components(packets: DataFrame) -> DataFrame:
    """Label each host with the lowest address in its connected component and the size of that component."""
    return connected_components(_build_edges(packets)).rows.select(
        decode_address("node").alias("host"),
        decode_address("component").alias("component"),
        "component_size",
    )


def host_pagerank(
    packets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over connection attempts (SYNs). Dangling hosts distribute their score across all hosts.

    Each score is split into a shared base score, held by a virtual node, and the contributions from the host's
    incoming edges. Teleportation and dangling hosts become ordinary edges of that node, so an iteration is one join
    and one sum with no global aggregation. Hosts with no incoming edges are excluded from the iteration entirely.
    """
    syn_edges = _build_edges(packets.filter(col("flags") == "S"))
    edges = store(syn_edges.filter(col("src") != col("dst")).distinct()).rows
    hosts = store(
        edges.select(posexplode(array("dst", "src")).alias("opens", "src"))
        .groupBy("src")
        .agg(
            F.sum("opens").alias("out_degree"), (F.min("opens") == 0).alias("is_called")
        )
    )
    host_count = max(hosts.rows.count(), 1)
    virtual_node = lit(_EVERYONE).cast("long")

    host_edges = lookup_join(edges, hosts, ["src"]).withColumn(
        "weight", damping / col("out_degree")
    )
    virtual_edges = hosts.rows.withColumns(
        {
            "dst": virtual_node,
            "weight": when(col("out_degree") == 0, damping / host_count).otherwise(0.0),
        }
    )
    sources = when(
        col("is_called") & (col("weight") > 0), array(virtual_node, "src")
    ).otherwise(array(virtual_node))
    weights = store(
        host_edges.unionByName(virtual_edges)
        .withColumn("src", explode(sources))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )

    initial_scores = packets.sparkSession.range(1).select(
        virtual_node.alias("src"), lit(1 / host_count).alias("part")
    )
    partial_scores = _propagate_scores(
        initial_scores, weights, (1 - damping) / host_count, iterations
    )
    base_score = (
        partial_scores.filter(col("src") == virtual_node).select("part").scalar()
    )
    return hosts.rows.join(partial_scores, "src", "left").select(
        decode_address("src").alias("host"),
        (base_score + coalesce("part", lit(0.0))).alias("score"),
    )


def _propagate_scores(
    scores: DataFrame, weights: MaterializedFrame, teleport: float, iterations: int
) -> DataFrame:
    salted_weights = (
        None
        if fits_broadcast(weights)
        else SaltedFacts(weights.rows, ["src"]).keep_partitioned()
    )
    new_score = F.sum(col("part") * col("weight")) + when(
        col("dst") == _EVERYONE, teleport
    ).otherwise(0.0)
    for iteration in range(1, iterations + 1):
        contributions = (
            salted_weights.join(scores)
            if salted_weights
            else scores.join(broadcast(weights.rows), "src")
        )
        scores = contributions.groupBy("dst").agg(new_score).toDF("src", "part")
        if iteration % _ITERATIONS_PER_TABLE == 0 or iteration == iterations:
            scores = store(scores).rows
    if salted_weights:
        salted_weights.rows.unpersist()
    return scores


def compromise_reach(packets: DataFrame, origin: str) -> DataFrame:
    """Find each host's earliest arrival time and predecessor on time-ordered connection paths from ``origin``.

    Contacts are range-partitioned by time, with the partition ID in ``stretch``. Each iteration routes hosts whose
    arrival time just improved to the partitions where they have later contacts, and reads only those. A task
    traverses its whole partition at once, so the iteration count is bounded by both the number of partitions and
    the number of hops in the longest path.
    """
    ship_package(packets.sparkSession)
    origin_key = encode_address(lit(origin))
    with scratch_scope() as scratch:
        contacts = _build_edges(
            packets.filter(col("flags") == "S"), epoch_micros("ts").alias("at")
        )
        contacts = store(
            contacts.filter(~col("dst").isin(col("src"), origin_key)).distinct()
        ).rows
        partitioned_df = contacts.repartitionByRange(
            1 + contacts.count() // _CONTACTS_PER_STRETCH, "at", "src", "dst"
        )
        contacts = store(
            partitioned_df.withColumn("stretch", spark_partition_id())
        ).rows
        senders = store(
            contacts.groupBy("stretch", "src").agg(F.max("at").alias("last_at"))
        ).rows

        known, frontier = None, senders.filter(col("src") == origin_key).withColumn(
            "reached", lit(-(2**63))
        )
        while True:
            with scratch_scope() as iteration_scope:
                if known:
                    improved = store(
                        known.rows.filter("improved").selectExpr(
                            "dst AS src", "at AS reached", "found_in"
                        )
                    )
                    frontier = lookup_join(senders, improved, ["src"]).filter(
                        "last_at > reached AND stretch > found_in"
                    )
                materialized_frontier = store(frontier).rows
                stretches = [
                    row.stretch
                    for row in materialized_frontier.select("stretch")
                    .distinct()
                    .collect()
                ]
                if known and not stretches:
                    break
                previous, known = known, iteration_scope.keep(
                    _first_contacts(contacts, stretches, materialized_frontier, known)
                )
            if previous:
                previous.release()
        scratch.keep(known)
    return known.rows.select(
        decode_address("dst").alias("host"),
        from_epoch_micros("at").alias("reached_at"),
        decode_address("src").alias("via"),
    )


def _first_contacts(
    contacts: DataFrame,
    stretches: list[int],
    frontier: DataFrame,
    known: MaterializedFrame | None,
) -> MaterializedFrame:
    """Return the earliest contact, new or ``known``, that reaches each host, its partition and an ``improved`` flag."""
    partition_filter = expr(f"stretch IN ({', '.join(map(str, stretches or [-1]))})")
    candidates = (
        contacts.filter(partition_filter)
        .groupBy("stretch")
        .cogroup(frontier.groupBy("stretch"))
        .applyInArrow(
            carrying_contacts, "src BIGINT, dst BIGINT, at BIGINT, stretch INT"
        )
        .withColumn("before", lit(None).cast("long"))
    )
    if known:
        candidates = candidates.union(
            known.rows.select("src", "dst", "at", "found_in", "at")
        )
    earliest_contact = F.min(struct("at", "src", col("stretch").alias("found_in")))
    return store(
        candidates.groupBy("dst")
        .agg(earliest_contact.alias("first"), F.min("before").alias("before"))
        .select(
            "dst",
            "first.*",
            (~col("first.at").eqNullSafe(col("before"))).alias("improved"),
        )
    )
