"""Distributed connected components for graphs with 64-bit node IDs."""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, min_by

from packetloom.plans.runs import Batches
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import MaterializedFrame, scratch_scope, store
from packetloom.storage.shipping import ship_package

# Arrow batches have 10,000 rows by default, so a task holds at most two million edges at a time.
_BATCHES_PER_SUBGRAPH = 200
# Target input per task, in Parquet file bytes. Larger partitions let a task contract more edges locally.
_BYTES_PER_TASK = 8 * 1024 * 1024
# Multiplying by an odd number permutes the 64-bit integers, so there are no collisions.
_SCRAMBLER = 0x2545F4914F6CDD1D


def connected_components(input_edges: DataFrame) -> MaterializedFrame:
    """Label each ``node`` of the (``src``, ``dst``) edges with ``component`` (minimum node ID) and ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): neighbours merge until no edges remain. The graph
    shrinks by a constant factor per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    ship_package(input_edges.sparkSession)
    with scratch_scope() as scratch:
        edges, levels = store(_to_undirected_edges(input_edges)), []
        for seed in itertools.count():
            levels.append(store(_choose_representatives(edges, seed)))
            contracted_edges = _map_to_representatives(
                _map_to_representatives(edges.rows, "src", levels[-1]),
                "dst",
                levels[-1],
            )
            previous_edges, edges = edges, store(
                _to_undirected_edges(contracted_edges.filter(col("src") != col("dst")))
            )
            previous_edges.release()
            if edges.rows.isEmpty():
                break

        nodes = levels[0].rows.toDF("member", "group")
        for representatives in levels[1:]:
            nodes = store(_map_to_representatives(nodes, "group", representatives)).rows
        components = nodes.groupBy("group").agg(
            F.min("member").alias("component"), count("*").alias("component_size")
        )
        labelled_nodes = lookup_join(nodes, store(components), ["group"])
        return scratch.keep(
            store(
                labelled_nodes.select(
                    col("member").alias("node"), "component", "component_size"
                )
            )
        )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _choose_representatives(edges: MaterializedFrame, seed: int) -> DataFrame:
    """Map each node to the node of lowest pseudo-random rank that any task finds it connected to."""
    return (
        edges.rows.coalesce(1 + edges.folder.size() // _BYTES_PER_TASK)
        .mapInArrow(
            partial(_local_representatives, seed=seed),
            "node BIGINT, leader BIGINT, rank BIGINT",
        )
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _map_to_representatives(
    df: DataFrame, node_col: str, representatives: MaterializedFrame
) -> DataFrame:
    joined = lookup_join(
        df.withColumnRenamed(node_col, "node"), representatives, ["node"], "left"
    )
    return joined.withColumn(node_col, coalesce("leader", "node")).drop(
        "node", "leader"
    )


def _local_representatives(edges: Batches, seed: int) -> Batches:
    """Yield each ``node`` with its ``leader``, the node of lowest pseudo-random ``rank`` in its local component."""
    while batches := list(itertools.islice(edges, _BATCHES_PER_SUBGRAPH)):
        subgraph = pa.Table.from_batches(batches)
        nodes = np.concatenate([subgraph["src"], subgraph["dst"]])
        node_hashes = nodes.view(np.uint64) * np.uint64(
            pow(_SCRAMBLER, seed + 1, 2**64)
        )
        ranks, first_indices, endpoints = np.unique(
            node_hashes.view(np.int64), return_index=True, return_inverse=True
        )
        nodes = nodes[first_indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(ranks))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
        )
