"""Approximate nearest-neighbour search using learned partitions.

Routers (see ``partitioning``) are fitted on bounded samples and assign every row to one partition. A query probes
its most probable partitions, whose rows are ranked by exact Euclidean distance. Partitions and their queries are
both split into blocks of bounded size, so a hot partition is spread over many tasks. When many rows have the same
vector, only those that can win the tie-break are compared with the queries.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    dense_rank,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
)

from packetloom.functions.columns import named
from packetloom.llm.batches import sizes_to_offsets
from packetloom.llm.columns import array_literal, hash_fraction
from packetloom.llm.partitioning import Router, RouterTree
from packetloom.plans.runs import Batches
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import scratch_scope, store
from packetloom.storage.shipping import ship_package

# Approximate number of vector components per block (8 MB).
BLOCK_VALUES = 1 << 20
_DISTANCES_PER_BATCH = 1 << 21
_MIN_SAMPLES_PER_PARTITION = 48
_NEIGHBOUR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, home INT"

Routing = Router | RouterTree


def select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Select ``id``, ``vector`` as doubles and its ``width`` from rows with an id and a finite, non-zero vector."""
    values = named(vector).cast("array<double>")
    is_finite = forall(values, lambda value: (F.abs(value) < math.inf).eqNullSafe(True))
    is_valid = (
        is_finite & exists(values, lambda value: value != 0) & isnotnull(named(vec_id))
    )
    return (
        df.filter(is_valid)
        .select(named(vec_id).cast("long"), values, size(values))
        .toDF("id", "vector", "width")
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int
) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _to_router_input(
    router: Routing, vectors: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return _to_padded_matrix(vectors, router.width)[:, : router.width]


def _assign_partition(router: Routing) -> Column:
    def predict_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(router.homes(_to_router_input(router, vectors)), pa.int32())

    return arrow_udf(predict_partition, "INT")("vector")


def _rank_partitions(
    router: Routing, vectors: pa.Array | pa.ChunkedArray
) -> Iterator[np.ndarray]:
    """For each vector, yield all partition ids in descending order of probability."""
    points = _to_router_input(router, vectors)
    batch_size = max(_DISTANCES_PER_BATCH // router.parts, 1)
    for start in range(0, len(points), batch_size):
        yield from np.argsort(
            -router.log_chances(points[start : start + batch_size]),
            axis=1,
            kind="stable",
        )


def _select_probe_partitions(
    router: Routing, num_probes: int, sizes: np.ndarray, min_rows: int
) -> Column:
    """Select a vector's ``num_probes`` most probable partitions, adding more until they hold ``min_rows`` in total."""

    def route(vectors: pa.Array) -> pa.Array:
        probes = [
            ranking[
                : max(
                    num_probes, np.searchsorted(np.cumsum(sizes[ranking]), min_rows) + 1
                )
            ].astype(np.int32)
            for ranking in _rank_partitions(router, vectors)
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, probes))).astype(np.int32),
            np.concatenate(probes),
        )

    return arrow_udf(route, "ARRAY<INT>")("vector")


def _nearest_in_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows. A matrix product prefilters candidates, allowing for rounding error."""
    points = _to_padded_matrix(rows["vector"], 1)
    query_vectors = _to_padded_matrix(queries["vector"], points.shape[1])
    points = np.pad(points, ((0, 0), (0, query_vectors.shape[1] - points.shape[1])))
    ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    sq_norms = (points**2).sum(axis=1)
    tolerance = 8 * (points.shape[1] + 2) * np.finfo(float).eps
    indices = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    counts = np.zeros(len(query_vectors), np.int64)
    batch_size = max(_DISTANCES_PER_BATCH // max(len(points), 1), 1)
    for start in range(0, len(query_vectors) if len(points) else 0, batch_size):
        batch = query_vectors[start : start + batch_size]
        is_self = query_ids[start : start + batch_size, None] == ids
        sq_norm_sums = sq_norms + (batch**2).sum(axis=1)[:, None]
        approx_sq_dists = sq_norm_sums - 2 * batch @ points.T
        upper_bounds = np.where(
            is_self, np.inf, approx_sq_dists + tolerance * sq_norm_sums
        )
        cutoffs = np.partition(upper_bounds, min(k, len(points)) - 1, axis=1)[
            :, min(k, len(points)) - 1, None
        ]
        for query, is_candidate in enumerate(
            ~(approx_sq_dists - tolerance * sq_norm_sums > cutoffs) & ~is_self, start
        ):
            candidates = np.flatnonzero(is_candidate)
            distances = np.sqrt(
                ((points[candidates] - query_vectors[query]) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((ids[candidates], distances))[:k]
            indices.append(candidates[top_k])
            scores.append(distances[top_k])
            counts[query] = len(top_k)
    neighbours = rows.select(["id", "home"]).take(np.concatenate(indices))
    columns = [
        np.repeat(query_ids, counts),
        neighbours["id"],
        np.concatenate(scores),
        neighbours["home"],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "home"])


def _block_counts(df: DataFrame, partitions: int, block_values: int) -> Column:
    """Return a column with the number of blocks that ``df`` needs for the row's ``partition``."""
    sizes = dict(df.groupBy("partition").agg(F.sum("width")).collect())
    counts = [
        -(-sizes.get(partition, 0) // block_values) for partition in range(partitions)
    ]
    return array_literal(counts, "INT")[col("partition")]


def _find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, partitions: int, k: int, block_values: int
) -> DataFrame:
    """Return each query's ``k`` nearest rows within the partitions it probes."""
    row_blocks, query_blocks = (
        _block_counts(df, partitions, block_values) for df in (rows, queries)
    )

    def group_by_block_pair(
        df: DataFrame, own_blocks: tuple[str, Column], other_blocks: tuple[str, Column]
    ):
        other_block_ids = explode(sequence(lit(0), other_blocks[1] - 1))
        salted = df.filter(other_blocks[1] > 0).withColumn(
            own_blocks[0], pmod(F.hash("id", "vector"), own_blocks[1])
        )
        return salted.withColumn(other_blocks[0], other_block_ids).groupBy(
            "partition", "row_block", "query_block"
        )

    blocks = ("row_block", row_blocks), ("query_block", query_blocks)
    block_pairs = group_by_block_pair(rows, *blocks).cogroup(
        group_by_block_pair(queries, *reversed(blocks))
    )
    candidates = block_pairs.applyInArrow(
        lambda row_block, query_block: _nearest_in_block(row_block, query_block, k),
        _NEIGHBOUR_SCHEMA,
    )
    return _ranked(candidates, k)


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark also applies the limit in each task, before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "home"
    ).filter(col("rank") <= k)


def _prune_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among any query's ``k`` nearest neighbours.

    Identical vectors tie on distance, so only their ``k`` smallest ids qualify, plus one more in case one of those
    is the query's own id.
    """
    frequent_hashes = store(
        rows.groupBy("vector_hash").count().filter(col("count") > k + 1)
    )
    if frequent_hashes.rows.isEmpty():
        return rows
    joined = lookup_join(rows, frequent_hashes, ["vector_hash"], "left")
    id_rank = dense_rank().over(
        Window.partitionBy("vector_hash", "vector").orderBy("id")
    )
    top_ranked = (
        joined.filter(isnotnull("count"))
        .withColumn("turn", id_rank)
        .filter(col("turn") <= k + 1)
    )
    return (
        joined.filter(isnull("count"))
        .select(rows.columns)
        .union(store(top_ranked.select(rows.columns)).rows)
    )


@scratch_scope()
def _fit_region_routers(
    usable: DataFrame, total: int, top: Router, partitions: int, sample_size: int
) -> RouterTree:
    """Allocate partitions to regions by size, and fit each region's router in a task on that region's own sample."""
    sampled = (
        usable.filter(hash_fraction("vector", seed=1) < top.parts * sample_size / total)
        .select("vector")
        .distinct()
    )
    sampled = store(sampled.withColumn("region", _assign_partition(top))).rows
    counts = dict(sampled.groupBy("region").count().collect())
    sizes = [counts.get(region, 0) for region in range(top.parts)]
    is_sampled = (
        hash_fraction("vector", seed=2) * array_literal(sizes, "BIGINT")[col("region")]
        < sample_size
    )

    def fit_region(rows: pa.Table) -> pa.Table:
        region = rows["region"][0].as_py()
        sample = _to_padded_matrix(rows["vector"], top.width)[:, : top.width]
        sample = np.unique(sample, axis=0)
        num_parts = max(
            min(
                round(partitions * sizes[region] / sum(sizes)),
                len(sample) // _MIN_SAMPLES_PER_PARTITION,
            ),
            1,
        )
        return pa.table(
            {
                "region": rows["region"][:1],
                "router": [pickle.dumps(Router.learn(sample, num_parts))],
            }
        )

    fitted = (
        sampled.filter(is_sampled)
        .groupBy("region")
        .applyInArrow(fit_region, "region INT, router BINARY")
        .collect()
    )
    routers = {row.region: pickle.loads(row.router) for row in fitted}
    fallback = Router.learn(top.centre[None], 1)
    return RouterTree(
        top, [routers.get(region, fallback) for region in range(top.parts)]
    )


def _sample_by_hash(df: DataFrame, total: int, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``total`` rows by hash. The filter stops each task from emitting that many."""
    sort_key = hash_fraction(struct("id", "vector"), seed)
    return (
        df.select("id", "vector")
        .filter(sort_key * total < 1.1 * max_rows + 100)
        .orderBy(sort_key)
        .limit(max_rows)
    )


def _fit_routing(usable: DataFrame, sample_size: int) -> Routing:
    """Fit a router targeting ``sqrt(row count) / 2`` partitions, using two levels if one sample is too small."""
    total = usable.count()
    sampled = _sample_by_hash(usable, total, sample_size, seed=0).toArrow()
    if not len(sampled):
        return Router.learn(np.zeros((1, 1)), 1)
    sample = np.unique(_to_padded_matrix(sampled["vector"], 1), axis=0)
    target_parts = max(round(math.sqrt(total) / 2), 1)
    max_parts = max(len(sample) // _MIN_SAMPLES_PER_PARTITION, 1)
    if target_parts <= max_parts or total <= sample_size:
        return Router.learn(sample, min(target_parts, max_parts))
    top = Router.learn(sample, min(math.ceil(math.sqrt(target_parts)), max_parts))
    return _fit_region_routers(usable, total, top, target_parts, sample_size)


@dataclass(frozen=True)
class PartitionIndex:
    """An index of valid rows by partition (``home``), with the number of ``probes`` that achieved ``measured_recall``.

    Rows with a null id, and vectors that are null, all zero or contain a null or non-finite component, are excluded
    from both the index and the queries. Shorter vectors are zero-padded. Duplicate rows are separate candidates.
    Other input columns are not read.
    """

    rows: DataFrame
    router: Routing
    probes: int
    measured_recall: float
    block_values: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        sample_size: int = 12_000,
        target_recall: float = 0.97,
        k: int = 10,
        trial_queries: int = 300,
        block_values: int = BLOCK_VALUES,
    ) -> PartitionIndex:
        """Fit each router on about ``sample_size`` vectors, sampled by hash, and index every row.

        The target partition count is ``sqrt(row count) / 2``. A router needs 48 sampled vectors per partition, so
        the default supports 62,500 partitions, or 15 billion rows. ``trial_queries`` rows are searched by brute
        force against all rows to find the fewest probes whose recall at ``k`` reaches ``target_recall``.
        """
        ship_package(embeddings.sparkSession)
        valid_rows = select_valid_vectors(embeddings, vec_id, vector)
        router = _fit_routing(valid_rows, sample_size)
        rows = store(
            valid_rows.withColumns(
                {"home": _assign_partition(router), "vector_hash": xxhash64("vector")}
            )
        ).rows
        return cls(rows, router, router.parts, 1.0, block_values)._tuned(
            target_recall, k, trial_queries
        )

    def _tuned(
        self, target_recall: float, k: int, trial_queries: int
    ) -> PartitionIndex:
        """Tune the probe count. The few trial queries are sent to every task to avoid shuffling the indexed rows."""
        sampled = _sample_by_hash(self.rows, self.rows.count(), trial_queries, seed=3)
        queries = sampled.groupBy("id").agg(F.min("vector").alias("vector")).toArrow()
        if not len(queries):
            return self

        def search_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield from _nearest_in_block(pa.table(batch), queries, k).to_batches()

        ground_truth = _ranked(
            self.rows.select("id", "vector", "home").mapInArrow(
                search_batches, _NEIGHBOUR_SCHEMA
            ),
            k,
        ).toArrow()
        if not len(ground_truth):
            return self
        query_ids = ground_truth["query_id"].to_numpy()
        partition_ids = ground_truth["home"].to_numpy()
        rankings = zip(
            queries["id"].to_pylist(), _rank_partitions(self.router, queries["vector"])
        )
        required_probes = np.concatenate(
            [
                np.argsort(ranking)[partition_ids[query_ids == query_id]] + 1
                for query_id, ranking in rankings
            ]
        )
        probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
        return replace(
            self,
            probes=probes,
            measured_recall=float(np.mean(required_probes <= probes)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go to the
        smaller id. Rows with the query's own id are excluded, and queries are deduplicated. A query whose partitions
        hold too few rows probes additional ones, so it gets ``k`` results if that many exist.
        """
        rows = _prune_duplicate_vectors(self.rows, k).withColumn(
            "partition", col("home")
        )
        counts = dict(rows.groupBy("partition").count().collect())
        sizes = np.array(
            [counts.get(partition, 0) for partition in range(self.router.parts)]
        )
        valid_queries = select_valid_vectors(queries, vec_id, vector).distinct()
        routed = store(
            valid_queries.withColumn(
                "partition",
                _select_probe_partitions(self.router, self.probes, sizes, k + 1),
            )
        ).rows
        query_probes = routed.withColumn("partition", explode("partition"))
        return _find_nearest_neighbours(
            rows, query_probes, self.router.parts, k, self.block_values
        ).drop("home")

    def search_exactly(
        self,
        queries: DataFrame,
        k: int = 10,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Like ``search``, but run a blockwise brute-force search over all rows."""
        inputs = (
            _prune_duplicate_vectors(self.rows, k),
            store(select_valid_vectors(queries, vec_id, vector).distinct()).rows,
        )
        rows, valid_queries = (df.withColumn("partition", lit(0)) for df in inputs)
        return _find_nearest_neighbours(
            rows, valid_queries, 1, k, self.block_values
        ).drop("home")


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        results.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return joined.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[
        0
    ]
