import math

import numpy as np
import pytest

from packetloom.llm import queries
from packetloom.llm.neighbours import PartitionIndex, recall
from packetloom.llm.partitioning import RouterTree, balanced_partition, neighbour_graph
from tests.comparison import assert_same_rows
from tests.tables import frame

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(rows, query_ids, k=10):
    vectors = dict(rows)
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(0, 4, (30, 12))[rng.integers(30, size=count)] + rng.normal(
        0, 1, (count, 12)
    )


def test_partitioning_is_balanced_with_low_edge_cut():
    points = make_clustered_vectors(2_000)
    graph = neighbour_graph(points, 10)
    labels = balanced_partition(points, graph, 10)
    assert 170 <= np.bincount(labels).min() <= np.bincount(labels).max() <= 230
    assert np.mean(labels[graph] != labels[:, None]) < 0.1


def test_high_recall_with_few_probes_despite_duplicate_vectors(spark):
    points = make_clustered_vectors(2_400) + 1e7
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    embeddings = frame(spark, VECTORS_SCHEMA, rows)
    index = PartitionIndex.build(embeddings, sample_size=1_000, block_values=3_000)
    query_vectors = embeddings.limit(300)
    ground_truth = index.search_exactly(query_vectors)
    assert_same_rows(ground_truth, brute_force_knn(rows, range(300)))
    assert index.rows.count() == len(rows) and index.probes <= index.router.parts / 3
    assert recall(index.search(query_vectors), ground_truth) >= 0.93


def test_builds_two_level_router_when_table_is_too_large_for_one_sample(spark):
    points = make_clustered_vectors(6_000)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    embeddings = frame(spark, VECTORS_SCHEMA, rows)
    index = PartitionIndex.build(embeddings, sample_size=600)
    assert isinstance(index.router, RouterTree) and index.router.parts > 2 * 600 // 48
    assert index.rows.count() == len(rows) and index.probes <= index.router.parts / 5
    ground_truth = {
        (row[0], row[2]) for row in brute_force_knn(rows, range(0, len(rows), 50))
    }
    neighbours = {
        (row.query_id, row.vec_id)
        for row in index.search(embeddings.filter("vec_id % 50 = 0")).collect()
    }
    assert len(neighbours) == len(ground_truth) and len(
        neighbours & ground_truth
    ) >= 0.93 * len(ground_truth)


@pytest.mark.usefixtures("as_at_scale")
def test_duplicate_vectors_return_lowest_ids_excluding_query_id(spark):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in (0, 0, 0, *range(1, 40))] + [
        (50, [1.0, 3.0]),
        (51, [1.0, 3.5]),
    ]
    embeddings = frame(spark, VECTORS_SCHEMA, rows)
    neighbours = PartitionIndex.build(embeddings).search(embeddings, k=4)
    assert_same_rows(neighbours, brute_force_knn(rows, dict(rows), k=4))


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (9, [2.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = frame(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS home"
    )
    expected = brute_force_knn([*valid_rows, (9, [2.0, 0.0])], [0, 3, 4, 5, 9])
    assert_same_rows(PartitionIndex.build(embeddings).search(embeddings), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = frame(spark, VECTORS_SCHEMA, rows)
    assert PartitionIndex.build(embeddings).search(embeddings).collect() == []


def test_recall_and_scores_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors = dict(
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_knn(list(vectors.items()), range(0, len(vectors), 100))
    }
    neighbours = queries.nearest_embeddings(spark, data_dir).collect()
    assert len(neighbours) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)
    assert all(
        math.isclose(row.score, math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in neighbours
    )
