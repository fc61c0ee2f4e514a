import math
import random

import numpy as np
import pyarrow as pa
import pytest

from packetloom.llm import queries
from packetloom.llm.minhash import MinHash, Words
from packetloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_duplicate_clusters,
    mutate_words,
    generate_text,
)
from tests.tables import frame


def make_numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def make_near_duplicate_docs(shingle_size):
    """Return documents that exercise near-duplicate clustering.

    Includes a large group of exact duplicates, variants near the similarity threshold, a chain of transitive
    matches, and pairs with Jaccard similarity at and just below 0.8.
    """
    base = generate_text(1, 60 * shingle_size)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(2, 80)] * 60,
        *(mutate_words(base, 1 + n % 9, n) for n in range(70)),
    ]
    texts += [make_numbered_words(8 * n, 100) for n in range(25)]
    texts += [
        make_numbered_words(start, shingles + shingle_size - 1)
        for start, shingles in ((1000, 100), (1000, 80))
    ]
    texts += [
        make_numbered_words(start, shingles + shingle_size - 1)
        for start, shingles in ((2000, 100), (2000, 79))
    ]
    texts += [
        generate_text(3, 20_000),
        mutate_words(generate_text(3, 20_000), 50, 1),
        generate_text(3, 10_000) + " " + generate_text(4, 10_000),
    ]
    return list(zip(random.Random(0).sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize(
    ("size", "cell_words"), [(2, 1 << 21), (5, 1 << 21), (2, 4_000)]
)
def test_clusters_match_brute_force(spark, size, cell_words):
    docs = make_near_duplicate_docs(size)
    clusters = near_duplicate_classes(
        frame(spark, DOCS_SCHEMA, docs), MinHash(size), cell_words=cell_words
    )
    assert_same_rows(
        clusters.drop("text_hash"), brute_force_duplicate_clusters(docs, size)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_clusters_match_brute_force_without_broadcast_joins(spark):
    docs = make_near_duplicate_docs(5)
    clusters = near_duplicate_classes(frame(spark, DOCS_SCHEMA, docs), cell_words=3_000)
    assert_same_rows(
        clusters.drop("text_hash"), brute_force_duplicate_clusters(docs, 5)
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)

    def passes_pruning(start, overlap):
        texts = pa.array(
            [make_numbered_words(start, 100), make_numbered_words(start, overlap)]
        )
        signatures = minhash.signatures(Words(texts).hashed_shingles(1))
        return len(minhash.survivors(signatures[0], signatures, np.array([1])))

    assert all(passes_pruning(100 * n, 80) for n in range(300))
    assert not any(passes_pruning(100 * n, 55) for n in range(300))


def test_false_negative_rate_is_bounded_by_miss_probability():
    minhash = MinHash(miss_probability=1e-3)
    banding_miss_rate = (1 - 0.8**minhash.band_size) ** minhash.bands
    pruning_miss_rate = sum(
        math.comb(num_hashes, matches) * 0.8**matches * 0.2 ** (num_hashes - matches)
        for num_hashes, min_matches in minhash.least_matches.items()
        for matches in range(min_matches)
    )
    assert 1e-4 < banding_miss_rate + pruning_miss_rate <= 1e-3


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    expected = [
        (1, text, "a", 1),
        (5, other, None, 2),
        (7, None, "c", 3),
        (8, "", "d", 4),
        (None, text, "e", 5),
    ]
    duplicates = [
        (2, mutate_words(text, 1, 1), "f", 6),
        (5, other, None, 2),
        (5, text.upper(), "g", 7),
    ]
    docs = frame(
        spark,
        "doc_id BIGINT, text STRING, kept STRING, count INT",
        expected + duplicates,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated, expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(frame(spark, DOCS_SCHEMA, [])).collect() == []


def test_clusters_match_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs = list(
        map(
            tuple,
            queries.read_corpus_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir),
        brute_force_duplicate_clusters(docs, 2),
    )
