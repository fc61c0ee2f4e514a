import pytest
from pyspark.sql.functions import col, lit

from packetloom.llm.fingerprints import (
    containment,
    fingerprint,
    format_fingerprint,
    merge,
    merge_sketches_by,
    with_fingerprints,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, get_shingles
from tests.tables import frame
from tests.test_plans import get_query_plan

PAIRS_SCHEMA = "left STRING, right STRING"


def get_pair_fingerprints():
    return fingerprint(col("left")), fingerprint(col("right"))


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3_000), "a b c d e " * 50]
    text_col = col("text")
    result = frame(spark, DOCS_SCHEMA, enumerate(texts)).select(
        text_col, fingerprint(text_col, fraction=1), fingerprint(text_col)
    )
    for text, full, scaled in result.collect():
        assert len(full.sketch) == len(get_shingles(text, 5))
        assert scaled.sketch == [
            value for value in full.sketch if value < -(2**63) + 2**61
        ]
        assert scaled.spare == full.sketch[len(scaled.sketch) : 16] and full.spare == []


def test_estimates_containment_for_documents_of_very_different_sizes(spark):
    book = generate_text(1, 60_000).split()
    other = generate_text(2, 2_000).split()
    excerpts = [
        " ".join(book[30_000 : 30_000 + overlap] + other[overlap:])
        for overlap in (2_000, 1_000, 0)
    ]
    left, right = get_pair_fingerprints()
    pairs = frame(
        spark, PAIRS_SCHEMA, [(excerpt, " ".join(book)) for excerpt in excerpts]
    )
    excerpt_in_book, book_in_excerpt = zip(
        *pairs.select(containment(left, right), containment(right, left)).collect()
    )
    assert excerpt_in_book == (1, pytest.approx(0.5, abs=0.1), 0)
    assert book_in_excerpt == (
        pytest.approx(1 / 30, abs=0.01),
        pytest.approx(1 / 60, abs=0.01),
        0,
    )


def test_short_and_empty_texts_match_only_when_shingles_are_equal(spark):
    texts = [None, "", "one", "ONE ", "two", "one two"]
    pairs, (left, right) = [
        (first, second) for first in texts for second in texts
    ], get_pair_fingerprints()
    result = frame(spark, PAIRS_SCHEMA, pairs).select(
        "*",
        containment(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    )
    for first, second, score, same_fingerprint in result.collect():
        assert (
            score
            == same_fingerprint
            == (get_shingles(first, 5) == get_shingles(second, 5))
        )


def test_containment_is_exact_for_short_texts_and_unbiased_for_longer_texts(spark):
    def make_pair(seed, length):
        words = generate_text(seed, length).split()
        overlap = length * 3 // 4
        return " ".join(words), " ".join(
            words[:overlap] + generate_text(-seed - 1_000, length - overlap).split()
        )

    pairs = [make_pair(seed, length) for seed in range(100) for length in (8, 19, 60)]
    errors = {8: [], 19: [], 60: []}
    for left, right, estimate in (
        frame(spark, PAIRS_SCHEMA, pairs)
        .select("*", containment(*get_pair_fingerprints()))
        .collect()
    ):
        shingles = get_shingles(left, 5)
        errors[len(left.split())].append(
            estimate - len(shingles & get_shingles(right, 5)) / len(shingles)
        )
    assert set(errors[8] + errors[19]) == {0}
    assert abs(sum(errors[60]) / 100) < 0.03 and max(map(abs, errors[60])) < 0.35


@pytest.mark.parametrize(("length", "cut"), [(900, 500), (60, 30), (30, 5), (12, 4)])
def test_merged_sketches_equal_full_text_sketch(spark, length, cut):
    words = generate_text(1, length).split()
    chunks = (" ".join(words[: cut + 4]), " ".join(words[cut:]))
    full_fingerprint = fingerprint(lit(" ".join(words)))
    merged, expected = (
        frame(spark, PAIRS_SCHEMA, [chunks])
        .select(merge(*get_pair_fingerprints()), full_fingerprint)
        .first()
    )
    assert merged == expected
    result = merge_sketches_by(
        with_fingerprints(
            frame(spark, DOCS_SCHEMA, [(None, chunk) for chunk in chunks * 2])
        ),
        ["doc_id"],
    )
    assert sorted(row.sketch_hash for row in result.collect()) == expected.sketch


def test_preserves_rows_and_columns_without_python_udfs_or_shuffles(spark):
    docs = spark.range(2).selectExpr(
        "CAST(NULL AS STRING) AS text", "1 AS sketch", "2 AS fingerprint"
    )
    result = with_fingerprints(docs)
    assert list(map(tuple, result.collect())) == [(None, 1, ([], []))] * 2
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_query_plan(result)
    ]
    assert with_fingerprints(frame(spark, DOCS_SCHEMA, [])).collect() == []
