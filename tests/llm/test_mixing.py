import itertools
import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from packetloom.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.comparison import assert_same_rows
from tests.tables import frame

DOCS_WITH_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_skewed_df(spark):
    sources = (
        ["hot"] * 6_000 + ["small"] * 1_000 + [None] * 1_000 + ["unwanted"] * 2_000
    )
    return frame(
        spark,
        DOCS_WITH_SOURCE_SCHEMA,
        [(doc_id, "x" * 9, source) for doc_id, source in enumerate(sources)],
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in itertools.count()
        )
        return next(
            count
            for count, cdf in enumerate(itertools.accumulate(pmf))
            if cdf > probability
        )

    cases = list(
        itertools.product(
            [1e-9, 0.1, 0.5, 0.9, 0.999999], [1e-6, 0.3, 1.0, 7.5, 900.0, 20_000.0]
        )
    )
    df = frame(spark, "p DOUBLE, mean DOUBLE", [*cases, (0.9, 0.0)])
    expected = [*((*case, reference_quantile(*case)) for case in cases), (0.9, 0.0, 0)]
    assert_same_rows(df.select("*", poisson_quantile(col("p"), col("mean"))), expected)


def test_poisson_sampling_matches_source_weights(spark):
    mixed = mix_sources(
        make_skewed_df(spark), {"hot": 2, "small": 5, None: 3, "absent": 10}
    ).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"hot": 2_000, "small": 5_000, None: 3_000}, rel=0.07
    )

    copy_counts = Counter(row.doc_id for row in mixed)
    assert statistics.variance(
        copy_counts[doc_id] for doc_id in range(6_000, 7_000)
    ) == pytest.approx(5, rel=0.15)
    expected_copies = [
        (doc_id, copy_no)
        for doc_id, count in copy_counts.items()
        for copy_no in range(count)
    ]
    assert_same_rows([(row.doc_id, row.copy_no) for row in mixed], expected_copies)
    assert Counter(row.source for row in mixed[:1_000])["small"] == pytest.approx(
        500, abs=60
    )


def test_mix_depends_on_seed_but_not_on_query_plan(spark, request):
    mixed = mix_sources(make_skewed_df(spark)).collect()
    request.getfixturevalue("as_at_scale")
    assert mix_sources(make_skewed_df(spark).repartition(7)).collect() == mixed
    assert mix_sources(make_skewed_df(spark), seed=1).collect() != mixed


def test_default_shares_are_proportional_to_sqrt_of_source_size(spark):
    docs = frame(
        spark,
        DOCS_WITH_SOURCE_SCHEMA,
        [(1, "x" * 6, "a"), (2, "", "a"), (2, "", "a"), (3, None, None)],
    )
    rates = repetition_rates(docs, epochs=2).rows.select(
        "origin.source", "size", "target_share", "rate"
    )
    assert_same_rows(rates, [("a", 9, 0.75, 15 / 9), (None, 1, 0.25, 5.0)])


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 100_000, "a")]
    docs = frame(spark, DOCS_WITH_SOURCE_SCHEMA, rows).selectExpr(
        "*", "1 AS rate", "2 AS origin", "3 AS `a.b`", "4 AS Copy_No"
    )
    mixed = mix_sources(docs, temperature=1, epochs=20)
    assert mixed.columns == [*docs.columns[:-1], "copy_no", "shuffle_key"]
    assert {row[:-2] for row in mixed.collect()} == {(*row, 1, 2, 3) for row in rows}
    assert mix_sources(docs, {}).collect() == mix_sources(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})
