import pytest

from packetloom.llm import queries
from packetloom.llm.url_filter import UrlModel, classify_urls, train_url_model
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text
from tests.tables import frame
from tests.test_plans import get_query_plan

LABELS_SCHEMA = "url STRING, blocked BOOLEAN"
# Synthetic URLs mapped to their expected (host, path, matching rule, rule verdict).
URL_CASES = {
    "https://A.Example.COM/en/x?q=/es/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "://net/fr/a\nb://com/": ("net", "/fr/a\nb://com/", "net/fr/", "block"),
    "x://É.net/es#/": ("É.net", "/es", None, None),
    "http://a.org/" + "é" * 100_000: ("a.org", "/" + "é" * 100_000, None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


@pytest.mark.parametrize(("intercept", "fallback"), [(3.0, "block"), (0.0, "allow")])
def test_applies_longest_matching_rule_and_falls_back_to_model(
    spark, intercept, fallback
):
    urls_df = frame(
        spark,
        "url STRING, Host INT, verdict INT",
        [(url, 1, 2) for url in URL_CASES] * 2,
    )
    classified_df = classify_urls(
        urls_df, UrlModel([0.0], intercept), queries.URL_RULES
    )
    assert classified_df.columns == [
        "url",
        "host",
        "path",
        "block_probability",
        "rule",
        "verdict",
    ]
    expected = [
        (url, *parts, verdict or fallback)
        for url, (*parts, verdict) in URL_CASES.items()
    ]
    assert_same_rows(classified_df.drop("block_probability"), expected * 2)


def test_classifies_held_out_urls_without_python_udfs_or_shuffle(spark, tmp_path):
    """Use synthetic sites with random names and the predictive keyword in either the host or the path."""
    templates = [
        "{}casino.test/{}",
        "{}.test/{}-pills",
        "{}library.test/{}",
        "{}.test/{}-news",
        "{}.test/{}",
    ]
    urls = [
        (
            n,
            "http://" + templates[n % 5].format(*generate_text(n, 2).split()),
            n % 5 < 2,
        )
        for n in range(500)
    ]
    frame(spark, LABELS_SCHEMA, [row[1:] for row in urls[:300]]).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    frame(spark, f"page_id BIGINT, {LABELS_SCHEMA}", urls[300:]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_query_plan(verdicts_df)
    ]
    assert (
        sum(
            urls[row.page_id][2] == (row.verdict == "block")
            for row in verdicts_df.collect()
        )
        / 200
        > 0.95
    )


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [
        ([], "allow"),
        ([("http://a.test/", None)], "allow"),
        ([("http://a.test/", True), (None, True)], "block"),
    ],
)
def test_insufficient_labels_produce_constant_model(spark, labels, verdict):
    model = train_url_model(frame(spark, LABELS_SCHEMA, labels))
    assert (
        classify_urls(frame(spark, "url STRING", [("http://b.test/c",)]), model)
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(frame(spark, "url STRING", []), model).collect() == []
