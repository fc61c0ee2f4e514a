"""Allow or block URLs using explicit rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Classification is a single
projection of built-in functions, with no shuffle and no Python UDFs, so it is unaffected by host skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    inline,
    lit,
    pmod,
    regexp_extract,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from packetloom.functions.columns import let, named
from packetloom.llm.columns import (
    array_literal,
    ascii_lower,
    sanitize_text,
    window_hashes,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per hash bucket, so its size is independent of the training data."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = array_literal(self.weights, "DOUBLE")

        def compute_margin(indices: Column) -> Column:
            total = aggregate(
                indices, lit(0.0), lambda acc, index: acc + weights[index]
            )
            return total / sqrt(F.size(indices)) + self.intercept

        # These match the feature indices that HashingTF assigns to the same n-gram hashes during training.
        indices = transform(
            _ngram_hashes(host, path),
            lambda ngram: pmod(F.hash(ngram), len(self.weights)),
        )
        return 1 / (1 + exp(-let(array_distinct(indices), compute_margin)))


def parse_host_and_path(url: Column) -> Column:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``. Both are empty without one."""
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _ngram_hashes(host: Column, path: Column) -> Column:
    parts = (concat(lit("."), host, lit(".")), concat(ascii_lower(path), lit("/")))
    return concat(
        *(
            window_hashes(split(part, ""), size, seed)
            for seed, part in enumerate(parts)
            for size in _NGRAM_SIZES
        )
    )


def train_url_model(
    labelled_df: DataFrame,
    num_features: int = 1 << 14,
    reg_param: float = 1e-5,
    max_examples: int = 100_000,
) -> UrlModel:
    """Train the model on a DataFrame with a ``url`` column and a boolean ``blocked`` label.

    Unlabelled rows are dropped, and the rest are deduplicated and sampled by hash to at most ``max_examples``. With
    no rows the model allows everything, and with a single class it always predicts that class.
    """
    examples = (
        labelled_df.select(
            inline(array(parse_host_and_path(sanitize_text("url")))),
            named("blocked").cast("double"),
        )
        .dropna()
        .distinct()
        .orderBy(xxhash64("host", "path"), "blocked")
        .limit(max_examples)
        .select(
            col("blocked").alias("label"),
            _ngram_hashes(col("host"), col("path")).alias("grams"),
        )
        .persist()
    )
    try:
        if examples.isEmpty():
            return UrlModel([0.0], 0.0)
        hashed = HashingTF(
            numFeatures=num_features, binary=True, inputCol="grams", outputCol="slots"
        ).transform(examples)
        features = Normalizer(inputCol="slots", outputCol="features").transform(hashed)
        lr_model = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40
        ).fit(features)
    finally:
        examples.unpersist()
    return UrlModel(
        lr_model.coefficients.toArray().round(5).tolist(), lr_model.intercept
    )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, the matched ``rule`` (or null) and the ``verdict``.

    The longest matching rule takes precedence, with ties broken by order in ``rules``. Rows are classified
    independently and none are dropped. A null URL is scored by the model with an empty host and path. Existing
    columns with these five names are overwritten.
    """
    host, path = col("host"), col("path")

    def build_decision(rule: str | None, verdict: Column) -> Column:
        return struct(lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))

    model_decision = build_decision(
        None, when(col("block_probability") > block_threshold, BLOCK).otherwise(ALLOW)
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    rule_decisions = (
        when(rule.fits(host, path), build_decision(str(rule), lit(rule.verdict)))
        for rule in sorted_rules
    )
    parsed = with_struct_fields(df, parse_host_and_path(sanitize_text(url)))
    scored = with_struct_fields(
        parsed, struct(model.block_probability(host, path).alias("block_probability"))
    )
    return with_struct_fields(scored, coalesce(*rule_decisions, model_decision))
