"""Classify captures as exploit or benign from their payload text."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
)

from packetloom.models.common import (
    repartition_for_training,
    positive_class_probability,
)
from packetloom.operators.verbose import PAYLOAD_INDENT
from packetloom.storage.scratch import store

# Match words, percent escapes and punctuation runs; the last two indicate injections. Numbers carry no signal.
_TOKEN_PATTERN = r"%[0-9a-f]{2}|[a-z]+|[^\sa-z0-9%]+"
_NUM_HASH_BUCKETS = 1 << 16


def tokenise_captures(lines: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``is_exploit`` and ``tokens``, each capture's distinct hashed payload tokens, to the capture catalogue.

    Lines are tokenised before the shuffle and only hash buckets are aggregated, so a capture's full text is never
    collected and its token set stays bounded regardless of capture size.
    """
    line_tokens = regexp_extract_all(lower("line"), lit(_TOKEN_PATTERN), 0)
    capture_tokens = (
        lines.filter(col("line").startswith(PAYLOAD_INDENT))
        .select("capture_id", explode(line_tokens).alias("token"))
        .select(
            "capture_id", pmod(F.hash("token"), lit(_NUM_HASH_BUCKETS)).alias("bucket")
        )
        .distinct()
        .groupBy("capture_id")
        .agg(collect_list("bucket").alias("tokens"))
    )
    return captures.join(
        capture_tokens.hint("merge"), "capture_id", "left"
    ).withColumns(
        {
            "is_exploit": col("exploit") != "benign",
            "tokens": coalesce("tokens", array()),
        }
    )


def train_exploit_classifier(captures: DataFrame) -> PipelineModel:
    """Fit logistic regression on the labelled captures. Regularization suppresses the many noise tokens."""
    label = col("is_exploit").cast("double").alias("label")
    examples = store(
        captures.filter(isnotnull("is_exploit")).select("capture_id", "tokens", label)
    ).rows
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_BUCKETS,
        binary=True,
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.01, standardization=False, maxIter=25
    )
    return PipelineModel(
        [
            hashing_tf,
            regression.fit(
                hashing_tf.transform(repartition_for_training(examples, "capture_id"))
            ),
        ]
    )


def score_captures(model: Transformer, captures: DataFrame) -> DataFrame:
    return model.transform(captures).select(
        "capture_id", "is_exploit", positive_class_probability().alias("score")
    )
