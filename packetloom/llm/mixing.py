"""Mix sources to target weights by Poisson resampling.

Each source is assigned the repetition rate needed to reach its target share. Each document is then replicated a
Poisson-distributed number of times with that rate as the mean. Sampling is driven by a hash of the document, so no
task needs to read a whole source and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    exp,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from packetloom.functions.columns import named
from packetloom.llm.columns import columns_except, sanitize_text
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import MaterializedFrame, scratch_scope, store


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The truncated tail mass is below 2^-53.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_pmf.alias("log_term"),
            cdf.alias("total"),
            count.cast("int").alias("count"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        log_pmf = acc["log_term"] + log(mean / count)
        next_state = make_state(log_pmf, acc["total"] + exp(log_pmf), count)
        return when(acc["total"] > probability, acc).otherwise(next_state)

    counts = sequence(lit(1), (mean + 10 * sqrt(mean) + 20).cast("int"))
    return aggregate(
        counts,
        make_state(-mean, exp(-mean), lit(0)),
        update_state,
        lambda acc: acc["count"],
    )


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> MaterializedFrame:
    """Compute each source's ``size``, ``target_share`` and repetition ``rate``, keyed by the ``origin`` struct.

    A document's size is its character count plus one. The expected size of the mix is ``epochs`` times the input size.
    ``weights`` need not sum to 1, and unlisted sources get weight 0. If ``weights`` is None, each source is weighted
    by ``size ** (1 / temperature)``, which upsamples small sources. Null is treated as a separate source.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        cases = (
            when(col("origin.source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    with scratch_scope() as scratch:
        sizes = docs.select(
            _origin_struct(source), (length(sanitize_text(text)) + 1).alias("size")
        )
        sources = store(
            sizes.groupBy("origin")
            .agg(F.sum("size").alias("size"))
            .withColumn("weight", weight)
        ).rows
        total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
        share = col("weight") / (total_weight or 1.0)
        rate = share * (epochs * (total_size or 0)) / col("size")
        return scratch.keep(
            store(
                sources.select(
                    "origin", "size", share.alias("target_share"), rate.alias("rate")
                )
            )
        )


def _origin_struct(source: str) -> Column:
    return struct(named(source).cast("string").alias("source")).alias("origin")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return one row per sampled document copy, with a zero-based ``copy_no``, in pseudo-random ``shuffle_key`` order.

    See ``repetition_rates`` for the target shares. Documents sampled zero times are dropped. The sampling hash depends
    only on ``seed``, ID and text, any of which may be null, so duplicate rows get the same number of copies. Existing
    ``copy_no`` and ``shuffle_key`` columns are replaced. Empty input produces empty output.
    """
    rates = repetition_rates(docs, weights, temperature, epochs, source, text)
    doc_hash = xxhash64(lit(seed), named(doc_id), named(text))
    hashed_docs = docs.select(
        struct("*").alias("doc"), _origin_struct(source), doc_hash.alias("draw")
    )
    num_copies = poisson_quantile(shiftrightunsigned("draw", 11) / 2.0**53, col("rate"))
    return (
        lookup_join(hashed_docs, rates, ["origin"])
        .select(
            "doc", posexplode(array_repeat("draw", num_copies)).alias("copy_no", "draw")
        )
        .select(
            *(
                col("doc")[name].alias(name)
                for name in columns_except(docs, ["copy_no", "shuffle_key"])
            ),
            "copy_no",
            xxhash64("draw", "copy_no").alias("shuffle_key"),
        )
        .orderBy("shuffle_key")
    )
