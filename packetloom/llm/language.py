"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample using
FTRL with an elastic-net penalty, and probabilities are calibrated by temperature scaling on a holdout set.
The model has a fixed number of hash slots per language, so it is safe to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    isnotnull,
    shiftrightunsigned,
    xxhash64,
)

from packetloom.functions.columns import named
from packetloom.llm.batches import flat_bytes, apply_text_udf, run_starts, text_chunks
from packetloom.llm.columns import sanitize_text, with_struct_fields
from packetloom.llm.ftrl import Ftrl, SparseVector, fit_temperature, log_softmax
from packetloom.plans.runs import Batches
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import scratch_scope, store
from packetloom.storage.shipping import ship_package

UNDETERMINED = "und"
_MAX_NGRAM_SIZE = 3
_SLOT_BITS = 17
_SLOTS = 1 << _SLOT_BITS
# Keep chunks small enough that a row index and a hash slot can be packed into 32 bits.
_CHUNK_BYTES = 1 << 17
_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class NgramCounts:
    """Hashed n-gram counts as a CSR sparse matrix, with one row per text and ``offsets`` as the row pointers."""

    offsets: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramCounts:
        """Count the lowercased character 1- to 3-grams that contain a letter. Non-letters are treated as spaces."""
        padded = pc.binary_join_element_wise(
            "  ", pc.utf8_lower(texts).cast(pa.string()), "  ", ""
        )
        code_points = np.frombuffer(
            flat_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        code_points = np.where(is_letter, code_points, np.uint32(_SPACE))
        row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _SLOT_BITS
        char_row_keys = np.repeat(row_keys[:-1], pc.utf8_length(padded).to_numpy())

        keys = []
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        has_letter = np.zeros(len(code_points) + 1, bool)
        for shift in range(_MAX_NGRAM_SIZE):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[shift:]
            ) * _HASH_FACTOR
            has_letter = has_letter[:-1] | is_letter[shift:]
            # Padding ensures that the midpoint of an n-gram containing a letter is in the same row as that letter.
            keys.append(
                (
                    char_row_keys[shift // 2 :][: len(hashes)]
                    | hashes >> (32 - _SLOT_BITS)
                )[has_letter]
            )
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        unique_keys = keys[starts]
        return cls(
            np.searchsorted(unique_keys, row_keys),
            unique_keys & (_SLOTS - 1),
            np.diff(starts, append=len(keys)),
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.offsets) - 1, *values.shape[1:]))
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def tf_idf(self, idf: np.ndarray) -> list[SparseVector]:
        """Return an L2-normalized TF-IDF vector for each text, using sublinear term frequency."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.slots]
        values /= np.repeat(
            np.sqrt(self.sum_by_text(values**2), dtype=np.float32),
            np.diff(self.offsets),
        )
        bounds = self.offsets.tolist()
        return [
            (self.slots[start:end], values[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]


def _logits(vectors: list[SparseVector], weights: np.ndarray) -> np.ndarray:
    rows = [values @ weights.take(slots, axis=0) for slots, values in vectors]
    return np.array(rows, np.float64).reshape(len(vectors), weights.shape[1])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams = NgramCounts.of(texts)
            probs = np.exp(
                log_softmax(
                    _logits(ngrams.tf_idf(self.idf), self.weights) / self.temperature
                )
            )
            has_ngrams = np.diff(ngrams.offsets) > 0
            labels[has_ngrams], scores[has_ngrams] = (
                probs.argmax(axis=1)[has_ngrams],
                probs.max(axis=1)[has_ngrams],
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros(_SLOTS, np.int64)
    for batch in batches:
        for chunk in text_chunks(batch["text"], _CHUNK_BYTES):
            np.add.at(doc_freqs, NgramCounts.of(batch["text"][chunk]).slots, 1)
    slots = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"slot": slots, "documents": doc_freqs[slots]})


def _inverse_document_frequencies(labelled: DataFrame, num_docs: int) -> np.ndarray:
    slot_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "slot BIGINT, documents BIGINT"
    )
    slot_counts = (
        slot_counts.groupBy("slot").agg(F.sum("documents").alias("documents")).toArrow()
    )
    doc_freqs = np.zeros(_SLOTS)
    doc_freqs[slot_counts["slot"].to_numpy()] = slot_counts["documents"].to_numpy()
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _extract_ngram_lists(texts: pa.Array) -> pa.Array:
    ngrams = NgramCounts.of(texts)
    entries = pa.StructArray.from_arrays(
        [ngrams.slots.astype(np.int32), ngrams.counts.astype(np.int32)], ["slot", "n"]
    )
    return pa.ListArray.from_arrays(ngrams.offsets.astype(np.int32), entries)


def _sample_ngrams(
    with_totals: DataFrame, quota: float, sample_size: int
) -> tuple[list[str], NgramCounts]:
    """Hash-sample about ``quota`` distinct texts per language, up to ``sample_size`` total, and count their n-grams."""
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53 * col("texts")
    candidates = (
        with_totals.withColumn("turn", sample_key)
        .filter(col("turn") < quota)
        .distinct()
    )
    ngrams = apply_text_udf(
        candidates,
        "text",
        _extract_ngram_lists,
        "ARRAY<STRUCT<slot: INT, n: INT>>",
        _CHUNK_BYTES,
    )
    # Rows that tie on the sort key have the same text, so the sample does not depend on the partitioning.
    sample = (
        candidates.select("turn", "lang", ngrams.alias("grams"))
        .orderBy("turn", "lang")
        .limit(sample_size)
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("turn", "ascending")])
    ngram_lists = sample["grams"].combine_chunks()
    slots, counts = (field.to_numpy() for field in ngram_lists.flatten().flatten())
    return sample["lang"].to_pylist(), NgramCounts(
        ngram_lists.offsets.to_numpy(), slots, counts
    )


@scratch_scope()
def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_size: int = 4_000,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on labelled rows whose text contains a letter, reading only ``text`` and ``lang``.

    The weights are fitted on at most ``sample_size`` deduplicated, untruncated texts, sampled evenly across
    languages. If no rows qualify, the returned model has no languages.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(
        named(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    distinct_texts = approx_count_distinct(xxhash64("text")).alias("texts")
    totals = store(
        labelled.groupBy("lang").agg(count("*").alias("count"), distinct_texts)
    )
    num_languages, num_docs = totals.rows.agg(count("*"), F.sum("count")).first()
    if not num_languages:
        return LanguageModel([], np.ones(0), np.zeros((0, 0)), 1.0)

    idf = _inverse_document_frequencies(labelled, num_docs)
    names, ngrams = _sample_ngrams(
        lookup_join(labelled, totals, ["lang"]),
        sample_size / num_languages,
        sample_size,
    )
    languages, first_indices, labels = np.unique(
        np.array(names, object), return_index=True, return_inverse=True
    )
    vectors = ngrams.tf_idf(idf)
    is_holdout = (
        np.arange(len(labels)) - first_indices[labels] + 1
    ) % _CALIBRATION_STRIDE == 0
    train, holdout = (
        [vectors[index] for index in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    weights = optimiser.fit(train, labels[~is_holdout], _SLOTS, len(languages))
    return LanguageModel(
        languages.tolist(),
        idf,
        weights,
        fit_temperature(_logits(holdout, weights), labels[is_holdout]),
    )


def _predict(texts: pa.Array, model: Broadcast[LanguageModel]) -> pa.Array:
    return model.value.predict(texts)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, replacing existing columns with those names.

    Each text is classified independently and in full, with no shuffle or dropped rows. Ties go to the language that
    sorts first. The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    """
    predict = partial(_predict, model=docs.sparkSession.sparkContext.broadcast(model))
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs, text, predict, "lang_pred STRING, score DOUBLE", _CHUNK_BYTES
        ),
    )
