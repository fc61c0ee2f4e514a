"""Pipeline from raw documents to packed training sequences. Part of ``packetloom.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from packetloom.functions.columns import named
from packetloom.llm.columns import WORD_PATTERN
from packetloom.llm.language import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from packetloom.llm.mixing import mix_sources
from packetloom.llm.near_duplicates import drop_near_duplicates
from packetloom.llm.packing import pack_documents
from packetloom.llm.queries import read_corpus_table, word_tokenizer
from packetloom.llm.repeats import remove_repeated_passages
from packetloom.storage.scratch import scratch_scope, store

# Below this threshold, the predicted language is less likely than all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents without a confident prediction.

    Texts that are null or contain no letters are dropped. A missing label alone never drops a document, even if
    all labels are missing.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = identify_language(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("doc.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles.

    Identical rows are deduplicated. Rows with no id or no words are never clustered and are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a lower id, and update ``n_chars``.

    A document is dropped if the removal leaves no words. Null and empty texts pass through unchanged.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    cleaned = remove_repeated_passages(
        docs.select(struct(*map(named, other_cols)).alias("others"), "doc_id", "text")
    )
    is_unchanged = size("removed") == 0
    columns = {name: col("others")[name] for name in other_cols} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    filtered = cleaned.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered.select(*(columns[name].alias(name) for name in docs.columns))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size, then shuffle.

    Upsampled copies keep their ``doc_id``. Documents with a null source are treated as one source.
    """
    return mix_sources(
        docs.select(struct("*").alias("doc"), "doc_id", "source", "text")
    ).select("doc.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return the segments of the 2,048-token sequences with their ids."""
    return pack_documents(docs, word_tokenizer(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``.

    Each result is written to the shared folder and read back. A stage's input and scratch tables are freed then.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        with scratch_scope() as scratch:
            materialized = scratch.keep(store(stage(spark, docs, sf_dir)))
        if previous:
            previous.release()
        docs, previous = materialized.rows, materialized
    return docs
