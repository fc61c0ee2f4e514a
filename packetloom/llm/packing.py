"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenises each input partition and counts its tokens. Prefix sums over those totals give every
partition, and so every document, its offset in a corpus-wide token stream. The second pass splits that stream into
fixed-length sequences. No text or tokens are shuffled, and only the final sequence needs padding.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnull,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from packetloom.functions.columns import floor_div, named
from packetloom.llm.batches import binary_array, text_chunks
from packetloom.llm.columns import sanitize_text
from packetloom.llm.tokens import CHUNK_BYTES, TOKEN, DocumentTokenizer
from packetloom.plans.runs import Batches
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import store
from packetloom.storage.shipping import ship_package

SEQUENCE_LENGTH = 2048
_TOKENISED_SCHEMA = "doc_id BIGINT, local_offset BIGINT, doc_tokens BIGINT, ids BINARY"


def _tokenise_partition(batches: Batches, tokenizer: DocumentTokenizer) -> Batches:
    token_count = 0
    for batch in batches:
        for chunk in text_chunks(batch["text"], CHUNK_BYTES):
            ids, offsets = tokenizer.encode(batch["text"][chunk])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "local_offset": token_count + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": binary_array(ids, offsets * TOKEN.itemsize).cast(
                        pa.binary()
                    ),
                }
            )
            token_count += len(ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    A segment holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, and is located at
    ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian 32-bit integers. ``doc_offset`` is the
    document's offset in the token stream; it distinguishes rows with duplicate or null ids, all of which are packed.

    Document order is preserved within each input partition. A null or empty text yields only the end token, a long
    text spans as many sequences as needed, and an empty input yields no segments. Other input columns are not read.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    ship_package(docs.sparkSession)
    texts = docs.select(
        named(doc_id).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    tokenised = texts.mapInArrow(
        partial(_tokenise_partition, tokenizer=tokenizer), _TOKENISED_SCHEMA
    )
    # Materialise so that both passes see the same data; a recomputed partition could contain different rows.
    tokenised = store(tokenised.withColumn("part", spark_partition_id()), "zstd").rows

    totals = tokenised.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # This window processes only one row per input partition.
    part_offset = F.sum("total").over(
        Window.partitionBy(isnull("part")).orderBy("part")
    ) - col("total")
    with_offsets = lookup_join(
        tokenised,
        store(totals.select("part", part_offset.alias("part_offset"))),
        ["part"],
    )

    doc_start = col("doc_offset")
    doc_end = col("doc_offset") + col("doc_tokens")
    sequence_ids = sequence(
        floor_div(doc_start, sequence_length), floor_div(doc_end - 1, sequence_length)
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    ids = substring(
        "ids",
        (start * TOKEN.itemsize + 1).cast("int"),
        (length * TOKEN.itemsize).cast("int"),
    )
    return (
        with_offsets.withColumn("doc_offset", col("part_offset") + col("local_offset"))
        .withColumn("sequence_id", explode(sequence_ids))
        .withColumns(
            {
                "start": start,
                "length": length,
                "offset": segment_start - sequence_start,
                "ids": ids,
            }
        )
        .select(
            "doc_id",
            "doc_offset",
            "doc_tokens",
            "start",
            "length",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` before padding, and segment ``boundaries``.

    Each group has at most ``sequence_length`` segments.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN).tobytes())
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, sequence_length * TOKEN.itemsize, padding).alias(
                "ids"
            ),
            "n_tokens",
            transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )
