"""Write and read a tokenised corpus as random-access token files.

A token store is a folder of ``.dac`` files (see ``dac``) plus a Parquet ``manifest`` that records their order. Files
are named by content hash, so task retries are idempotent. Files not listed in the manifest are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    sequence,
    spark_partition_id,
    xxhash64,
)

from packetloom.functions.columns import floor_div, named
from packetloom.llm import dac
from packetloom.llm.batches import (
    binary_array,
    chunk_bounds,
    sizes_to_offsets,
    text_chunks,
)
from packetloom.llm.columns import sanitize_text
from packetloom.llm.tokens import CHUNK_BYTES, TOKEN, DocumentTokenizer
from packetloom.plans.ordering import sum_before, with_running_aggregates
from packetloom.plans.runs import Batches, consecutive_groups
from packetloom.plans.skew import lookup_join
from packetloom.storage.paths import SharedPath
from packetloom.storage.scratch import scratch_scope, store
from packetloom.storage.shipping import ship_package
from packetloom.storage.task_files import TaskFolder

_MANIFEST = "file STRING, file_start BIGINT, file_tokens BIGINT, file_documents BIGINT, file_bytes BIGINT"
_MANIFEST_SCHEMA = "file STRING, file_no BIGINT, file_tokens BIGINT, file_documents BIGINT, file_bytes BIGINT"
_TOKENS_PER_READ = 1 << 17
_TOKENS_PER_TASK = 1 << 24
_POSITIONS_PER_PAGE = 1 << 22

_Tokenised = tuple[pa.Array, np.ndarray, np.ndarray]


def _tokenise_into_file_groups(
    batches: Batches, tokenizer: DocumentTokenizer, file_tokens: int
) -> Iterator[list[_Tokenised]]:
    buffer, num_tokens = [], 0
    for batch in batches:
        for chunk in text_chunks(batch["text"], min(CHUNK_BYTES, file_tokens)):
            ids, offsets = tokenizer.encode(batch["text"][chunk])
            buffer.append(
                (pa.concat_arrays([batch["doc_id"][chunk]]), np.diff(offsets), ids)
            )
            num_tokens += len(ids)
            if num_tokens >= file_tokens:
                yield buffer
                buffer, num_tokens = [], 0
    if buffer:
        yield buffer


def _write_partition(
    batches: Batches, tokenizer: DocumentTokenizer, folder: TaskFolder, file_tokens: int
) -> Batches:
    for file_no, chunks in enumerate(
        _tokenise_into_file_groups(batches, tokenizer, file_tokens)
    ):
        doc_ids = pa.concat_arrays([chunk[0] for chunk in chunks])
        sizes, ids = (
            np.concatenate([chunk[field] for chunk in chunks]) for field in (1, 2)
        )
        chunks.clear()
        encoded = b"".join(
            dac.encode(
                doc_ids.fill_null(0).to_numpy(),
                doc_ids.null_count,
                sizes_to_offsets(sizes),
                ids,
            )
        )
        file_name = f"tokens-{hashlib.sha256(encoded).hexdigest()[:32]}.dac"
        with folder.create(file_name) as file:
            file.write(encoded)
        stats = {
            "file_no": file_no,
            "file_tokens": len(ids),
            "file_documents": len(sizes),
            "file_bytes": len(encoded),
        }
        yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])


def _read_documents(manifest: Batches, folder: TaskFolder) -> Batches:
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        file = dac.TokenFile(folder.read(entry["file"]))
        for start, end in chunk_bounds(np.diff(file.offsets), _TOKENS_PER_READ):
            offsets = file.offsets[start : end + 1]
            ids = binary_array(
                file.read(offsets[0], offsets[-1]),
                (offsets - offsets[0]) * TOKEN.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        file.doc_ids[start:end],
                        mask=np.arange(start, end) < file.unnamed,
                    ),
                    "start": entry["file_start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids.cast(pa.binary()),
                }
            )


def _read_positions(requests: Batches, folder: TaskFolder) -> Batches:
    for entry, batches in consecutive_groups(requests, ["file", "file_start"]):
        file = dac.TokenFile(folder.read(entry["file"]))
        for batch in batches:
            ids = file.take(batch["position"].to_numpy() - entry["file_start"])
            yield pa.record_batch(
                {"position": batch["position"], "token_id": ids.astype(np.int64)}
            )


class TokenStore:
    """A tokenised corpus with zero-based token positions, ordered by ascending document id."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._spark = spark
        self._manifest = SharedPath(spark, path) / "manifest"
        self._folder = TaskFolder.of(spark, path)

    @scratch_scope()
    def write(
        self,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        file_tokens: int = 1 << 23,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> TokenStore:
        """Tokenise ``docs`` and write them to the store, which must not already exist.

        Files roll over after reaching ``file_tokens`` tokens, and documents are never split across files. Null ids
        sort first. Rows with duplicate ids are all written, ordered by text hash. Null or empty text produces only
        the end-of-document token, and an empty DataFrame produces an empty store. Other input columns are ignored.
        """
        if self._manifest.exists():
            raise FileExistsError(f"{self._manifest} exists already")
        texts = docs.select(
            named(doc_id).cast("long").alias("doc_id"),
            sanitize_text(text).alias("text"),
        )
        sort_keys = ("doc_id", xxhash64("text"))
        write = partial(
            _write_partition,
            tokenizer=tokenizer,
            folder=self._folder,
            file_tokens=file_tokens,
        )
        written = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write, _MANIFEST_SCHEMA)
        )
        files = store(written.withColumn("part", spark_partition_id())).rows.withColumn(
            "store", isnull("file")
        )
        manifest = with_running_aggregates(
            files,
            ["store"],
            ["part", "file_no"],
            "part",
            file_start=sum_before("file_tokens"),
        )
        manifest.drop("store", "part", "file_no").write.parquet(str(self._manifest))
        return self

    def files(self) -> DataFrame:
        """Return the manifest: each ``file`` with its first token position and its token, document and byte counts."""
        return self._spark.read.schema(_MANIFEST).parquet(str(self._manifest))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        total_tokens = self.files().agg(F.sum("file_tokens")).first()[0] or 0
        num_partitions = max(
            total_tokens // _TOKENS_PER_TASK,
            self._spark.sparkContext.defaultParallelism,
        )
        read = partial(_read_documents, folder=self._folder)
        return (
            self.files()
            .repartition(num_partitions)
            .mapInArrow(read, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY")
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position`` by random access, dropping null and out-of-range positions."""
        first = col("file_start")
        last = col("file_start") + col("file_tokens") - 1
        position = col("position")
        pages = sequence(
            floor_div(first, _POSITIONS_PER_PAGE), floor_div(last, _POSITIONS_PER_PAGE)
        )
        requests = positions.select(position.cast("long")).withColumn(
            "page", floor_div(position, _POSITIONS_PER_PAGE)
        )
        return (
            lookup_join(
                requests,
                store(self.files().withColumn("page", explode(pages))),
                ["page"],
            )
            .filter(position.between(first, last))
            .sortWithinPartitions(position)
            .mapInArrow(
                partial(_read_positions, folder=self._folder),
                "position BIGINT, token_id BIGINT",
            )
        )
