"""Predefined queries that run the corpus operators on a directory of tables, using the production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``url_labels`` (url, blocked) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from packetloom.llm.html_text import extract_main_text
from packetloom.llm.language import identify_language, train_language_model
from packetloom.llm.minhash import MinHash
from packetloom.llm.mixing import mix_sources
from packetloom.llm.near_duplicates import near_duplicate_classes
from packetloom.llm.neighbours import PartitionIndex
from packetloom.llm.packing import pack_documents
from packetloom.llm.repeats import remove_repeated_passages
from packetloom.llm.token_files import TokenStore
from packetloom.llm.tokens import DocumentTokenizer, tokenizer_file
from packetloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from packetloom.storage.scratch import scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer(spark: SparkSession) -> DocumentTokenizer:
    return DocumentTokenizer.load(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)


def byte_tokenizer(spark: SparkSession) -> DocumentTokenizer:
    return DocumentTokenizer.load(spark, tokenizer_file("byte_bpe_50k.json"), end_id=0)


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    classified = classify_urls(
        pages.select("page_id", "url"), train_url_model(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to a model trained on labelled URLs."""
    return classify_pages(
        *(read_corpus_table(spark, data_dir, name) for name in ("pages", "url_labels"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each row whose id is divisible by 100, with the index's measured recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = PartitionIndex.build(embeddings)
    neighbours = index.search(embeddings.filter(col("vec_id") % 100 == 0))
    return neighbours.withColumn("measured_recall", lit(index.measured_recall))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking texts whose word bigram sets have a Jaccard similarity of at least 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, MinHash(shingle_words=2)).drop("text_hash")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size as the input, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the 2,048-token sequences, with a checksum of its token ids."""
    segments = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), word_tokenizer(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining bytes.

    A 50-byte substring is removed if it also occurs in an earlier document.
    """
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokens = TokenStore(spark, scratch_folder(spark, "tokens")).write(
        docs, byte_tokenizer(spark)
    )
    return tokens.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts and other boilerplate."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
