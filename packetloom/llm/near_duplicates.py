"""Cluster near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a band fall into the same LSH ``bucket``, whose minimum id is its ``pivot``.
   Overlapping buckets form a connected component of candidates (``family``).
3. Each component is split into partitions of bounded size (``cell``); most need only one. One task verifies a cell
   together with the pivots of its buckets and returns one edge per document. The pivots connect the cells of a very
   large group of near-duplicates into one cluster in linear time.
4. If a bucket still spans multiple cells and clusters, the documents outside its largest cluster (``is_stray``) are
   compared with its other cells.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from packetloom.functions.columns import named
from packetloom.llm.batches import apply_text_udf
from packetloom.llm.columns import sanitize_text
from packetloom.llm.minhash import MinHash
from packetloom.plans.components import connected_components
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import MaterializedFrame, scratch_scope, store

CELL_WORDS = 1 << 21
# Fixed per-document overhead, in words. It limits a cell to a few thousand documents.
_WORDS_PER_DOCUMENT = 256
_CHUNK_BYTES = 1 << 19
_SKETCH_SCHEMA = "n_words BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY"


def near_duplicate_classes(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
    cell_words: int = CELL_WORDS,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row. ``component_id`` is
    the minimum id in the row's connected component, and ``kept`` is true if that is the row's own id.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing; they are kept, with a
    null component. Duplicate rows get identical results. Rows with the same id but different texts share their edges
    and can be distinguished by ``text_hash``. Other input columns are not read. ``cell_words`` bounds per-task memory
    and does not affect the result.
    """
    texts = docs.select(
        named(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    with scratch_scope() as scratch:
        sketch = apply_text_udf(
            texts, "text", minhash.sketch, _SKETCH_SCHEMA, _CHUNK_BYTES
        )
        sketches = store(
            texts.select(
                "id", xxhash64("text").alias("text_hash"), inline(array(sketch))
            )
        ).rows
        distinct_docs = store(
            sketches.filter(isnotnull("id") & (col("n_shingles") > 0))
            .groupBy("digest", "signature")
            .agg(
                F.min("id").alias("id"),
                F.max("n_words").alias("n_words"),
                count("*").alias("copies"),
            )
        ).rows
        clusters = _cluster_distinct_documents(
            distinct_docs, texts, minhash, cell_words
        )

        labels = _with_component_label(distinct_docs, clusters).filter(
            (col("copies") > 1) | (col("label") != col("id"))
        )
        labelled = lookup_join(
            sketches, store(labels.select("digest", "label")), ["digest"], "left"
        )
        component = when(isnotnull("id"), coalesce("label", "id"))
        result = labelled.select(
            col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
            "text_hash",
        )
        return scratch.keep(store(result)).rows


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, with all columns, deduplicated by id and text."""
    join_keys = ["doc_id", "text_hash"]
    row_counts = (
        near_duplicate_classes(docs, minhash, doc_id, text)
        .groupBy(*join_keys, "kept")
        .count()
    )
    duplicates = store(row_counts.filter(~col("kept") | (col("count") > 1)))
    keyed = docs.select(
        struct("*"), named(doc_id).cast("long"), xxhash64(sanitize_text(text))
    ).toDF("doc", *join_keys)
    joined = lookup_join(keyed, duplicates, join_keys, "left")
    deduplicated = joined.filter(isnull("kept"))
    if not duplicates.rows.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("kept").dropDuplicates(join_keys)
        )
    return deduplicated.select("doc.*")


def _cluster_distinct_documents(
    distinct_docs: DataFrame, texts: DataFrame, minhash: MinHash, cell_words: int
) -> MaterializedFrame:
    members = _bucket_members(distinct_docs, minhash)
    pivots = members.select("id", "pivot")
    cells = _assign_cells(distinct_docs, pivots, cell_words)
    member_and_pivot = explode(array("id", "pivot")).alias("id")
    candidates = lookup_join(pivots, cells, ["id"]).select(
        col("cell").alias("meeting"), member_and_pivot
    )
    clusters = connected_components(
        _verify_candidates(candidates.withColumn("label", col("id")), texts, minhash)
    )
    split_components = cells.rows.filter("is_part").select("family")
    if split_components.isEmpty():
        return clusters
    assignments = _with_component_label(
        lookup_join(cells.rows, store(split_components.distinct()), ["family"]).select(
            "id", "cell"
        ),
        clusters,
    )
    cross_cell_edges = _verify_candidates(
        _plan_cross_cell_comparisons(members, store(assignments)), texts, minhash
    )
    return connected_components(
        cross_cell_edges.union(clusters.rows.select("node", "component"))
    )


def _bucket_members(distinct_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``id`` and ``pivot`` for buckets with at least two members.

    Adaptive query execution handles the join skew from hot buckets.
    """
    band = col("band")
    bucket = xxhash64(
        band, substring("signature", band * minhash.band_size + 1, minhash.band_size)
    )
    bands = explode(sequence(lit(0), lit(minhash.bands - 1)))
    banded = distinct_docs.withColumn("band", bands).select(
        bucket.alias("bucket"), "id"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return store(
        banded.join(store(shared_buckets.drop("size")).rows.hint("merge"), "bucket")
    ).rows


def _assign_cells(
    distinct_docs: DataFrame, pivots: DataFrame, cell_words: int
) -> MaterializedFrame:
    """Assign each ``id`` to a ``cell`` within its candidate component (``family``).

    Documents of similar length are hash-partitioned across the same number of cells.
    """
    components = connected_components(pivots.toDF("src", "dst"))
    estimated_cells = (
        col("component_size") * (col("n_words") + _WORDS_PER_DOCUMENT) / cell_words
    )
    num_cells = F.pow(2, greatest(ceil(log2(estimated_cells)), lit(0))).cast("long")
    cell = xxhash64("component", num_cells, pmod(xxhash64("node"), num_cells))
    nodes = lookup_join(
        distinct_docs.select(col("id").alias("node"), "n_words"), components, ["node"]
    )
    return store(
        nodes.select("node", "component", cell, num_cells > 1).toDF(
            "id", "family", "cell", "is_part"
        )
    )


def _with_component_label(df: DataFrame, components: MaterializedFrame) -> DataFrame:
    joined = lookup_join(df.withColumn("node", col("id")), components, ["node"], "left")
    return joined.select(*df.columns, coalesce("component", "id").alias("label"))


def _plan_cross_cell_comparisons(
    members: DataFrame, assignments: MaterializedFrame
) -> DataFrame:
    """Build two-cell comparison groups that cover every same-bucket pair differing in both cell and cluster."""
    non_pivots = store(
        lookup_join(
            members.filter(col("id") != col("pivot")).drop("pivot"), assignments, ["id"]
        )
    ).rows
    aggregations = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        count("*").alias("size"),
    ]
    unresolved_buckets = (
        non_pivots.withColumns({"low": col("cell"), "high": col("cell")})
        .groupBy("bucket", "label")
        .agg(*aggregations)
        .groupBy("bucket")
        .agg(*aggregations, F.max(struct("size", "label"))["label"].alias("largest"))
        .filter("size > 1 AND low != high")
    )
    candidates = lookup_join(
        non_pivots, store(unresolved_buckets.select("bucket", "largest")), ["bucket"]
    )
    candidates = candidates.withColumn("is_stray", col("label") != col("largest"))
    # Documents outside the largest cluster are compared with every cell of their bucket; the others only with
    # cells that contain such a document.
    matching_flags = array_distinct(array(lit(True), ~col("has_stray")))
    target_cells = (
        candidates.groupBy("bucket", col("cell").alias("host"))
        .agg(F.max("is_stray").alias("has_stray"))
        .select("bucket", "host", explode(matching_flags).alias("is_stray"))
    )
    comparisons = lookup_join(
        candidates, store(target_cells), ["bucket", "is_stray"]
    ).filter("cell != host")
    return comparisons.select(
        xxhash64(sort_array(array("cell", "host"))).alias("meeting"), "id", "label"
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the documents in each group (``meeting``) and return edges between the ``label`` values to merge."""
    groups = (
        lookup_join(texts, store(candidates.distinct()), ["id"])
        .distinct()
        .groupBy("meeting")
    )
    return groups.applyInArrow(
        lambda group: _find_links_in_group(group, minhash), "src BIGINT, dst BIGINT"
    )


def _find_links_in_group(group: pa.Table, minhash: MinHash) -> pa.Table:
    labels = group["label"].to_numpy()
    merged_labels = minhash.merge_classes(group["text"].combine_chunks(), labels)
    return pa.table(
        {
            "src": labels[labels != merged_labels],
            "dst": merged_labels[labels != merged_labels],
        }
    )
