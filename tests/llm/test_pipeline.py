from pathlib import Path

import pytest

import corpus_pipeline
from packetloom.storage.scratch import SHARED_FOLDER_SETTING, store
from tests.llm.corpus import (
    FULL_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    mutate_words,
    generate_text,
)
from tests.tables import frame

PASSAGE = generate_text(900, 60)


def documents():
    """Return test documents. IDs below 100 are clean; the rest are invalid, duplicated or share a passage."""
    langs = list(SYLLABLES)
    docs = [
        (n, generate_text(n, 150, langs[n % 3]), langs[n % 3] if n else None)
        for n in range(60)
    ]
    docs += [
        (100, None, "aa"),
        (101, "12 34 !?", "aa"),
        (102, docs[3][1], "aa"),
        (103, mutate_words(docs[6][1], 1, 1), "aa"),
    ]
    docs += [
        (104, f"{generate_text(104, 90)}.{PASSAGE}", "aa"),
        (105, f"{generate_text(105, 90)}!{PASSAGE}", "aa"),
    ]
    docs += [(106, PASSAGE, "aa"), docs[9]]
    return [
        (n, text, lang, ["hot", "hot", None][n % 3], len(text or ""))
        for n, text, lang in docs
    ]


def test_each_stage_produces_expected_output_without_modifying_clean_documents(spark):
    docs = frame(spark, FULL_DOCS_SCHEMA, documents())
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.schema.simpleString()
            == frame(spark, FULL_DOCS_SCHEMA, []).schema.simpleString()
        )
        docs = store(stage(spark, docs, "")).rows
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in outputs[stage_name])

    assert get_doc_ids("language_id") == sorted([*range(60), 9, *range(102, 107)])
    assert get_doc_ids("near_duplicates") == [*range(60), 104, 105, 106]
    trimmed_doc = (
        105,
        f"{generate_text(105, 90)}!",
        "aa",
        "hot",
        len(generate_text(105, 90)) + 1,
    )
    assert sorted(map(tuple, outputs["repeated_passages"])) == [
        *documents()[:60],
        documents()[64],
        trimmed_doc,
    ]
    assert set(outputs["source_mixing"]) < set(outputs["repeated_passages"])
    assert sorted(
        chunk.doc_id for chunk in outputs["packing"] if chunk.start == 0
    ) == get_doc_ids("source_mixing")


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(spark, name):
    edge_cases = [
        (n or None, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    ]
    colliding_columns = [
        f"'mine' AS {column}"
        for column in ("doc", "score", "kept", "removed", "others", "copy_no", "ids")
    ]
    docs = frame(spark, FULL_DOCS_SCHEMA, edge_cases * 2).selectExpr(
        "*", *colliding_columns
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, "")
    rows = result.collect()
    assert rows and stage(spark, docs.limit(0), "").collect() == []
    if name != "packing":
        assert result.dtypes == docs.dtypes and {row[5:] for row in rows} == {
            ("mine",) * len(colliding_columns)
        }


def test_run_removes_intermediate_outputs_from_shared_directory(spark, tmp_path):
    frame(spark, FULL_DOCS_SCHEMA, documents()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(shared_dir.glob("stored-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    assert len(set(shared_dir.glob("stored-*")) - existing_paths) == 1
