import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packetloom.llm import queries
from packetloom.llm.repeats import remove_repeated_passages
from packetloom.llm.suffix_index import SENTINEL, sorted_suffixes
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_repeat_removals,
    mutate_words,
    generate_text,
)
from tests.tables import frame


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.text("ab\x00é", max_size=12).map(str.encode), min_size=1, max_size=8),
    st.integers(1, 40),
)
def test_suffix_index_matches_naive_suffix_sort(strings, page_size):
    width = max(map(len, strings))
    matrix = np.array(
        [[SENTINEL, *string.ljust(width, bytes([SENTINEL]))] for string in strings],
        np.uint8,
    )
    pages = list(sorted_suffixes(matrix, 0, tempfile.TemporaryFile, page_size))
    symbols, lcp_lengths, suffixes = (
        np.concatenate(column).tolist() for column in zip(*pages)
    )

    expected = [
        (text[start:], row, start)
        for row, text in enumerate(strings)
        for start in range(len(text) + 1)
    ]
    expected.sort(key=lambda suffix: (suffix[0], -suffix[2]))
    assert suffixes == [row << 8 | len(suffix) for suffix, row, _ in expected]
    assert symbols == [
        strings[row][start - 1] if start else SENTINEL for _, row, start in expected
    ]
    assert lcp_lengths == [0] + [
        len(os.path.commonprefix([left[0], right[0]]))
        for left, right in zip(expected, expected[1:])
    ]


def make_repeated_passage_docs():
    """Build documents with duplicates, overlaps, periodic text, and 49- to 51-byte repeats in distinct contexts."""
    rng = random.Random(1)
    base = generate_text(1, 200, "bb")
    boilerplate = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base[:300],
        base[150:700],
        mutate_words(base, 5, 3),
        "z" * 60,
        "ab" * 90,
        "ba" * 40,
    ]
    texts += [
        generate_text(3, 20) * 3,
        generate_text(4, 20)[:30],
        generate_text(4, 20)[30:60],
        generate_text(4, 20),
        base[:60] + base[400:460],
    ]
    texts += [
        f"{generate_text(n, 9)}{n}{boilerplate[: 49 + n % 3]}{n * 7}{generate_text(-n, 9)}"
        for n in range(100, 220)
    ]
    texts += [
        "é" + boilerplate[60:130] + "ü",
        "ɩ" + boilerplate[60:130] + "ö",
        generate_text(5, 30_000),
        generate_text(5, 9_000)[20_000:],
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def collect_removals(cleaned_df):
    rows = cleaned_df.select("doc_id", "n_bytes", "kept_bytes", "removed").collect()
    return [(*row[:3], list(map(tuple, row.removed))) for row in rows]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 9_000, "hot_fragments": 3},
        {"window_bytes": 8, "block_bytes": 50_000},
        {"window_bytes": 200, "block_bytes": 50_000, "hot_fragments": 2},
    ],
)
def test_removals_match_brute_force(spark, options):
    docs = make_repeated_passage_docs()
    docs += [
        docs[12],
        (docs[13][0], docs[14][1]),
        (None, docs[11][1]),
        (None, generate_text(9, 40)),
        (None, generate_text(9, 40)),
    ]
    cleaned_df = remove_repeated_passages(
        frame(spark, DOCS_SCHEMA, docs).repartition(3), **options
    )
    assert_same_rows(
        collect_removals(cleaned_df),
        brute_force_repeat_removals(docs, options.get("window_bytes", 50)),
    )


def test_preserves_input_columns_and_valid_utf8(spark):
    shared_text = generate_text(1, 20)
    rows = [
        (1, f"x{shared_text}ü", "a", 7, "old"),
        (2, f"y{shared_text}ö!", None, 8, "old"),
        (3, None, "c", None, "old"),
    ]
    docs_df = frame(
        spark, "doc_id BIGINT, text STRING, doc STRING, block INT, Removed STRING", rows
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "doc",
        "block",
        "n_bytes",
        "kept_bytes",
        "removed",
    ]
    assert_same_rows(
        cleaned_df.select(cleaned_df.columns[:4]),
        [rows[0][:4], (2, "y!", None, 8), rows[2][:4]],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(frame(spark, DOCS_SCHEMA, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs = list(
        map(
            tuple,
            queries.read_corpus_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, kept_bytes, spans in brute_force_repeat_removals(docs, 50)
    ]
    assert_same_rows(queries.repeated_passage_report(spark, data_dir), expected)
