"""Test tokenization, packing and token files against whole-text encoding by the ``tokenizers`` library."""

import functools
import itertools
import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from packetloom.llm import dac, queries, tokens
from packetloom.llm.packing import assemble_sequences, pack_documents
from packetloom.llm.token_files import TokenStore
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    generate_text,
)
from tests.tables import frame

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aZ1 .,'!<\n\t\r\x0b\x1c\x00é\u0301\u00a0\u2028Σİ語🛰",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@functools.cache
def definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@functools.cache
def encoders(name):
    return Tokenizer.from_str(definition(name)), tokens.PieceEncoder(definition(name))


def reference_encode(name, text):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def make_edge_case_docs():
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 6_000, "cc"),
                *(generate_text(n, 5 * n) for n in range(30)),
            ]
        )
    )[::-1]
    return [*docs, docs[3], (5, "the same id"), (None, "no id"), (-(2**63), "least id")]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=500, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_piece_encoder_matches_reference(name, texts):
    assert encoders(name)[1].cuts_texts
    ids, offsets = encoders(name)[1].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_encode(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_splitting_preserves_token_ids_for_low_code_points(name):
    text = "".join(
        f"{char}.{char} {char}\n{char}!a{char}  a" for char in map(chr, range(0x900))
    )
    assert encoders(name)[1].encode(pa.array([text]))[0].tolist() == reference_encode(
        name, text
    )


def test_splitting_is_disabled_when_tokenizer_adds_prefix_space():
    config = json.loads(definition(BYTES))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokens.PieceEncoder(json.dumps(config))
    text = "one, two.\nthree"
    assert not encoder.cuts_texts
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )


def test_piece_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 20)
    encoder = tokens.PieceEncoder(definition(BYTES))
    for text in (
        generate_text(1, 300),
        generate_text(2, 300, "cc"),
        generate_text(1, 300),
        *("a" * size for size in (31, 32, 33, 32, 31)),
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(
            BYTES, text
        )


@pytest.mark.parametrize("length", [7, 2048])
def test_packed_sequences_match_concatenated_documents(spark, length):
    docs_df = (
        frame(spark, DOCS_SCHEMA, make_edge_case_docs())
        .selectExpr("*", "1 AS ids", "2 AS part", "3 AS offset")
        .repartition(3)
    )
    packed_df = pack_documents(docs_df, queries.word_tokenizer(spark), length)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    starts = [piece.sequence_id * length + piece.offset for piece in pieces]
    assert starts == list(
        itertools.accumulate((piece.length for piece in pieces[:-1]), initial=0)
    )
    assert starts == [piece.doc_offset + piece.start for piece in pieces]
    assert all(
        0 < piece.length == len(piece.ids) // 4 <= length - piece.offset
        for piece in pieces
    )

    pieces_by_doc = itertools.groupby(
        pieces, lambda piece: (piece.doc_offset, piece.doc_id)
    )
    restored_docs = [
        (doc_id, unpack_token_ids(b"".join(piece.ids for piece in doc_pieces)))
        for (_, doc_id), doc_pieces in pieces_by_doc
    ]
    assert_same_rows(
        restored_docs,
        [
            (doc_id, [*reference_encode(WORDS, text), 1])
            for doc_id, text in make_edge_case_docs()
        ],
    )

    all_tokens = [token for _, ids in restored_docs for token in ids]
    sequences = (
        assemble_sequences(packed_df, length, pad_id=9).orderBy("sequence_id").collect()
    )
    assert unpack_token_ids(
        b"".join(sequence.ids for sequence in sequences)
    ) == all_tokens + [9] * (-len(all_tokens) % length)
    assert sum(len(sequence.boundaries) for sequence in sequences) == len(pieces)


@pytest.mark.parametrize("count", [1, 511, 512, 70_001])
@pytest.mark.parametrize("bits", [0, 1, 16, 32])
def test_token_file_supports_random_access(count, bits):
    rng = np.random.default_rng(count)
    ids = (
        rng.integers(1 << bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype("<u4")
    token_file = dac.TokenFile(
        b"".join(dac.encode(np.array([-5]), 0, np.array([0, count]), ids))
    )
    positions = rng.integers(count, size=500)
    assert token_file.take(positions).tolist() == ids[positions].tolist()
    assert token_file.read(count // 3, count).tolist() == ids[count // 3 :].tolist()
    assert token_file.doc_ids.tolist() == [-5]


def test_token_file_compresses_small_ids_and_detects_corruption():
    ids = np.array([3] * 9_900 + [50_000] * 100, "<u4")
    content = b"".join(dac.encode(np.array([1]), 0, np.array([0, len(ids)]), ids))
    assert len(content) < len(ids) / 2
    with pytest.raises(IndexError):
        dac.TokenFile(content).take([len(ids)])
    for corrupted in (content[:-8], bytes(8) + content[8:]):
        with pytest.raises(ValueError, match="token file"):
            dac.TokenFile(corrupted)


@pytest.mark.usefixtures("as_at_scale")
def test_token_store_round_trips_documents_in_order(spark, tmp_path):
    docs_df = frame(spark, DOCS_SCHEMA, make_edge_case_docs()).selectExpr(
        "*", "1 AS ids", "2 AS file", "3 AS start"
    )
    TokenStore(spark, str(tmp_path)).write(
        docs_df, queries.byte_tokenizer(spark), file_tokens=500
    )
    store = TokenStore(spark, str(tmp_path))
    rows = store.documents().orderBy("start").collect()
    expected = [
        (doc_id, [*reference_encode(BYTES, text), 0])
        for doc_id, text in make_edge_case_docs()
    ]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in rows], expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row.doc_id for row in rows[1:]),
    ]
    assert [row.start for row in rows] == list(
        itertools.accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob("*.dac"))) == store.files().count() > 4

    all_tokens = unpack_token_ids(b"".join(row.ids for row in rows))
    valid_positions = [*range(0, len(all_tokens), 37), len(all_tokens) - 1, 0]
    positions_df = frame(
        spark,
        "position BIGINT",
        [(position,) for position in [*valid_positions, -1, len(all_tokens), None]],
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [(position, all_tokens[position]) for position in valid_positions],
    )
    with pytest.raises(FileExistsError):
        store.write(docs_df, queries.byte_tokenizer(spark))


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = frame(spark, DOCS_SCHEMA, [])
    tokenizer = queries.word_tokenizer(spark)
    assert assemble_sequences(pack_documents(empty_df, tokenizer)).collect() == []
    assert (
        TokenStore(spark, str(tmp_path))
        .write(empty_df, tokenizer)
        .documents()
        .collect()
        == []
    )


def test_checksums_match_reference_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = dict(
        sorted(
            queries.read_corpus_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    byte_tokens = [
        np.array([*reference_encode(BYTES, text), 0], "<u4") for text in texts.values()
    ]
    starts = itertools.accumulate(map(len, byte_tokens), initial=0)
    expected = zip(texts, starts, map(len, byte_tokens), map(zlib.crc32, byte_tokens))
    assert_same_rows(queries.token_file_contents(spark, data_dir), expected)

    word_tokens = {
        doc_id: np.array([*reference_encode(WORDS, text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, word_tokens.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(word_tokens[doc_id][start : start + length]),
            len(word_tokens[doc_id]),
        )
